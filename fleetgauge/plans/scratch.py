"""Intermediate results stored in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from fleetgauge.filesystem import Location

_scope: ContextVar[list["_Scratch"] | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetgauge-"))
    return sc.getCheckpointDir()


class _Scratch(Location):
    """A new, uniquely named scratch directory. These are the only paths that this library deletes."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark, f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._fs.deleteOnExit(self._hadoop_path)

    def release(self) -> None:
        self._fs.cancelDeleteOnExit(self._hadoop_path)
        self._fs.delete(self._hadoop_path, True)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that is deleted when the application or enclosing ``scratch_scope`` exits."""
    scratch_dir = _Scratch(spark, prefix)
    scope = _scope.get()
    if scope is not None:
        scope.append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so long-running streams do not accumulate them."""
    scratch_dirs: list[_Scratch] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.release()


def pin(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back, truncating the lineage.

    The output is partitioned by ``split_by``, if given, so filters on that column can prune partitions.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'pinned')}/rows"
    rows.write.parquet(path, partitionBy=split_by)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for reuse across actions within the context. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def observed(rows: DataFrame, *agg_exprs: str) -> Row:
    """Evaluate ``rows`` once and return the named aggregates. This populates a cache in one job, without a shuffle."""
    observation = Observation()
    rows.observe(observation, *map(F.expr, agg_exprs)).select(F.lit(0)).write.format(
        "noop"
    ).mode("append").save()
    return Row(**observation.get)
