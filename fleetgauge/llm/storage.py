"""Large intermediate results: written to the shared folder, and given up as early as possible."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.filesystem import Location
from fleetgauge.plans.scratch import create_scratch_dir, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop a query's shuffle files when it ends, not at some later garbage collection."""
    before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows``, one file per partition, and return them without lineage.

    They go to a new scratch folder unless ``path`` is given, and so outlive any executor.
    """
    spark = rows.sparkSession
    path = path or f"{create_scratch_dir(spark, 'corpus')}/rows"
    with _eager_shuffle_cleanup(spark):
        rows.write.option("maxRecordsPerFile", 0).parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_in_buckets(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Like ``materialize``, for rows that a join on ``key`` with a side of ``n_buckets`` partitions should not move."""
    spark = rows.sparkSession
    name = f"buckets_{uuid.uuid4().hex}"
    path = Location(spark, create_scratch_dir(spark, "corpus")) / "rows"
    # Spark knows buckets only through its catalog. The DataFrame keeps them when the entry is gone.
    try:
        rows.write.bucketBy(n_buckets, key).saveAsTable(
            name, "parquet", path=path.uri(), compression="zstd"
        )
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Materialize what an operator on ``docs`` returns, and release all that it wrote on the way."""

    @wraps(operator)
    def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
        path = f"{create_scratch_dir(docs.sparkSession, operator.__name__)}/rows"
        with scratch_scope():
            return materialize(operator(docs, *args, **kwargs), path)

    return run
