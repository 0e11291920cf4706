"""Replay an exported topic in message arrival order."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.filesystem import Location
from fleetgauge.plans.scratch import create_scratch_dir
from fleetgauge.schema import ARRIVAL_ORDER
from fleetgauge.sources.tables import get_step_bytes
from fleetgauge.sources.topic import FolderTopic

# Each step is written as one file per core, adjusted to keep file sizes within this range.
_FILE_BYTES_RANGE = (1 << 20, 64 << 20)

Order = Sequence[Column | str]


def _count_steps(export: FolderTopic, min_steps: int) -> int:
    return max(
        min_steps,
        math.ceil(
            Location(export.spark, export.path).size() / get_step_bytes(export.spark)
        ),
    )


class ReplayFeed:
    """Feeds an export to ``stream`` in batches range-partitioned by ``order``, each about ``get_step_bytes`` in size."""

    def __init__(
        self, export: FolderTopic, min_steps: int = 1, order: Order = ARRIVAL_ORDER
    ):
        spark = export.spark
        n_steps = _count_steps(export, min_steps)
        staging_dir = Location(spark, create_scratch_dir(spark, "replay"))
        self._waiting = staging_dir / "waiting"
        self._delivered = staging_dir / "delivered"
        bytes_per_step = Location(spark, export.path).size() / n_steps
        max_files, min_files = (
            math.ceil(bytes_per_step / file_bytes) for file_bytes in _FILE_BYTES_RANGE
        )
        files_per_step = max(
            1, min_files, min(max_files, spark.sparkContext.defaultParallelism)
        )
        (
            export.read()
            .repartitionByRange(n_steps * files_per_step, *order)
            .withColumn("step", F.expr(f"spark_partition_id() DIV {files_per_step}"))
            .write.parquet(self._waiting.path, partitionBy="step")
        )
        self._delivered.make_folder()
        self.stream = FolderTopic(spark, self._delivered.path, export.name).subscribe(
            bounded=False
        )

    def deliveries(self) -> Iterator[int]:
        """Move one batch at a time into the stream's source directory and yield its step number."""
        for step in sorted(
            int(name[5:]) for name in self._waiting.names() if name.startswith("step=")
        ):
            (self._waiting / f"step={step}").move_to(self._delivered / f"step-{step}")
            yield step


def replay(
    export: FolderTopic, min_steps: int = 1, order: Order = ARRIVAL_ORDER
) -> Iterator[DataFrame]:
    """Replay an export in batches, yielding the stream to drain after each batch is delivered.

    Export files are unordered, but some jobs depend on arrival order. An export that fits in a
    single step is streamed in place, without being split.
    """
    if _count_steps(export, min_steps) == 1:
        yield export.subscribe(bounded=False)
        return
    feed = ReplayFeed(export, min_steps, order)
    for _ in feed.deliveries():
        yield feed.stream
