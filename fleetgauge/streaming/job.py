"""Base class and helpers for checkpointed streaming jobs with idempotent micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.plans.scratch import scratch_scope
from fleetgauge.stores.listing import Upkeep

_SMALL_STEP_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.shuffle.partitions": "1",
}
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


class StreamJob(ABC):
    """A job that processes a stream in micro-batches (steps) and saves its progress in ``checkpoint``.

    After a failure, Spark replays the unfinished micro-batch with the same rows and label. The
    stores skip labels they have already committed, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, checkpoint: str):
        self.checkpoint = checkpoint
        self._upkeep = Upkeep()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def write_step(self, micro_batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch to the job's stores."""

    def start(
        self, stream: DataFrame, every_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval of ``every_seconds``. If None, process available data and stop."""
        trigger = (
            {"availableNow": True}
            if every_seconds is None
            else {"processingTime": f"{every_seconds} seconds"}
        )
        self._upkeep.wait()
        self._upkeep = Upkeep()
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self._run_step)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame) -> None:
        """Process all data available since the last checkpoint, then wait for compaction to finish."""
        self.start(stream).awaitTermination()
        self.finish_merges()

    def finish_merges(self) -> None:
        """Wait for background compactions to finish. Other writers can safely use the stores afterwards."""
        self._upkeep.wait()

    def _run_step(self, micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        # Micro-batch IDs restart at 0 with a new checkpoint, but the new query ID keeps labels unique.
        query_id = micro_batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(), self._upkeep.step():
            self.write_step(micro_batch_df, f"{query_id}-{micro_batch_id}")


def tune_for_small_step(micro_batch_df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily disable AQE and whole-stage codegen, and use a single shuffle partition.

    For a small micro-batch, re-planning and compilation take longer than processing the rows.
    Micro-batches run in the stream's own session, so other queries are unaffected.
    """
    return _override_settings(micro_batch_df.sparkSession, _SMALL_STEP_CONF)


def limit_listing_parallelism(stream: DataFrame) -> AbstractContextManager[None]:
    """Limit file listing for each micro-batch of ``stream`` to one task per core. Spark defaults to one per file."""
    spark = stream.sparkSession
    return _override_settings(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    )


@contextmanager
def _override_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    conf = spark.conf
    original_values = {key: conf.get(key) for key in values}
    try:
        for key, value in values.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            conf.set(key, value)


def await_caught_up(query: StreamingQuery) -> None:
    """Block until a running query has processed all data currently in its source."""
    # The first call can return early if an in-flight micro-batch polled the source just before it.
    query.processAllAvailable()
    query.processAllAvailable()


def write_stream_to_parquet(stream: DataFrame, path: str) -> DataFrame:
    """Write all available data to a Parquet table using Spark's built-in file sink, and return the table."""
    writer = stream.writeStream.option(
        "checkpointLocation", f"{path}/_checkpoint"
    ).trigger(availableNow=True)
    writer.start(path, format="parquet").awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path)
