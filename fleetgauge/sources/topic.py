"""Folder-backed and Kafka-backed message topics. Both produce rows with ``MESSAGE_SCHEMA``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.filesystem import Location
from fleetgauge.plans.shaping import repartition_small_input
from fleetgauge.schema import CAPTURE_POSITION, METRICS_TOPIC
from fleetgauge.sources.offsets import at_or_after_offsets
from fleetgauge.sources.tables import SCHEMAS, stream_files
from fleetgauge.stores.table import Table

# Message headers carry the source host and the line's position in that host's output.
HEADERS = ("host_id", *CAPTURE_POSITION)
MESSAGE_SCHEMA = SCHEMAS["topic_messages"] + ", capture_id BIGINT, line_no BIGINT"

_CREATE_TIME_TYPE = 0
_ROWS_PER_TASK_BITS = 33


class FolderTopic:
    """A topic stored as Parquet files, either exported from a broker or published by a collector.

    ``partitions`` only affects publishing and defaults to one per core.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = METRICS_TOPIC,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = name
        self._partitions = partitions or spark.sparkContext.defaultParallelism
        self._next_offsets: dict[int, int] = {}
        self._counted_through = -1

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read all messages currently in the topic, or only those in ``files``."""
        reader = self.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", "true"
        )
        return self._own(reader.parquet(*files or [self.path]))

    def next_offsets(self) -> dict[int, int]:
        """Return the end offset of each non-empty partition."""
        return dict(_next_offsets(self.read()).collect())

    def subscribe(self, bounded: bool = True) -> DataFrame:
        """Stream all partitions from the earliest offset."""
        messages = self._own(
            stream_files(self.spark, self.path, MESSAGE_SCHEMA, bounded)
        )
        # A single-file topic cannot grow, so its size is known for the whole stream.
        location = Location(self.spark, self.path)
        return (
            repartition_small_input(messages, location.size())
            if location.is_file()
            else messages
        )

    def bookmark(self, path: str, as_of: Column | None = None) -> dict[int, int]:
        """Return the end offsets saved at ``path``, saving them on the first call.

        If ``as_of`` is given, the saved offsets only cover messages that arrived before that time.
        """
        offsets_table = Table(self.spark, path, "src_partition INT, next_offset BIGINT")
        if not offsets_table.has("first-start"):
            backlog = (
                self.read()
                if as_of is None
                else self.read().filter(F.col("arrival_ts") < as_of)
            )
            offsets_table.add("first-start", _next_offsets(backlog))
        return dict(offsets_table.read().collect())

    def subscribe_from_latest(
        self, bookmark_path: str, as_of: Column | None = None
    ) -> DataFrame:
        """Stream from the ``bookmark`` offsets. The offset filter is pushed down, so the scan skips the backlog."""
        return self.subscribe().filter(
            at_or_after_offsets(self.bookmark(bookmark_path, as_of))
        )

    def create_if_absent(self) -> None:
        self._log().folder.make_folder()

    def publish(self, label: str, lines: DataFrame) -> None:
        """Publish captured lines unchanged as keyless messages. Idempotent per ``label``.

        Lines are distributed round-robin across partitions, regardless of host. A single task assigns
        each partition's new offsets, so they are contiguous and ordered by capture time.
        """
        log = self._log()
        if log.has(label):
            return
        start_offsets_sql = ", ".join(
            f"{offset}L" for offset in self._count_published(log)
        )
        partitioned_df = lines.repartition(self._partitions).sortWithinPartitions(
            "captured_ts", *CAPTURE_POSITION
        )
        messages = partitioned_df.select(
            *HEADERS,
            F.lit(self.name).alias("topic"),
            F.expr("spark_partition_id() AS src_partition"),
            F.expr(
                f"array({start_offsets_sql})[spark_partition_id()]"
                f" + monotonically_increasing_id() % {1 << _ROWS_PER_TASK_BITS} AS src_offset"
            ),
            F.expr("captured_ts AS arrival_ts"),
            F.lit(_CREATE_TIME_TYPE).alias("timestamp_type"),
            F.expr("CAST(line AS BINARY) AS msg_value"),
        )
        log.add(label, messages)

    def _log(self) -> Table:
        return Table(self.spark, self.path, MESSAGE_SCHEMA)

    def _own(self, messages: DataFrame) -> DataFrame:
        return messages.filter(F.col("topic") == self.name)

    def _count_published(self, log: Table) -> list[int]:
        """Return each partition's next offset, reading only the parts added since the last call."""
        new_parts = [part for part in log.parts() if part.last > self._counted_through]
        if new_parts:
            self._next_offsets.update(
                map(tuple, _next_offsets(self._own(log.read(new_parts))).collect())
            )
            self._counted_through = new_parts[-1].last
        return [
            self._next_offsets.get(partition, 0)
            for partition in range(self._partitions)
        ]


def _next_offsets(messages: DataFrame) -> DataFrame:
    return messages.groupBy("src_partition").agg(
        F.expr("max(src_offset) + 1 AS next_offset")
    )


class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's Kafka connector on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        brokers: str,
        name: str = METRICS_TOPIC,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": brokers, **(options or {})}

    def subscribe(
        self,
        starting_offsets: str = "earliest",
        max_offsets_per_trigger: int = 10_000_000,
    ) -> DataFrame:
        """Stream all partitions. ``starting_offsets`` (earliest or latest) only applies until a checkpoint exists."""
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name,
            startingOffsets=starting_offsets,
            maxOffsetsPerTrigger=max_offsets_per_trigger,
            includeHeaders=True,
            **self.options,
        )
        return from_kafka_records(reader.load())

    def create_if_absent(self) -> None:
        """Do nothing, since brokers auto-create a topic on the first write."""

    def publish(self, label: str, lines: DataFrame) -> None:
        """Publish captured lines with at-least-once delivery: a retried micro-batch may send duplicates."""
        to_kafka_records(lines).write.format("kafka").options(
            topic=self.name, **self.options
        ).save()


def to_kafka_records(lines: DataFrame) -> DataFrame:
    """Convert captured lines to keyless records for Spark's Kafka sink."""
    headers = ", ".join(
        f"struct('{name}' AS key, CAST(string({name}) AS BINARY) AS value)"
        for name in HEADERS
    )
    return lines.selectExpr(
        "CAST(line AS BINARY) AS value",
        f"filter(array({headers}), header -> header.value IS NOT NULL) AS headers",
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to messages. Duplicate headers resolve to the last value."""
    return records.selectExpr(
        "offset AS src_offset",
        "partition AS src_partition",
        "topic",
        "timestamp AS arrival_ts",
        "timestampType AS timestamp_type",
        "key AS msg_key",
        "value AS msg_value",
        *(
            f"try_cast(string(try_element_at(filter(headers, h -> h.key = '{name}'), -1).value) AS BIGINT) AS {name}"
            for name in HEADERS
        ),
    )
