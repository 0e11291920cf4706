"""Summary tables maintained incrementally from a message stream, regardless of arrival order.

A watermark would drop late samples, and a state store without one would grow unbounded. Each
micro-batch therefore appends a partial aggregate to a table that merges them. Only
``LatestHostStatus``, whose state is one row per host, uses Spark's state store.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import MINUTE, slot, floor_timestamp, utc_date
from fleetgauge.functions.load import busy, is_saturated, total
from fleetgauge.operators.batching import (
    LINE_COUNT_EXPRS,
    assign_batches,
    count_per_batch,
)
from fleetgauge.operators.fleet import with_inventory
from fleetgauge.operators.parsing import VALID, classify_lines, parse_messages, to_lines
from fleetgauge.plans.joins import join_null_safe
from fleetgauge.plans.picks import first_row_per_group, last_row_per_group
from fleetgauge.plans.scratch import pin
from fleetgauge.plans.spans import merge_across_days, merge_within_days
from fleetgauge.schema import (
    ARRIVAL_ORDER,
    BATCH_SECONDS,
    METRIC_COLUMNS,
    METRICS_DDL,
    POSITION_COLUMNS,
)
from fleetgauge.stores.table import DayPartitionedTable, Table
from fleetgauge.streaming.job import StreamJob


def _aggregate_measures(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in measures.items()
        )
    )


class SummaryJob(StreamJob):
    """Maintains a summary table at ``path``, with the streaming checkpoint stored inside it."""

    schema: str
    layout: type[Table] = Table

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(f"{path}/_checkpoint")
        self.table = self.layout(spark, path, self.schema, self.fold)

    def summarize(self, rows: DataFrame) -> DataFrame:
        """Compute the partial aggregate for one micro-batch of prepared rows."""
        return self.fold(rows)

    @abstractmethod
    def fold(self, rows: DataFrame) -> DataFrame:
        """Merge partial aggregates."""

    def write_step(self, rows: DataFrame, label: str) -> None:
        if not self.table.has(label):
            self.table.add(label, self.summarize(rows))

    def read(self) -> DataFrame:
        """Return the summary of all messages processed so far."""
        return self.table.read()


class BatchCounts(SummaryJob):
    """Message and byte counts per two-second batch. Query progress reports micro-batch totals as the ``lines`` metric."""

    _COUNTS = ("n_messages", "n_noise", "n_malformed", "n_samples", "n_bytes")
    schema = ", ".join(f"{column} BIGINT" for column in ("batch_id", *_COUNTS))

    def prepare(self, stream: DataFrame) -> DataFrame:
        lines = classify_lines(to_lines(assign_batches(stream))).select(
            "batch_id", "outcome", "n_bytes"
        )
        return lines.observe("lines", *map(F.expr, LINE_COUNT_EXPRS))

    def summarize(self, rows: DataFrame) -> DataFrame:
        return count_per_batch(rows)

    def fold(self, rows: DataFrame) -> DataFrame:
        return _aggregate_measures(
            rows, ["batch_id"], dict.fromkeys(self._COUNTS, "sum")
        )

    def read(self) -> DataFrame:
        batch_start_expr = (
            f"timestamp_seconds(batch_id * {BATCH_SECONDS}) AS batch_start"
        )
        return self.table.read().selectExpr("batch_id", batch_start_expr, *self._COUNTS)


class MinuteStats(SummaryJob):
    """Statistics per host and minute of event time."""

    schema = """
        host_id BIGINT, minute_start TIMESTAMP, n_samples BIGINT, sum_busy BIGINT, peak_busy BIGINT,
        max_iowait INT, min_mem_free INT, sum_blocks BIGINT
    """
    _EXTREMES = {"peak_busy": "max", "max_iowait": "max", "min_mem_free": "min"}

    def prepare(self, stream: DataFrame) -> DataFrame:
        sample_columns = {
            "minute_start": floor_timestamp("ts", MINUTE),
            "n_samples": F.lit(1),
            "sum_busy": busy(),
            "peak_busy": busy(),
            "max_iowait": F.col("cpu_iowait"),
            "min_mem_free": F.col("mem_free"),
            "sum_blocks": total("blocks_in", "blocks_out"),
        }
        return (
            parse_messages(stream)
            .withColumns(sample_columns)
            .select("host_id", *sample_columns)
        )

    def fold(self, rows: DataFrame) -> DataFrame:
        sums = dict.fromkeys(("n_samples", "sum_busy", "sum_blocks"), "sum")
        return _aggregate_measures(
            rows, ["host_id", "minute_start"], sums | self._EXTREMES
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "host_id",
            "minute_start",
            "n_samples",
            "sum_busy / n_samples AS mean_busy",
            *self._EXTREMES,
            "sum_blocks",
        )


class ZoneLoad(SummaryJob):
    """Load per zone over five-minute windows that slide by one minute."""

    schema = """
        zone_name STRING, window_start TIMESTAMP, window_end TIMESTAMP,
        n_samples BIGINT, sum_busy BIGINT, n_saturated BIGINT
    """
    _SUMS = dict.fromkeys(("n_samples", "sum_busy", "n_saturated"), "sum")

    def __init__(self, spark: SparkSession, path: str, hosts: DataFrame):
        super().__init__(spark, path)
        self._hosts = hosts

    def prepare(self, stream: DataFrame) -> DataFrame:
        sample_columns = {
            "minute": floor_timestamp("ts", MINUTE),
            "n_samples": F.lit(1),
            "sum_busy": busy(),
            "n_saturated": is_saturated().cast("int"),
        }
        return (
            parse_messages(stream)
            .withColumns(sample_columns)
            .select("host_id", *sample_columns)
        )

    def summarize(self, rows: DataFrame) -> DataFrame:
        minute_totals = _aggregate_measures(rows, ["host_id", "minute"], self._SUMS)
        windows = with_inventory(minute_totals, self._hosts, "zone_name").withColumn(
            "window", F.window("minute", "5 minutes", "1 minute")
        )
        return self.fold(
            windows.selectExpr(
                "*", "window.start AS window_start", "window.end AS window_end"
            )
        )

    def fold(self, rows: DataFrame) -> DataFrame:
        return _aggregate_measures(
            rows, ["zone_name", "window_start", "window_end"], self._SUMS
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "zone_name",
            "window_start",
            "window_end",
            "n_samples",
            "sum_busy / n_samples AS mean_busy",
            "n_saturated",
        )


class ReportingSessions(SummaryJob):
    """Sessionizes messages per non-null ``host_id``. An inactivity gap longer than ``GAP_SECONDS`` ends a session.

    The table stores per-day session fragments, so a late message can still merge two sessions.
    """

    GAP_SECONDS = 30
    schema = "host_id BIGINT, first_ts TIMESTAMP, last_ts TIMESTAMP, n_messages BIGINT, n_samples BIGINT"
    _SUMS = {"n_messages": "sum", "n_samples": "sum"}

    def prepare(self, stream: DataFrame) -> DataFrame:
        return classify_lines(to_lines(stream.filter("host_id IS NOT NULL"))).select(
            "host_id", "arrival_ts", "outcome"
        )

    def summarize(self, rows: DataFrame) -> DataFrame:
        # A bucket of ``GAP_SECONDS`` cannot contain a session gap, so pre-aggregate each bucket to one row.
        buckets = rows.groupBy("host_id", slot("arrival_ts", self.GAP_SECONDS)).agg(
            F.expr("min(arrival_ts) AS first_ts"),
            F.expr("max(arrival_ts) AS last_ts"),
            F.expr("count(*) AS n_messages"),
            F.expr(f"count_if(outcome = '{VALID}') AS n_samples"),
        )
        return self.fold(buckets)

    def fold(self, rows: DataFrame) -> DataFrame:
        return merge_within_days(rows, ["host_id"], self.GAP_SECONDS, self._SUMS)

    def read(self) -> DataFrame:
        sessions = merge_across_days(
            self.table.read(), ["host_id"], self.GAP_SECONDS, self._SUMS
        )
        return sessions.withColumnsRenamed(
            {"first_ts": "first_arrival_ts", "last_ts": "last_arrival_ts"}
        )


class ResendDeduplicator(SummaryJob):
    """Deduplicates samples by host, event time and metrics, keeping the earliest arrival.

    Each micro-batch is checked against stored samples with the same timestamps, so the table itself is
    the deduplication state and resends are detected after any delay. If a copy with an earlier arrival
    is processed later, it is written and supersedes the stored one.
    """

    schema = f"""
        src_partition INT, src_offset BIGINT, host_id BIGINT, arrival_ts TIMESTAMP, ts TIMESTAMP, {METRICS_DDL},
        sample_date DATE
    """
    layout = DayPartitionedTable
    _IDENTITY = ("host_id", "ts", *METRIC_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_messages(stream).withColumn("sample_date", utc_date("ts"))

    def summarize(self, rows: DataFrame) -> DataFrame:
        samples = self.fold(rows)
        parts = self.table.parts()
        if not parts:
            return self.table.in_few_files(samples)
        samples = pin(samples)
        # Materializing the timestamps gives Spark their size, so it can broadcast them and avoid shuffling the table.
        timestamps = pin(samples.select("sample_date", "ts").distinct())
        days = {
            day
            for (day,) in timestamps.select(F.unix_date("sample_date"))
            .distinct()
            .collect()
        }
        stored = (
            self.table.read_unfolded(parts, days)
            .join(timestamps, "ts", "left_semi")
            .groupBy(*self._IDENTITY)
            .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("_stored"))
        )
        is_earlier = F.struct(*ARRIVAL_ORDER) < F.col("_stored")
        upserts = join_null_safe(samples, stored, self._IDENTITY, "left").filter(
            F.isnull("_stored") | is_earlier
        )
        return self.table.in_few_files(upserts)

    def fold(self, rows: DataFrame) -> DataFrame:
        return first_row_per_group(rows, self._IDENTITY, ARRIVAL_ORDER)

    def read(self) -> DataFrame:
        return self.table.read().drop("sample_date")


class LatestHostStatus(SummaryJob):
    """The latest sample by event time per non-null ``host_id``. Late messages never overwrite a newer sample."""

    output_mode = "update"
    schema = f"host_id BIGINT, ts TIMESTAMP, {METRICS_DDL}, last_arrival_ts TIMESTAMP, n_samples BIGINT"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            parse_messages(stream.filter("host_id IS NOT NULL"))
            .groupBy("host_id")
            .agg(
                F.max(
                    F.struct("ts", "arrival_ts", *POSITION_COLUMNS, *METRIC_COLUMNS)
                ).alias("newest"),
                F.expr("max(arrival_ts) AS last_arrival_ts"),
                F.expr("count(*) AS n_samples"),
            )
        )

    def write_step(self, rows: DataFrame, label: str) -> None:
        if self.table.has(label):
            # The state store commits a micro-batch only when its rows are evaluated, so force evaluation on retry.
            rows.write.format("noop").mode("append").save()
        self.table.add(label, self.summarize(rows))

    def summarize(self, rows: DataFrame) -> DataFrame:
        return rows.select("host_id", "newest.*", "last_arrival_ts", "n_samples")

    def fold(self, rows: DataFrame) -> DataFrame:
        return last_row_per_group(rows, ["host_id"], ["n_samples"])
