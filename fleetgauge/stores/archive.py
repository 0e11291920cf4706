"""The typed archive: one row per host and second, partitioned by day, with upserts and retention."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import MINUTE, floor_timestamp, utc_date
from fleetgauge.plans.joins import join_null_safe
from fleetgauge.plans.scratch import pin
from fleetgauge.schema import METRIC_COLUMNS, METRICS_DDL
from fleetgauge.stores.table import DayOverwriteTable, Table, new_write_label

ARCHIVE_KEY = ("host_id", "ts")

# Ordering columns (name to type) that decide between two samples with the same host and second.
ARRIVAL_PRECEDENCE = {"arrival_ts": "TIMESTAMP"}
CAPTURE_PRECEDENCE = {"capture_id": "BIGINT", "line_no": "BIGINT"}

_SUMMARY_MEASURES = ("n_samples", *METRIC_COLUMNS)
# ``counted`` is a bitmask of the seconds in the minute whose samples are included in the sums.
_SUMMARY_SCHEMA = "host_id BIGINT, period_start TIMESTAMP, " + ", ".join(
    f"{column} BIGINT" for column in (*_SUMMARY_MEASURES, "counted")
)
_SECOND_BITMASK_EXPR = f"shiftleft(1L, int(pmod(unix_seconds(ts), {MINUTE})))"


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("host_id", "period_start").agg(
        *(F.expr(f"sum({column}) AS {column}") for column in _SUMMARY_MEASURES),
        F.expr("bit_or(counted) AS counted"),
    )


def _collect_sample_dates(df: DataFrame) -> Sequence[date]:
    return [row.sample_date for row in df.select("sample_date").distinct().collect()]


class Archive:
    """Per-second samples, rolled up into per-minute sums once they expire.

    A stored sample is only replaced by one that is strictly greater in the ``precedence`` columns,
    so merges are idempotent and order-independent. Once a second has been rolled up it is final:
    any further sample for it is stale.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        precedence: Mapping[str, str] = ARRIVAL_PRECEDENCE,
    ):
        precedence_ddl = ", ".join(
            f"{column} {data_type}" for column, data_type in precedence.items()
        )
        schema = f"host_id BIGINT, ts TIMESTAMP, {precedence_ddl}, {METRICS_DDL}, sample_date DATE"
        self.precedence = tuple(precedence)
        self.seconds = DayOverwriteTable(
            spark, f"{path}/seconds", schema, write_options={"compression": "zstd"}
        )
        self.minutes = Table(
            spark, f"{path}/minutes", _SUMMARY_SCHEMA, fold=_merge_summaries
        )

    def create_if_absent(self, samples: DataFrame) -> None:
        """Initialize the archive from samples with unique keys. An existing archive is left unchanged."""
        if not self.seconds.folder.exists() or not (
            self.seconds.day_folders() or self.minutes.parts()
        ):
            self.seconds.replace_days(
                samples.withColumn("sample_date", utc_date("ts")), ARCHIVE_KEY
            )

    def merge(self, samples: DataFrame) -> DataFrame:
        """Upsert samples with unique keys, rewriting only the day partitions that change.

        Returns each sample's key and ``merge_action``: inserted, updated or stale.
        """
        incoming_df = pin(
            samples.select(*ARCHIVE_KEY, *self.precedence, *METRIC_COLUMNS).withColumn(
                "sample_date", utc_date("ts")
            )
        )
        if not self.seconds.day_folders() and not self.minutes.parts():
            self.seconds.replace_days(incoming_df, ARCHIVE_KEY)
            return incoming_df.select(
                *ARCHIVE_KEY, F.lit("inserted").alias("merge_action")
            )

        version = F.struct(*self.precedence)
        stored_df = self.seconds.read(_collect_sample_dates(incoming_df)).select(
            *ARCHIVE_KEY, version.alias("_stored")
        )
        action = F.when(F.col("_is_counted"), "stale").when(
            F.isnull("_stored"), "inserted"
        )
        classified_df = pin(
            join_null_safe(
                self._with_is_counted(incoming_df), stored_df, ARCHIVE_KEY, "left"
            )
            .withColumn(
                "merge_action",
                action.when(version > F.col("_stored"), "updated").otherwise("stale"),
            )
            .drop("_stored", "_is_counted")
        )
        upserts_df = classified_df.filter("merge_action <> 'stale'").drop(
            "merge_action"
        )
        changed_days = _collect_sample_dates(upserts_df)
        if changed_days:
            self.seconds.update_days(
                changed_days, upserts_df, ARCHIVE_KEY, self.precedence
            )
        return classified_df.select(*ARCHIVE_KEY, "merge_action")

    def expire(self, cutoff_date: date) -> None:
        """Roll up the samples of all days before ``cutoff_date`` into per-minute summaries.

        Day partitions are removed only after their summaries are written. Summaries track which seconds
        they include, so a rerun after a crash between the two writes does not double-count.
        """
        expired_days = [day for day in self.seconds.day_folders() if day < cutoff_date]
        if not expired_days:
            return
        samples = self._with_is_counted(self.seconds.read(expired_days)).filter(
            "NOT _is_counted"
        )
        summary_columns = {
            "period_start": floor_timestamp("ts", MINUTE),
            "n_samples": F.lit(1),
            "counted": F.expr(_SECOND_BITMASK_EXPR),
        }
        self.minutes.add(
            new_write_label(), _merge_summaries(samples.withColumns(summary_columns))
        )
        self.seconds.remove_days(expired_days)

    def superseded(self) -> list[str]:
        """Return the folders that are safe to delete: expired or replaced days and compacted summaries."""
        return self.seconds.superseded() + self.minutes.superseded()

    def _with_is_counted(self, samples: DataFrame) -> DataFrame:
        """Add ``_is_counted``: whether a sample's second is already included in its minute's summary."""
        parts = self.minutes.parts()
        if not parts:
            return samples.withColumn("_is_counted", F.lit(False))
        join_keys = ["host_id", "period_start"]
        with_minute_df = samples.withColumn(
            "period_start", floor_timestamp("ts", MINUTE)
        )
        min_seconds, max_seconds = with_minute_df.selectExpr(
            "unix_seconds(min(period_start))", "unix_seconds(max(period_start))"
        ).first()
        bitmasks_df = (
            self.minutes.read_unfolded(parts)
            .filter(
                F.col("period_start").between(
                    *(
                        F.timestamp_seconds(F.lit(bound or 0))
                        for bound in (min_seconds, max_seconds)
                    )
                )
            )
            .groupBy(*join_keys)
            .agg(F.expr("bit_or(counted) AS counted"))
        )
        is_counted = F.expr(f"coalesce((counted & {_SECOND_BITMASK_EXPR}) <> 0, false)")
        joined_df = join_null_safe(with_minute_df, bitmasks_df, join_keys, "left")
        return joined_df.withColumn("_is_counted", is_counted).drop(
            "period_start", "counted"
        )

    def read_all_resolutions(self) -> DataFrame:
        """Return the union of per-minute means for expired data and the remaining per-second samples."""
        minutes_df = self.minutes.read().selectExpr(
            "host_id",
            "period_start",
            "'minute' AS resolution",
            "n_samples",
            *(f"{column} / n_samples AS {column}" for column in METRIC_COLUMNS),
        )
        seconds_df = self.seconds.read().selectExpr(
            "host_id",
            "ts AS period_start",
            "'second' AS resolution",
            "1L AS n_samples",
            *(f"CAST({column} AS DOUBLE) AS {column}" for column in METRIC_COLUMNS),
        )
        return minutes_df.unionByName(seconds_df)
