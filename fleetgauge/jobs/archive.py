"""Maintenance jobs for the typed archive: upserts, retention and rollups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs._inputs import (
    read_daily_host_series,
    open_metrics_topic,
    workspace,
)
from fleetgauge.operators.series import deduplicate_samples, rollup
from fleetgauge.plans.joins import join_null_safe
from fleetgauge.schema import METRIC_COLUMNS
from fleetgauge.sources.tables import read_table
from fleetgauge.stores.archive import ARCHIVE_KEY, Archive
from fleetgauge.stores.loading import merge_messages
from fleetgauge.stores.quarantine import Quarantine
from fleetgauge.stores.table import Table

_ROLLUP_SCHEMA = """
    host_id BIGINT, resolution STRING, period_start TIMESTAMP, metric STRING,
    n_samples BIGINT, min_value INT, max_value INT, sum_value BIGINT, mean_value DOUBLE
"""


def merge_into_archive(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the topic's samples into a copy of the archive, keeping the latest arrival per host and second."""
    work_path = workspace(spark, work_dir)
    archive = _restore_archive(spark, data_dir, work_path)
    actions = merge_messages(
        open_metrics_topic(spark, data_dir).read(),
        archive,
        Quarantine(spark, f"{work_path}/quarantine"),
    )
    return join_null_safe(
        archive.seconds.read(), actions, ARCHIVE_KEY, "left"
    ).selectExpr(
        *ARCHIVE_KEY,
        "arrival_ts",
        *METRIC_COLUMNS,
        "coalesce(merge_action, 'untouched') AS merge_action",
    )


def expire_old_samples(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    before: date = date(2024, 11, 1),
) -> DataFrame:
    """Downsample data older than the cutoff date to per-minute means in a copy of the archive."""
    archive = _restore_archive(spark, data_dir, workspace(spark, work_dir))
    archive.expire(before)
    return archive.read_all_resolutions()


def rollup_minute_hour_day(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write minute, hour and day rollups of every metric for every host."""
    table = Table(spark, f"{workspace(spark, work_dir)}/rollups", _ROLLUP_SCHEMA)
    return table.refresh(rollup(read_daily_host_series(spark, data_dir)))


def _restore_archive(spark: SparkSession, data_dir: str, work_path: str) -> Archive:
    archive = Archive(spark, f"{work_path}/archive")
    samples = read_table(spark, data_dir, "machine_samples")
    archive.create_if_absent(
        deduplicate_samples(samples, with_unnamed=True, also=["arrival_ts"])
    )
    return archive
