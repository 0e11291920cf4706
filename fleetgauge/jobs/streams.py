"""Streaming jobs that incrementally update tables from the metrics topic. Each job processes the topic's backlog."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs._inputs import open_metrics_topic, workspace
from fleetgauge.schema import POSITION_COLUMNS
from fleetgauge.sources.tables import read_table
from fleetgauge.streaming import ordered, summaries


def count_per_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the messages, noise lines, malformed lines, samples and bytes in each two-second batch."""
    return _process_backlog(
        summaries.BatchCounts(spark, f"{workspace(spark, work_dir)}/batch_counts"),
        data_dir,
    )


def stream_minute_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute statistics per host and minute, including late-arriving samples."""
    return _process_backlog(
        summaries.MinuteStats(spark, f"{workspace(spark, work_dir)}/minute_stats"),
        data_dir,
    )


def stream_sliding_zone_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate each zone's load over five-minute sliding windows."""
    hosts = read_table(spark, data_dir, "hosts")
    return _process_backlog(
        summaries.ZoneLoad(spark, f"{workspace(spark, work_dir)}/zone_load", hosts),
        data_dir,
    )


def stream_drop_resends(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate resent samples, keeping all distinct readings for the same second."""
    return _process_backlog(
        summaries.ResendDeduplicator(
            spark, f"{workspace(spark, work_dir)}/unique_samples"
        ),
        data_dir,
    )


def stream_latest_per_host(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a status table with the latest sample for each host."""
    return _process_backlog(
        summaries.LatestHostStatus(spark, f"{workspace(spark, work_dir)}/status_board"),
        data_dir,
    )


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each collector's activity to show when it started and stopped reporting."""
    return _process_backlog(
        summaries.ReportingSessions(spark, f"{workspace(spark, work_dir)}/sessions"),
        data_dir,
    )


def stream_saturation_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the topic in arrival order, raising and clearing CPU saturation alerts."""
    alerts = ordered.SaturationAlerts(spark, f"{workspace(spark, work_dir)}/saturation")
    alerts.drain(_stream_full_backlog(spark, data_dir))
    return alerts.read()


def stream_route_late_samples(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the topic in arrival order, routing samples more than a minute late to a side table."""
    router = ordered.LateSampleRouter(spark, f"{workspace(spark, work_dir)}/routed")
    router.drain(_stream_full_backlog(spark, data_dir))
    return router.read().select(
        *POSITION_COLUMNS, "host_id", "ts", "lag_seconds", "route"
    )


def _stream_full_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all new files in one micro-batch, since exported files are unordered and need a global sort."""
    return open_metrics_topic(spark, data_dir).subscribe(bounded=False)


def _process_backlog(job: summaries.SummaryJob, data_dir: str) -> DataFrame:
    job.drain(open_metrics_topic(job.table.spark, data_dir).subscribe())
    return job.read()
