"""Machine learning jobs that train on earlier data in the archive and score later data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs._inputs import read_host_series
from fleetgauge.models import anomalies, forecast, incidents, root_causes, workloads
from fleetgauge.models.features import WINDOW_SECONDS
from fleetgauge.operators.incidents import with_incident_flag
from fleetgauge.sources.tables import read_table

TRAIN_CUTOFF_DATE = date(2024, 11, 1)


def cluster_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster host-minutes into five CPU usage patterns."""
    return workloads.cluster_host_minutes(read_host_series(spark, data_dir))


def forecast_cpu_load(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Forecast each host's CPU usage for the next minute and return it with the actual value."""
    return forecast.forecast_next_minute(
        read_host_series(spark, data_dir), train_before
    )


def predict_incidents(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Score each host's risk of an incident starting within the next 30 seconds."""
    incident_reports = read_table(spark, data_dir, "incidents")
    return incidents.predict_incident_risk(
        read_host_series(spark, data_dir), incident_reports, train_before
    )


def classify_incident_kind(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Classify each new incident from its first 30 seconds of host metrics."""
    incident_reports = read_table(spark, data_dir, "incidents")
    return incidents.classify_incidents(
        read_host_series(spark, data_dir), incident_reports, train_before
    )


def score_anomalies(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Compute an anomaly score for each ten-second window. ``in_incident`` is for evaluation only."""
    scores = anomalies.anomaly_scores(read_host_series(spark, data_dir), train_before)
    labeled_scores = with_incident_flag(
        scores, WINDOW_SECONDS, read_table(spark, data_dir, "incidents")
    )
    return labeled_scores.select(
        "host_id", "window_start", "n_samples", "in_incident", "score"
    )


def rank_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three metrics and top three related hosts as root cause candidates for each incident."""
    incident_reports, hosts = (
        read_table(spark, data_dir, name) for name in ("incidents", "hosts")
    )
    return root_causes.rank_root_causes(
        read_host_series(spark, data_dir), incident_reports, hosts
    )
