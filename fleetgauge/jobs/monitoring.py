"""Anomaly detection, alerting and incident analysis jobs over the sample archive."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs._inputs import read_host_series, read_raw_samples
from fleetgauge.operators import detection, incidents
from fleetgauge.operators.level_shifts import level_shifts
from fleetgauge.sources.tables import read_table


def implausible_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples that parse but have out-of-range values, since ingestion does not validate ranges."""
    samples, hosts = (
        read_table(spark, data_dir, name) for name in ("machine_samples", "hosts")
    )
    return detection.find_out_of_range_samples(samples, hosts)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the alert rules over the full history and return every sustained breach."""
    rules, hosts = (
        read_table(spark, data_dir, name) for name in ("alert_rules", "hosts")
    )
    return detection.alert_episodes(read_raw_samples(spark, data_dir), rules, hosts)


def backtest_alert_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each alert rule against reported incidents: incidents detected, time to detect and false alarms."""
    rules, hosts, incident_reports = (
        read_table(spark, data_dir, name)
        for name in ("alert_rules", "hosts", "incidents")
    )
    return detection.backtest_rules(
        read_raw_samples(spark, data_dir), rules, hosts, incident_reports
    )


def rolling_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect CPU spikes relative to each host's rolling one-minute baseline."""
    return detection.rolling_spikes(read_raw_samples(spark, data_dir))


def memory_trend_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the free memory trend and time to exhaustion for each contiguous run, to detect memory leaks."""
    return detection.compute_memory_trends(read_host_series(spark, data_dir))


def detect_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained increases and decreases in each host's CPU usage."""
    return level_shifts(read_host_series(spark, data_dir))


def noisy_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest co-located host for each minute in which a host lost CPU time."""
    return incidents.noisy_neighbours(
        read_host_series(spark, data_dir), read_table(spark, data_dir, "hosts")
    )


def incident_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the affected host's metrics before, during and after each reported incident."""
    return incidents.summarize_incident_phases(
        read_host_series(spark, data_dir), read_table(spark, data_dir, "incidents")
    )


def group_saturation_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CPU saturation on related hosts into alert storms, so that each root cause raises a single alert."""
    return incidents.find_saturation_storms(
        read_host_series(spark, data_dir), read_table(spark, data_dir, "hosts")
    )
