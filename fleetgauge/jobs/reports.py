"""Dashboards and capacity reports over the sample archive."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs._inputs import (
    read_daily_host_series,
    read_host_series,
    read_raw_samples,
)
from fleetgauge.operators import fleet, series
from fleetgauge.sources.tables import read_table


def fleet_usage_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet load by day, zone and role, with all subtotals and the grand total."""
    return fleet.compute_usage_subtotals(
        read_host_series(spark, data_dir), read_table(spark, data_dir, "hosts")
    )


def host_capacity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact CPU and memory usage percentiles per host for capacity planning."""
    return fleet.compute_capacity_percentiles(
        read_host_series(spark, data_dir), read_table(spark, data_dir, "hosts")
    )


def busiest_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by average CPU usage for each day."""
    return fleet.rank_busiest_hosts(
        read_host_series(spark, data_dir), read_table(spark, data_dir, "hosts")
    )


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each metric per host role."""
    return fleet.compute_metric_histograms(
        read_host_series(spark, data_dir), read_table(spark, data_dir, "hosts")
    )


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise metric correlations per host role."""
    return fleet.compute_metric_correlations(
        read_host_series(spark, data_dir), read_table(spark, data_dir, "hosts")
    )


def approx_fleet_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly percentiles of each metric per zone."""
    samples, hosts = (
        read_table(spark, data_dir, name) for name in ("machine_samples", "hosts")
    )
    return fleet.estimate_monthly_percentiles(samples, hosts)


def approx_active_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active hosts and row keys per day, and distinct hosts over the trailing 30 days."""
    return fleet.estimate_active_hosts(read_table(spark, data_dir, "machine_samples"))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to nine consecutive missing seconds in each host's series by interpolation."""
    return series.fill_short_gaps(read_raw_samples(spark, data_dir))


def downsample_for_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series to the first, last, minimum and maximum points of each five-minute window."""
    return series.downsample(read_daily_host_series(spark, data_dir))


def load_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's 1-, 5- and 15-minute load averages at every sample."""
    return series.load_averages(read_daily_host_series(spark, data_dir))
