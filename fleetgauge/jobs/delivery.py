"""Reports on data that is lost, delayed or overwritten between the collector and the stores."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs._inputs import (
    read_host_series,
    read_metric_messages,
    open_metrics_topic,
)
from fleetgauge.operators import batching, delivery, series
from fleetgauge.operators.parsing import classify_lines, parse_messages, to_lines
from fleetgauge.sources.tables import read_table


def line_quality_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines, and rejected lines by reason, per host and day."""
    return delivery.summarize_line_quality(
        classify_lines(to_lines(read_metric_messages(spark, data_dir)))
    )


def first_per_batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the samples dropped and CPU peaks missed by keeping only the first sample of each batch."""
    return batching.compute_sampling_loss(
        parse_messages(batching.assign_batches(read_metric_messages(spark, data_dir)))
    )


def row_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples per day that a timestamp-only row key would overwrite, within and across hosts."""
    return delivery.count_row_key_collisions(
        read_table(spark, data_dir, "machine_samples")
    )


def downtime_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer outages and the messages missed during each, for backfill planning."""
    return delivery.downtime_losses(
        open_metrics_topic(spark, data_dir).read(),
        read_table(spark, data_dir, "consumer_runs"),
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each topic partition, which indicate lost messages."""
    return delivery.offset_gaps(read_table(spark, data_dir, "topic_messages"))


def arrival_delay_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery latency, clock skew and out-of-order arrivals per host."""
    return delivery.compute_arrival_delays(
        read_table(spark, data_dir, "machine_samples")
    )


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each host's per-second time series."""
    return series.find_sampling_gaps(read_host_series(spark, data_dir))
