"""Input readers and helpers shared by the jobs."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.documents import parse_documents
from fleetgauge.operators.series import deduplicate_samples, deduplicate_samples_by_day
from fleetgauge.plans.scratch import create_scratch_dir
from fleetgauge.plans.shaping import repartition_small_input
from fleetgauge.sources.tables import SCHEMAS, read_table, stream_files, table_path
from fleetgauge.sources.topic import FolderTopic


def workspace(spark: SparkSession, work_dir: str | None) -> str:
    return work_dir or create_scratch_dir(spark, "job")


def open_metrics_topic(spark: SparkSession, data_dir: str) -> FolderTopic:
    return FolderTopic(spark, table_path(data_dir, "topic_messages"))


def read_metric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(open_metrics_topic(spark, data_dir).read())


def stream_collector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(
        spark, table_path(data_dir, "collector_lines"), SCHEMAS["collector_lines"]
    )


def read_raw_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "machine_samples")


def read_host_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_samples(read_raw_samples(spark, data_dir))


def read_daily_host_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_samples_by_day(read_raw_samples(spark, data_dir))


def read_parsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_documents(
        repartition_small_input(read_table(spark, data_dir, "indexed_docs"))
    )
