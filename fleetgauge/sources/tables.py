"""Explicit schemas and readers for the exported tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.filesystem import Location
from fleetgauge.schema import METRICS_DDL

SCHEMAS = {
    "machine_samples": f"sample_id BIGINT, host_id BIGINT, arrival_ts TIMESTAMP, ts TIMESTAMP, {METRICS_DDL}",
    "topic_messages": (
        "src_offset BIGINT, src_partition INT, topic STRING, arrival_ts TIMESTAMP, timestamp_type INT, "
        "host_id BIGINT, msg_key BINARY, msg_value BINARY"
    ),
    "collector_lines": "capture_id BIGINT, line_no BIGINT, host_id BIGINT, captured_ts TIMESTAMP, line STRING",
    "stored_cells": (
        "put_id BIGINT, host_id BIGINT, row_key STRING, family STRING, qualifier STRING, "
        "cell_value BINARY, written_ts TIMESTAMP"
    ),
    "indexed_docs": "doc_id STRING, host_id BIGINT, indexed_ts TIMESTAMP, doc STRING",
    "hosts": (
        "host_id BIGINT, host_name STRING, host_role STRING, zone_name STRING, service_id BIGINT, "
        "hypervisor_id BIGINT, cpu_cores INT, mem_total_kib BIGINT"
    ),
    "incidents": (
        "incident_id BIGINT, host_id BIGINT, started_ts TIMESTAMP, ended_ts TIMESTAMP, kind STRING, note STRING"
    ),
    "consumer_runs": "run_id BIGINT, started_ts TIMESTAMP, stopped_ts TIMESTAMP",
    "alert_rules": (
        "rule_id BIGINT, metric STRING, direction STRING, threshold INT, min_samples INT, host_role STRING"
    ),
}

STEP_BYTES_SETTING = "spark.fleetgauge.stepBytes"
_STEP_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def get_step_bytes(spark: SparkSession) -> int:
    """Return the configured input bytes per micro-batch, defaulting to about two tasks per core."""
    default_bytes = _STEP_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(STEP_BYTES_SETTING, str(default_bytes)))


def stream_files(
    spark: SparkSession, path: str, schema: str, bounded: bool = True
) -> DataFrame:
    """Stream the Parquet files at or below ``path``, limited to ``get_step_bytes`` per micro-batch if ``bounded``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if bounded:
        reader = reader.option("maxBytesPerTrigger", get_step_bytes(spark))
    if Location(spark, path).is_file():
        # The file source accepts only directories and globs, so convert a single file path to a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)
