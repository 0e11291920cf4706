"""Jobs that parse raw messages and captured lines into typed samples, end to end or one stage at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import lines as text
from fleetgauge.functions.cells import row_key
from fleetgauge.jobs._inputs import read_metric_messages, open_metrics_topic, workspace
from fleetgauge.operators import batching, dialects, parsing
from fleetgauge.operators.parsing import N_METRICS
from fleetgauge.plans.shaping import repartition_small_input
from fleetgauge.schema import METRIC_COLUMNS, METRICS_DDL, POSITION_COLUMNS
from fleetgauge.sources.tables import read_table
from fleetgauge.stores.quarantine import Quarantine
from fleetgauge.stores.table import Table
from fleetgauge.streaming.job import write_stream_to_parquet

_POSITION_DDL = "src_partition INT, src_offset BIGINT"


def decode_messages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the metrics topic and decode keys and values to text, flagging invalid UTF-8."""
    decoded_df = (
        open_metrics_topic(spark, data_dir)
        .subscribe()
        .select(
            *POSITION_COLUMNS,
            "arrival_ts",
            "host_id",
            text.decode_utf8("msg_key").alias("key_text"),
            text.decode_utf8("msg_value").alias("line"),
            (
                text.has_invalid_utf8("msg_key") | text.has_invalid_utf8("msg_value")
            ).alias("had_bad_bytes"),
        )
    )
    return write_stream_to_parquet(decoded_df, f"{workspace(spark, work_dir)}/decoded")


def parse_samples(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse the topic's valid lines and write them to a table with 17 integer metrics and a timestamp."""
    schema = f"{_POSITION_DDL}, host_id BIGINT, arrival_ts TIMESTAMP, batch_id BIGINT, {METRICS_DDL}, ts TIMESTAMP"
    samples = parsing.parse_messages(
        batching.assign_batches(read_metric_messages(spark, data_dir))
    )
    return Table(spark, f"{workspace(spark, work_dir)}/samples", schema).refresh(
        samples
    )


def validate_samples(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, fail: bool = False
) -> DataFrame:
    """Quarantine every malformed message with its rejection reason and offending token.

    If ``fail`` is set, raise ``MalformedLineError`` on the first one instead, before anything is written.
    """
    lines = parsing.classify_lines(
        parsing.to_lines(read_metric_messages(spark, data_dir))
    )
    if fail:
        parsing.require_well_formed(lines)
    quarantine = Quarantine(spark, f"{workspace(spark, work_dir)}/quarantine")
    quarantine.add_unseen(parsing.get_rejected_lines(lines), POSITION_COLUMNS)
    return quarantine.read().select(
        *POSITION_COLUMNS, "host_id", "line", "n_tokens", "reason", "bad_token"
    )


def parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse captured lines, recovering rolled-over dates, suffixed times and non-ASCII digits."""
    return dialects.parse_leniently(_read_distinct_lines(spark, data_dir))


def parse_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse captured lines using their headers, so that added or missing columns do not cause dropped samples."""
    return dialects.parse_by_header(_read_distinct_lines(spark, data_dir))


def subscribe_topic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream all partitions of the metrics topic into a table of raw records, ignoring other topics."""
    records = (
        open_metrics_topic(spark, data_dir)
        .subscribe()
        .select(
            "topic",
            *POSITION_COLUMNS,
            "arrival_ts",
            "timestamp_type",
            "host_id",
            "msg_key",
            "msg_value",
        )
    )
    stored_df = write_stream_to_parquet(
        records, f"{workspace(spark, work_dir)}/records"
    )
    return stored_df.selectExpr(
        *stored_df.columns[:-2],
        "hex(msg_key) AS key_hex",
        "hex(msg_value) AS value_hex",
    )


def project_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each message's partition, offset and line, dropping the remaining metadata."""
    return parsing.to_lines(open_metrics_topic(spark, data_dir).read()).select(
        *POSITION_COLUMNS, "line"
    )


def drop_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's lines, excluding blank and single-word lines."""
    return parsing.drop_noise(project_payload(spark, data_dir))


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each non-noise line into one row per token, numbered from 1."""
    tokens = _tokens(spark, data_dir).selectExpr(
        *POSITION_COLUMNS, "posexplode(tokens) AS (place, token)"
    )
    return tokens.selectExpr(*POSITION_COLUMNS, "place + 1 AS token_no", "token")


def cast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the first 17 tokens of each line to integers, returning null for invalid tokens."""
    metric_values = F.transform(F.slice("tokens", 1, N_METRICS), text.to_integer)
    return (
        _tokens(spark, data_dir)
        .withColumn("integers", metric_values)
        .selectExpr(
            *POSITION_COLUMNS,
            *(
                f"get(integers, {index}) AS {column}"
                for index, column in enumerate(METRIC_COLUMNS)
            ),
        )
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse tokens 18 and 19 of each line as a timestamp (null if invalid), ignoring the other tokens."""
    timestamp = text.parse_timestamp_tokens(
        F.get("tokens", N_METRICS), F.get("tokens", N_METRICS + 1)
    )
    return _tokens(spark, data_dir).select(*POSITION_COLUMNS, timestamp.alias("ts"))


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message to a two-second batch by arrival time."""
    return batching.assign_batches(
        open_metrics_topic(spark, data_dir)
        .read()
        .select(*POSITION_COLUMNS, "arrival_ts")
    )


def first_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample that a first-per-batch consumer would store for each batch, with its row key."""
    samples = parsing.parse_messages(
        batching.assign_batches(read_metric_messages(spark, data_dir))
    )
    return batching.first_per_batch(samples).select(
        "batch_id",
        *POSITION_COLUMNS,
        "host_id",
        row_key("ts").alias("row_key"),
        "ts",
        *METRIC_COLUMNS,
    )


def _read_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "collector_lines").drop("captured_ts").distinct()
    )


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = parsing.drop_noise(
        parsing.to_lines(open_metrics_topic(spark, data_dir).read())
    )
    return repartition_small_input(lines).select(
        *POSITION_COLUMNS, text.tokenize("line").alias("tokens")
    )
