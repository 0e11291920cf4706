"""Decode messages into lines and parse the lines into typed samples or rejected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import lines as text
from fleetgauge.plans.shaping import with_columns_no_pushdown
from fleetgauge.schema import METRIC_COLUMNS

N_METRICS = len(METRIC_COLUMNS)
N_TOKENS = N_METRICS + 2

VALID = "valid"
NOISE = "noise"
# Reasons for rejecting a malformed line, in order of precedence.
REJECT_REASONS = ("null_value", "too_few_tokens", "bad_int", "bad_timestamp")
IS_MALFORMED = f"outcome NOT IN ('{VALID}', '{NOISE}')"


class MalformedLineError(ValueError):
    """Raised when input that must be well formed contains a malformed line."""


def to_lines(messages: DataFrame) -> DataFrame:
    """Decode each message value into ``line`` and drop the topic, timestamp type, key and raw value."""
    return messages.withColumns(
        {"line": text.decode_utf8("msg_value"), "n_bytes": F.length("msg_value")}
    ).drop("topic", "timestamp_type", "msg_key", "msg_value")


def drop_noise(lines: DataFrame) -> DataFrame:
    """Drop blank and single-word lines. Header lines and null lines are kept and rejected downstream."""
    return lines.filter(~text.is_noise("line"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``n_tokens`` to every line, and the parsed metrics and ``ts`` to valid lines.

    The outcome is ``valid``, ``noise`` or one of ``REJECT_REASONS``. Metrics are mapped by position and
    are not range-checked. Tokens after the timestamp, such as a time zone, are ignored.
    """
    tokens = F.col("_tokens")
    metric_tokens = F.slice(tokens, 1, N_METRICS)
    tokenized = lines.withColumn("_tokens", text.tokenize("line")).withColumns(
        {
            "_integers": text.to_integers(metric_tokens),
            "_stamp": text.parse_timestamp_tokens(
                F.get(tokens, N_METRICS), F.get(tokens, N_METRICS + 1)
            ),
        }
    )
    outcome = (
        F.when(F.isnull("line"), "null_value")
        .when(
            F.array_size(tokens) < N_TOKENS,
            F.when(text.is_noise("line"), NOISE).otherwise("too_few_tokens"),
        )
        .when(~text.are_integers(metric_tokens, "_integers"), "bad_int")
        .when(F.isnull("_stamp"), "bad_timestamp")
        .otherwise(VALID)
    )
    parsed = with_columns_no_pushdown(
        tokenized,
        outcome=outcome,
        n_tokens=F.array_size(tokens),
        _values=F.col("_integers"),
        ts=F.col("_stamp"),
    )
    metric_exprs = (
        f"get(_values, {i}) AS {column}" for i, column in enumerate(METRIC_COLUMNS)
    )
    return parsed.selectExpr(*lines.columns, "outcome", "n_tokens", *metric_exprs, "ts")


def get_valid_samples(classified: DataFrame) -> DataFrame:
    """Return the valid lines from ``classify_lines`` as samples."""
    return classified.filter(f"outcome = '{VALID}'").drop(
        "line", "n_bytes", "outcome", "n_tokens"
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse a topic's messages into samples, silently dropping noise and malformed lines."""
    return get_valid_samples(classify_lines(to_lines(messages)))


def get_rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the malformed lines from ``classify_lines`` with ``reason`` and, for a bad integer, ``bad_token``."""
    is_invalid = F.transform(
        F.slice(text.tokenize("line"), 1, N_METRICS),
        lambda token: text.to_integer(token).isNull(),
    )
    bad_token_position = F.when(
        F.expr("outcome = 'bad_int'"), F.array_position(is_invalid, True).cast("int")
    )
    return (
        classified.filter(IS_MALFORMED)
        .withColumn("bad_token", bad_token_position)
        .withColumnRenamed("outcome", "reason")
        .drop(*METRIC_COLUMNS, "ts")
    )


def require_well_formed(classified: DataFrame, *order_by: str) -> None:
    """Raise ``MalformedLineError`` if any line is malformed, reporting the first one in ``order_by`` order."""
    bad_row = (
        get_rejected_lines(classified)
        .withColumn("line", F.left("line", F.lit(200)))
        .orderBy(*order_by or ["line"])
        .first()
    )
    if bad_row is not None:
        raise MalformedLineError(f"malformed line: {bad_row.asDict()}")
