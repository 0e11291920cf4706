"""Parsers for captured logs that the strict, positional parser would partly reject."""

import functools
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import lines as text
from fleetgauge.functions.clock import DAY, HOUR, MINUTE
from fleetgauge.operators.parsing import N_METRICS, VALID
from fleetgauge.plans.scans import with_running_aggregates
from fleetgauge.plans.shaping import with_columns_no_pushdown
from fleetgauge.schema import CAPTURE_POSITION, METRIC_COLUMNS, METRICS

# Maps column names to header names: the standard metrics, plus the guest time that newer collectors print.
_HEADER_NAMES = {metric.column: metric.header for metric in METRICS} | {
    "cpu_guest": "gu"
}
_LINES_PER_BUCKET_BITS = 16
_LENIENT_TIMESTAMP_PATTERN = r"\A(\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?+)(?!\d)"
_EPOCH_DAYS_EXPR = "unix_date(add_months(make_date(_fields[0], 1, 1), _fields[1] - 1)) + _fields[2] - 1L"
_ROLLOVER_TIMESTAMP_EXPR = f"timestamp_seconds(({_EPOCH_DAYS_EXPR}) * {DAY} + _fields[3] * {HOUR} + _fields[4] * {MINUTE} + _fields[5])"
# Bounds of the years 1 to 9999, in epoch seconds.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


@functools.cache
def _build_digit_translation() -> tuple[str, str]:
    """Return the non-ASCII decimal digits below U+10000 and their ASCII equivalents."""
    digits = "".join(
        char for char in map(chr, range(0x80, 0x10000)) if char.isdecimal()
    )
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)


def parse_leniently(lines: DataFrame) -> DataFrame:
    """Parse lines, accepting Unicode digits, trailing text after the seconds and timestamp rollover.

    February 30 rolls over into March, and 24:00:00 to the next midnight. ``recovered`` flags
    the samples that the strict parser would have rejected.
    """
    return (
        _with_lenient_fields(lines, "line")
        .filter("_accepted")
        .selectExpr(
            *(column for column in lines.columns if column != "line"),
            *(
                f"_values[{index}] AS {column}"
                for index, column in enumerate(METRIC_COLUMNS)
            ),
            f"{_ROLLOVER_TIMESTAMP_EXPR} AS ts",
            "recovered",
        )
    )


def recover_rejected_lines(classified: DataFrame) -> DataFrame:
    """Leniently reparse lines rejected by ``classify_lines``, marking those that parse as valid and ``recovered``.

    Only lines with an invalid integer or timestamp are reparsed. A line stays malformed if its date
    rolls over into a year that a row key cannot represent.
    """
    candidates = classified.withColumn(
        "_doubtful", F.expr("if(outcome IN ('bad_int', 'bad_timestamp'), line, NULL)")
    )
    reparsed = _with_lenient_fields(candidates, "_doubtful").withColumn(
        "_ts", F.expr(f"if(_accepted, {_ROLLOVER_TIMESTAMP_EXPR}, NULL)")
    )
    is_recovered = (
        f"coalesce(unix_seconds(_ts) BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}, false)"
    )
    lenient_exprs = {
        name: f"_values[{index}]" for index, name in enumerate(METRIC_COLUMNS)
    }
    lenient_exprs |= {"outcome": f"'{VALID}'", "ts": "_ts"}
    updated_columns = {
        name: F.expr(f"if(recovered, {value}, {name})")
        for name, value in lenient_exprs.items()
    }
    flagged = reparsed.withColumn("recovered", F.expr(is_recovered))
    return flagged.withColumns(updated_columns).select(*classified.columns, "recovered")


def _with_lenient_fields(lines: DataFrame, line_column: str) -> DataFrame:
    """Add ``_accepted``, ``_values`` (the metrics), ``_fields`` (the six timestamp fields) and ``recovered``."""
    normalized_line = F.when(
        F.length(line_column) == F.octet_length(line_column), F.col(line_column)
    ).otherwise(F.translate(line_column, *_build_digit_translation()))
    tokens = F.col("_tokens")
    metric_tokens = F.slice(tokens, 1, N_METRICS)
    date_token = F.get(tokens, N_METRICS)
    time_token = F.get(tokens, N_METRICS + 1)
    timestamp_text = F.regexp_extract(
        F.concat(date_token, F.lit(" "), time_token), _LENIENT_TIMESTAMP_PATTERN, 1
    )
    tokenized = (
        lines.withColumn("_ascii", normalized_line)
        .withColumn("_tokens", text.tokenize("_ascii"))
        .withColumns(
            {"_integers": text.to_integers(metric_tokens), "_stamp": timestamp_text}
        )
    )
    # Both parsers ignore tokens after the timestamp, so digits translated there don't count.
    n_parsed_tokens = N_METRICS + 2
    was_translated = F.when(
        F.col("_ascii") != F.col(line_column),
        F.slice(text.tokenize(line_column), 1, n_parsed_tokens)
        != F.slice(tokens, 1, n_parsed_tokens),
    ).otherwise(False)
    return with_columns_no_pushdown(
        tokenized,
        _accepted=F.expr("_stamp <> ''")
        & text.are_integers(metric_tokens, "_integers"),
        _values=F.col("_integers"),
        _fields=text.to_integers(F.split("_stamp", "[- :]")),
        recovered=was_translated
        | text.parse_timestamp_tokens(date_token, time_token).isNull(),
    )


def parse_by_header(lines: DataFrame) -> DataFrame:
    """Parse each line using the nearest preceding header in its capture, falling back to the standard layout.

    Metrics missing from the header are null, and unknown header names are ignored. Lines must
    be unique by capture and line number.
    """
    header_names_sql = "slice(_tokens, 1, size(_tokens) - 1)"
    positions_sql = ", ".join(
        f"int(array_position({header_names_sql}, '{name}'))"
        for name in _HEADER_NAMES.values()
    )
    header_layout = F.expr(
        f"struct(line_no, size(_tokens) - 1 AS width, array({positions_sql}) AS places)"
    )
    standard_positions_sql = ", ".join(
        str(index + 1 if index < N_METRICS else 0)
        for index in range(len(_HEADER_NAMES))
    )
    standard_layout = F.expr(
        f"struct(0L AS line_no, {N_METRICS} AS width, array({standard_positions_sql}) AS places)"
    )

    is_header = text.trim_line("line").rlike(r"\Ar\s++b(?:\s|\z)")
    headers = (
        lines.filter(is_header)
        .withColumn("_tokens", text.tokenize("line"))
        .withColumn("_own", header_layout)
    )
    lines_with_header = with_running_aggregates(
        lines.filter(~is_header).unionByName(
            headers.select(*CAPTURE_POSITION, "_own"), allowMissingColumns=True
        ),
        ["capture_id"],
        F.shiftright("line_no", _LINES_PER_BUCKET_BITS),
        ["line_no"],
        maxima={"_header": F.col("_own")},
    ).filter("_own IS NULL")

    tokens = F.col("_tokens")
    width = F.col("_layout.width")
    metric_tokens = F.slice(tokens, 1, width)
    tokenized = lines_with_header.withColumns(
        {
            "_layout": F.coalesce("_header", standard_layout),
            "_tokens": text.tokenize("line"),
        }
    ).withColumn("_integers", text.to_integers(metric_tokens))
    timestamp = text.parse_timestamp_tokens(
        F.get(tokens, width), F.get(tokens, width + 1)
    )
    parsed = with_columns_no_pushdown(
        tokenized,
        _values=F.col("_integers"),
        ts=F.when(text.are_integers(metric_tokens, "_integers"), timestamp),
    )
    return parsed.filter("ts IS NOT NULL").selectExpr(
        *(column for column in lines.columns if column != "line"),
        "ts",
        *(
            f"get(_values, _layout.places[{index}] - 1) AS {column}"
            for index, column in enumerate(_HEADER_NAMES)
        ),
    )
