"""Encode and decode the row keys and cell values of the keyed table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.clock import format_utc_timestamp, parse_utc_timestamp

_DAY_TIME_PATTERN = r"\d\d \d\d:\d\d:\d\d"


def row_key(ts: str) -> Column:
    """Format a timestamp as a row key, e.g. ``2024-9-03 13:02:03``.

    Only the month is not zero-padded, so keys do not sort chronologically. Use ``parse_row_key_time``
    to compare them.
    """
    return F.regexp_replace(format_utc_timestamp(ts), r"\A(\d{4})-0", "$1-")


def parse_row_key_time(key: str, allow_padded_month: bool = False) -> Column:
    """Parse the timestamp from a row key, returning null if the key is not in the expected format."""
    month_pattern = r"\d\d?" if allow_padded_month else r"[1-9]\d?"
    return parse_utc_timestamp(
        F.col(key), rf"\d{{4}}-{month_pattern}-{_DAY_TIME_PATTERN}"
    )


def sortable_row_key(host_id: str, ts: str) -> Column:
    """Build a composite row key that sorts chronologically per host, e.g. ``17|2024-09-03 13:02:03``."""
    return F.concat(
        F.expr(f"coalesce(CAST({host_id} AS STRING), 'none')"),
        F.lit("|"),
        format_utc_timestamp(ts),
    )


def encode_value(metric: str) -> Column:
    """Encode an integer as four big-endian two's-complement bytes."""
    # Adding 2^33 preserves the low 32 bits and always yields five bytes.
    return F.expr(f"substring(unhex(hex({metric} + {1 << 33}L)), 2)")


def decode_value(cell_value: str) -> Column:
    """Decode a cell value as a signed 32-bit integer, returning null unless it is exactly four bytes."""
    unsigned = f"CAST(conv(hex({cell_value}), 16, 10) AS BIGINT)"
    return F.expr(
        f"if(length({cell_value}) = 4, CAST(shiftright(shiftleft({unsigned}, 32), 32) AS INT), NULL)"
    )
