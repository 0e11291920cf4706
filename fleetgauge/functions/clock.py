"""UTC date and time arithmetic that does not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def slot(ts: str, seconds: int, shift: int = 0) -> Column:
    """Return the epoch-based index of the time bucket of width ``seconds`` that contains ``ts + shift``."""
    return F.expr(f"floor((unix_seconds({ts}) + {shift}) / {seconds})")


def floor_timestamp(ts: str, seconds: int) -> Column:
    """Round ``ts`` down to the start of its time bucket of width ``seconds``."""
    return F.expr(
        f"timestamp_seconds(unix_seconds({ts}) - pmod(unix_seconds({ts}), {seconds}))"
    )


def add_seconds(ts: str, seconds: int) -> Column:
    """Add ``seconds`` to ``ts``."""
    return F.expr(f"timestamp_micros(unix_micros({ts}) + {seconds * 1_000_000}L)")


def utc_date(ts: str) -> Column:
    return F.date_from_unix_date(slot(ts, DAY).cast("int"))


def utc_day_start(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.lit((day - date(1970, 1, 1)).days * DAY))


def format_utc_timestamp(ts: str) -> Column:
    """Format ``ts`` as a zero-padded UTC string with second precision, e.g. ``2024-09-03 13:02:03``."""
    return F.expr(
        f"CAST(timestampadd(SECOND, unix_seconds({ts}), TIMESTAMP_NTZ '1970-01-01') AS STRING)"
    )


def parse_utc_timestamp(text: Column, pattern: str) -> Column:
    """Parse a year-month-day UTC timestamp, returning null unless it is valid and fully matches ``pattern``."""
    return F.when(
        text.rlike(rf"\A(?!0000){pattern}\z"),
        F.concat(text, F.lit("Z")).try_cast("timestamp"),
    )
