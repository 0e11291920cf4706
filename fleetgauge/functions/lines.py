"""Decode and tokenize collector lines, and parse their integers and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.clock import parse_utc_timestamp

_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))
_TIMESTAMP_PATTERN = r"\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?"


def decode_utf8(raw: str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte or truncated sequence with U+FFFD."""
    return F.expr(f"make_valid_utf8(CAST({raw} AS STRING))")


def has_invalid_utf8(raw: str) -> Column:
    return F.expr(f"coalesce(NOT is_valid_utf8(CAST({raw} AS STRING)), false)")


def trim_line(line: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters."""
    return F.btrim(line, F.lit(_SPACE_AND_CONTROLS))


def is_noise(line: Column | str) -> Column:
    """Return true for a blank line or a single word of ASCII letters. A null line is not noise."""
    return F.coalesce(trim_line(line).rlike(r"\A[A-Za-z]*+\z"), F.lit(False))


def tokenize(line: Column | str) -> Column:
    """Split the trimmed line on runs of ASCII whitespace. A blank line yields one empty token."""
    return F.split(trim_line(line), r"\s+")


def to_integers(tokens: Column) -> Column:
    """Cast the tokens to 32-bit integers, with null for any that cannot be cast.

    The cast ignores control characters around a number, so validate the result with ``are_integers``.
    """
    return tokens.try_cast("array<int>")


def are_integers(tokens: Column, integers: Column | str) -> Column:
    """Return true if all tokens are signed ASCII integers. ``integers`` is the result of ``to_integers(tokens)``."""
    return (
        F.concat_ws("", tokens).rlike(r"\A[0-9+-]*+\z")
        & F.get(F.sort_array(integers), 0).isNotNull()
    )


def to_integer(token: Column) -> Column:
    """Parse a token as a signed 32-bit integer in ASCII digits, returning null if invalid."""
    return F.when(token.rlike(r"\A[+-]?\d++\z"), token.try_cast("int"))


def parse_timestamp_tokens(date_token: Column, time_token: Column) -> Column:
    """Parse date and time tokens (zero-padding optional) as a UTC timestamp, returning null if invalid."""
    return parse_utc_timestamp(
        F.concat(date_token, F.lit(" "), time_token), _TIMESTAMP_PATTERN
    )
