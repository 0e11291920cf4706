"""Column expressions and word lists for plain text."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_BYTES = b" \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all an and are as at be been but by can for from had has have he her his if in is it its
    more not of on or our she so than that the their there they this to was we were when which who will with
    would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat im ist mit
    nach nicht oder sich sie sind und von war wie wird zu zum
    à au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas plus pour que qui sa se
    son sont sur un une
    al como con del el este fue las lo los más no o para pero por su sus una y
    """.split())


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def hash_to_unit_interval(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a ``[kind]`` placeholder. Overlapping spans share one placeholder."""

    def mask_next_span(acc: Column, span: Column) -> Column:
        gap = F.substring(
            text, acc.done + 1, F.greatest(span.start - acc.done, F.lit(0))
        )
        masked = F.when(
            span.start >= acc.done,
            F.concat(acc.head, gap, F.lit("["), span.kind, F.lit("]")),
        )
        return F.struct(
            masked.otherwise(acc.head).alias("head"),
            F.greatest(acc.done, span.end).alias("done"),
        )

    sorted_spans = F.array_sort(spans, lambda left, right: left.start - right.start)
    initial = F.struct(F.lit("").alias("head"), F.lit(0).alias("done"))
    return F.aggregate(
        sorted_spans,
        initial,
        mask_next_span,
        lambda acc: F.concat(acc.head, F.substr(text, acc.done + 1)),
    )
