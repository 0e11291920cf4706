"""Detect secrets in text and link credential parts that are inconclusive on their own.

Long assigned tokens, access keys and long hexadecimal strings are always reported. A short
password, username, host or random-looking token is only a weak candidate. It is reported if an
interval join finds a complementary part nearby in the same scope, which is a block of text
delimited by blank lines or ``[section]`` headers.
"""

import re
from bisect import bisect
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.documents import with_doc_key, map_texts
from fleetgauge.llm.storage import keeps_only_result, materialize
from fleetgauge.llm.text import filter_spans_by_kind

BASE_KINDS = ("assign", "access", "hex")
# Maps each weak kind to the kinds that confirm it. At least one of them must occur nearby.
COMPLEMENTARY_KINDS = {
    "short_secret": ("access", "account", "endpoint"),
    "opaque_token": ("access", "account"),
    "account": ("assign", "hex", "short_secret", "opaque_token"),
    "endpoint": ("assign", "access", "short_secret"),
}
KINDS = (*BASE_KINDS, *COMPLEMENTARY_KINDS)

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
_ASSIGN_OPERATOR_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"([a-z0-9][a-z0-9.-]*[a-z0-9](?::[0-9]+)?)"
_ASSIGNMENT_PATTERN = re.compile(
    rf"(password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR_PATTERN}([A-Za-z0-9+/_.=-]+)",
    _IGNORE_CASE_FLAGS,
)
_MIN_ASSIGNED_VALUE_LENGTH = 12
_LONG_TOKEN_PATTERN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}")
_KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
_OPAQUE_TOKEN_PATTERN = re.compile(r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{24,}")
# The credential part is whichever group matched: the first for a key-value setting, the second for a URL.
_CREDENTIAL_FIELD_PATTERNS = {
    "short_secret": re.compile(
        rf"(?:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|account|private|secret)_?key){_ASSIGN_OPERATOR_PATTERN}"
        r"""([^\s"',;]{4,})|://[^\s:/@]+:([^\s/@]+)@""",
        _IGNORE_CASE_FLAGS,
    ),
    "account": re.compile(
        rf"(?<![a-z])(?:user(?:_?name|[_ ]?id)?|login|uid|account(?:_?id|_?name)?|(?:client|app|key)_?id){_ASSIGN_OPERATOR_PATTERN}"
        r"([a-z0-9._@-]{2,}[a-z0-9])|://([^\s:/@]+):[^\s/@]+@",
        _IGNORE_CASE_FLAGS,
    ),
    "endpoint": re.compile(
        rf"(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGN_OPERATOR_PATTERN}(?![a-z]+://){_HOST_PATTERN}|://(?:[^\s/@]+@)?{_HOST_PATTERN}",
        _IGNORE_CASE_FLAGS,
    ),
}
_PLACEHOLDER_PATTERN = re.compile(
    r"[$<{%].*|[*x.]+|none|null|true|false|changeme", _IGNORE_CASE_FLAGS
)
_SCOPE_BREAK_PATTERN = re.compile(r"\n[ \t\r]*\n|\n\[[\w .-]+\]")
_PARTS_SCHEMA = "parts ARRAY<STRUCT<kind: STRING, start: INT, end: INT, scope: INT>>"


def _find_candidates(text: str) -> Iterator[tuple[str, int, int]]:
    for token in _LONG_TOKEN_PATTERN.finditer(text):
        for kind, pattern in _KEY_PATTERNS.items():
            yield from (
                (kind, *match.span()) for match in pattern.finditer(text, *token.span())
            )
        if _OPAQUE_TOKEN_PATTERN.match(token[0]):
            yield "opaque_token", *token.span()
    if "=" in text or ":" in text:
        yield from (
            ("assign", *match.span())
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH
        )
        for kind, pattern in _CREDENTIAL_FIELD_PATTERNS.items():
            for match in pattern.finditer(text):
                if not _PLACEHOLDER_PATTERN.fullmatch(match[match.lastindex]):
                    yield kind, *match.span(match.lastindex)


def find_credential_parts(text: str) -> list[tuple[str, int, int, int]]:
    """Return ``(kind, start, end, scope)`` for each base span and each weak candidate they do not fully cover."""
    candidates = list(_find_candidates(text))
    if not candidates:
        return []
    base_mask = bytearray(len(text))
    for kind, start, end in candidates:
        if kind in BASE_KINDS:
            base_mask[start:end] = b"\1" * (end - start)
    scope_breaks = [match.start() for match in _SCOPE_BREAK_PATTERN.finditer(text)]
    return [
        (kind, start, end, bisect(scope_breaks, start))
        for kind, start, end in candidates
        if kind in BASE_KINDS or not all(base_mask[start:end])
    ]


@keeps_only_result
def find_secrets(docs: DataFrame, reach: int = 240) -> DataFrame:
    """Return one row per input row with its ``spans`` (``kind``, ``start``, ``end``), sorted by start and kind.

    Offsets are in code points and ``end`` is exclusive. Two parts are linked if they are at most
    ``reach`` characters apart. The interval join uses bins of that width, so its cost stays linear
    even for text with many parts.

    Null or empty text has no spans, and long text is scanned in full. Rows are processed independently,
    regardless of id, so duplicate rows get identical results. Empty input produces no rows.
    """
    scanned = map_texts(
        with_doc_key(docs),
        lambda text: (find_credential_parts(text.decode(errors="replace")),),
        _PARTS_SCHEMA,
    )
    rows = materialize(scanned.withColumn("row_id", F.monotonically_increasing_id()))
    parts = rows.select("row_id", F.explode("parts").alias("part"))

    def explode_to_bins(alias: str, margin: int) -> DataFrame:
        bin_expr = f"explode(sequence((part.start - {margin}) DIV {reach}, (part.end + {margin}) DIV {reach})) AS cell"
        return parts.selectExpr("row_id", "part.scope", f"part AS {alias}", bin_expr)

    complement_map = F.create_map(
        *(
            F.lit(item)
            for kind, complements in COMPLEMENTARY_KINDS.items()
            for item in (kind, list(complements))
        )
    )
    linked = (
        explode_to_bins("weak", reach)
        .filter(F.col("weak.kind").isin(*COMPLEMENTARY_KINDS))
        .join(explode_to_bins("other", 0), ["row_id", "scope", "cell"])
        .filter(
            f"other.start <= weak.end + {reach} AND weak.start <= other.end + {reach}"
        )
        .filter(
            F.array_contains(complement_map[F.col("weak.kind")], F.col("other.kind"))
        )
        .groupBy("row_id")
        .agg(F.collect_set("weak").alias("linked"))
    )
    spans = F.concat(
        filter_spans_by_kind(F.col("parts"), BASE_KINDS),
        F.coalesce("linked", F.array()),
    )
    return rows.join(linked, "row_id", "left").select(
        "doc_id", _sort_spans_by_start(spans).alias("spans"), "text_hash"
    )


def _sort_spans_by_start(spans: Column) -> Column:
    def with_sort_key(part: Column) -> Column:
        span = F.struct(*(part[name].alias(name) for name in ("kind", "start", "end")))
        return F.struct(
            part["start"],
            F.array_position(F.lit(list(KINDS)), part["kind"]),
            span.alias("span"),
        )

    return F.sort_array(F.transform(spans, with_sort_key))["span"]
