"""Detect personal data with rules, then bootstrap further identifiers from the contexts of the matches.

Email addresses, IP addresses, card numbers and phone numbers that pass strict rules are the seeds.
The words around any identifier-like token form lexical patterns, such as ``reach me _``. Patterns
and instances are then scored iteratively (Agichtein and Gravano, "Snowball", 2000): a pattern's
confidence reflects how consistently it matches known instances of one kind, and an unknown instance
takes the confidence of its best pattern. The graph stores only hashes, never raw identifiers.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetgauge.llm.documents import with_doc_key, map_texts
from fleetgauge.llm.storage import keeps_only_result, materialize
from fleetgauge.llm.text import STOP_WORDS

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, *(f"learned_{kind}" for kind in BASE_KINDS))

_ALPHANUMERIC = string.ascii_letters + string.digits
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_OCTET_PATTERN = re.compile(r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")
# Matches an identifier from its first digit or @. Digit groups may be separated by spaces and parentheses.
_IDENTIFIER_PATTERN = re.compile(
    r"[0-9@](?:[A-Za-z0-9._@+/-]|(?<=[0-9)])\x20(?=[0-9(])|\((?=[0-9])|(?<=[0-9])\))*+"
)
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_CONTEXT_CHARS = 48
_MENTIONS_SCHEMA = "mentions ARRAY<STRUCT<kind: STRING, start: INT, end: INT, instance: BIGINT, patterns: ARRAY<BIGINT>>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Parameters for scoring pattern confidence.

    A pattern's confidence for a kind is ``support / (support + negatives + doubt)``. Support is the
    summed confidence of its instances of that kind. Negatives count 1 per instance of another kind
    and ``unknown_weight`` per unknown instance, and ``doubt`` is a smoothing term. A pattern extracts
    instances once it reaches ``min_confidence``, which takes about six seeds by default.
    """

    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    doubt: float = 2.0


def _passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << (i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    # Scanning backwards from each @ takes linear time, unlike trying every start position in a long word.
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_ALPHANUMERIC + "._%+-")
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def find_seeds(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for each strict rule match. Matches of the same kind do not overlap."""
    yield from (("email", *span) for span in _find_emails(text))
    for match in _IP_PATTERN.finditer(text):
        if all(map(_OCTET_PATTERN.fullmatch, match[0].split("."))):
            yield "ip", *match.span()
    for match in _CARD_PATTERN.finditer(text):
        if 16 <= len(
            digits := _NON_DIGIT_PATTERN.sub("", match[0])
        ) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(_NON_DIGIT_PATTERN.sub("", match[0])) <= 15:
            yield "phone", *match.span()


def _find_identifiers(text: str) -> Iterator[tuple[int, int]]:
    min_start = 0
    for suffix in _IDENTIFIER_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : suffix.start()].rstrip(_ALPHANUMERIC + "._+(-")
        )
        end = suffix.start() + len(suffix[0].rstrip("._@+/-)"))
        min_start = suffix.end()
        if end - start >= _MIN_IDENTIFIER_LENGTH:
            yield start, end


def _hash(value: str) -> int:
    return xxh3_64_intdigest(value.lower().encode()) >> 1


def _hash_context_patterns(text: str, start: int, end: int) -> list[int]:
    """Hash a span's contexts: the previous word, the previous two words, and one word on each side.

    Contexts are limited to the same line. Those containing only stop words are skipped.
    """
    before = _CONTEXT_WORD_PATTERN.findall(
        text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2].lower()
    )
    after = _CONTEXT_WORD_PATTERN.findall(
        text[end : end + _CONTEXT_CHARS].partition("\n")[0].lower()
    )
    contexts = {
        (*before[-1:], "_"),
        (*before[-2:], "_"),
        (*before[-1:], "_", *after[:1]),
    }
    return sorted(
        _hash(" ".join(context))
        for context in contexts
        if set(context) - STOP_WORDS - {"_"}
    )


def find_mentions(text: str) -> list[tuple]:
    """Return all seeds and other identifier-like tokens with their patterns. Non-seeds have a null kind."""
    if not _IDENTIFIER_PATTERN.search(text):
        return []
    spans: list[tuple[str | None, int, int]] = list(find_seeds(text))
    seed_mask = bytearray(len(text))
    for _, start, end in spans:
        seed_mask[start:end] = b"\1" * (end - start)
    spans += [
        (None, start, end)
        for start, end in _find_identifiers(text)
        if not any(seed_mask[start:end])
    ]
    return [
        (
            kind,
            start,
            end,
            _hash(text[start:end]),
            _hash_context_patterns(text, start, end),
        )
        for kind, start, end in spans
    ]


def score_instances(mentions: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each seed and each ``instance`` extracted by a trusted pattern.

    Patterns and instances are scored alternately until the number of known instances stops growing.
    """
    edges = materialize(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    seeds = mentions.filter("kind IS NOT NULL").select(
        "instance", F.lit(1.0).alias("confidence"), "kind"
    )

    def select_most_confident(candidates: DataFrame) -> DataFrame:
        best = candidates.groupBy("instance").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        return materialize(best.select("instance", "best.*"))

    known = seeds = select_most_confident(seeds)
    n_known = known.count()
    while True:
        pattern_stats = (
            edges.join(known, "instance", "left")
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("support"), F.count("*").alias("n"))
            .withColumn(
                "weight",
                F.col("n")
                * F.when(F.isnull("kind"), bootstrap.unknown_weight).otherwise(1.0),
            )
        )
        negative_weight = (
            F.sum("weight").over(Window.partitionBy("pattern"))
            - F.col("weight")
            + bootstrap.doubt
        )
        patterns = pattern_stats.withColumn(
            "confidence", F.col("support") / (F.col("support") + negative_weight)
        )
        trusted_patterns = materialize(
            patterns.filter(F.col("confidence") >= bootstrap.min_confidence)
        )
        known = select_most_confident(
            edges.join(trusted_patterns, "pattern").select(*seeds.columns).union(seeds)
        )
        if n_known >= (n_known := known.count()):
            return known


@keeps_only_result
def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return one row per input row with its ``spans`` (``kind``, ``start``, ``end``), sorted by kind and start.

    Offsets are in code points and ``end`` is exclusive. An identifier discovered by patterns is
    tagged at every occurrence as ``learned_<kind>``, after the kind whose contexts it shares.

    Null or empty text has no spans, long text is scanned in full in linear time, and null ids are
    allowed. Patterns count distinct instances, so duplicate texts and rows do not raise confidence
    and get identical results. Empty input produces no rows.
    """
    scanned = map_texts(
        with_doc_key(docs),
        lambda text: (find_mentions(text.decode(errors="replace")),),
        _MENTIONS_SCHEMA,
    )
    rows = materialize(scanned.withColumn("row_id", F.monotonically_increasing_id()))
    mentions = rows.select("row_id", F.inline("mentions"))
    learned_kinds = score_instances(mentions, bootstrap).selectExpr(
        "instance", "'learned_' || kind AS kind"
    )
    learned_mentions = (
        mentions.filter("kind IS NULL").drop("kind").join(learned_kinds, "instance")
    )
    spans = (
        mentions.filter("kind IS NOT NULL")
        .unionByName(learned_mentions)
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_list(_sortable_span()))["span"].alias("spans"))
    )
    rows_with_spans = rows.join(spans, "row_id", "left")
    return rows_with_spans.select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans"), "text_hash"
    )


def _sortable_span() -> Column:
    return F.struct(
        F.array_position(F.lit(list(KINDS)), F.col("kind")),
        F.struct("kind", "start", "end").alias("span"),
    )
