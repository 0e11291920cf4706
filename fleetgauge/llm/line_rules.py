"""Word- and line-level quality filters with frequency-based boilerplate detection. Runs entirely in the JVM.

A line that appears in many documents from the same host is treated as part of the host's template.
Such lines are removed, and documents that consist mostly of them are rejected. Texts are read once
and never shuffled; only the hashes and word counts of their lines are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.documents import DOC_KEY_COLUMNS, with_doc_key, join_rows, row_hash
from fleetgauge.llm.storage import keeps_only_result, materialize
from fleetgauge.llm.text import SYMBOL_PATTERN, count_matches, bind_once, words


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds that a document must meet to be kept.

    A line is boilerplate if it appears in more than ``line_share`` of a host's texts, with that cutoff
    clamped between ``line_floor`` and ``line_ceiling`` texts. A document is rejected if removing
    boilerplate leaves fewer than ``min_words_left`` words, or less than ``min_share_left`` of its words.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    line_share: float = 0.01
    line_floor: int = 3
    line_ceiling: int = 100
    min_words_left: int = 10
    min_share_left: float = 0.4


def count_repeated_words(all_words: Column, window: int) -> Column:
    """Count the words covered by repeated n-grams of ``window`` words, including their first occurrence."""

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(word_hashes) - window + 1)
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, window))
        )

    def keep_duplicates(sorted_ngrams: Column) -> Column:
        def has_same_hash(i: Column, ngram: Column) -> Column:
            return F.get(sorted_ngrams, i)["hash"] == ngram["hash"]

        return F.filter(
            sorted_ngrams,
            lambda ngram, i: has_same_hash(i - 1, ngram) | has_same_hash(i + 1, ngram),
        )

    def accumulate_coverage(acc: Column, start: Column) -> Column:
        newly_covered = F.least(start + window - acc["end"], F.lit(window))
        return F.struct(
            (acc["total"] + newly_covered).alias("total"), (start + window).alias("end")
        )

    def count_covered_words(ngrams: Column) -> Column:
        indexed_ngrams = F.transform(
            ngrams, lambda ngram, i: F.struct(ngram.alias("hash"), i.alias("start"))
        )
        starts = F.sort_array(
            bind_once(F.sort_array(indexed_ngrams), keep_duplicates)["start"]
        )
        initial = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
        total = F.aggregate(
            starts, initial, accumulate_coverage, lambda acc: acc["total"]
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), total
        ).otherwise(0)

    ngrams = bind_once(
        F.transform(all_words, lambda word: F.xxhash64(word)), hash_ngrams
    )
    return (
        F.when(F.size(all_words) > window, bind_once(ngrams, count_covered_words))
        .otherwise(0)
        .cast("long")
    )


def _profile_text(text: Column, window: int) -> Column:
    """Return a struct of text statistics, including the normalized hash and word count of each line."""

    def profile_line(line_words: Column) -> Column:
        normalized = F.regexp_replace(
            F.lower(F.array_join(line_words, " ")), "[0-9]+", "0"
        )
        return F.struct(
            F.xxhash64(normalized).alias("line_hash"),
            F.size(line_words).alias("line_words"),
        )

    def compute_stats(
        lines: Column, words_by_line: Column, all_words: Column
    ) -> Column:
        non_blank_lines = F.filter(
            lines, lambda _, i: F.size(F.get(words_by_line, i)) > 0
        )
        return F.struct(
            F.size(all_words).cast("long").alias("n_words"),
            F.length(F.array_join(all_words, "")).cast("long").alias("word_chars"),
            count_matches(text, SYMBOL_PATTERN).alias("n_symbols"),
            (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines)))
            .cast("long")
            .alias("n_dup_lines"),
            count_repeated_words(all_words, window).alias("n_repeat_words"),
            F.transform(words_by_line, profile_line).alias("lines"),
        )

    def tokenize_and_profile(lines: Column) -> Column:
        words_by_line = F.transform(lines, words)
        return bind_once(
            words_by_line,
            lambda tokenized: bind_once(
                F.flatten(tokenized),
                lambda all_words: compute_stats(lines, tokenized, all_words),
            ),
        )

    return bind_once(F.split(text, "\n"), tokenize_and_profile)


@keeps_only_result
def judge_documents(
    docs: DataFrame, host: str = "source", limits: FilterThresholds = FilterThresholds()
) -> DataFrame:
    """Return text statistics, ``base_failed``, ``removed_lines`` and ``kept`` for each row of ``docs``.

    A document fails the base rules if it has too few words or too much repetition. Lines are compared
    after lowercasing and normalizing whitespace and numbers. ``removed_lines`` holds the zero-based
    indices of the boilerplate lines, and ``n_removed_words`` is their total word count.

    Each line is counted once per distinct text, so exact duplicates and repeated rows do not turn a text
    into boilerplate. Null texts have no words, long texts are not truncated, and rows with a null ``host``
    are grouped as one host. Null ids are allowed. Empty input returns no rows.
    """
    profiles = materialize(
        with_doc_key(docs, F.xxhash64(host).alias("host"), row_hash()).select(
            *DOC_KEY_COLUMNS,
            "host",
            "row_hash",
            F.inline(F.array(_profile_text(F.col("text"), limits.window))),
        )
    )
    text_key = ["host", "text_hash"]
    texts = materialize(profiles.select(*text_key, "lines").dropDuplicates(text_key))
    lines = texts.select(*text_key, F.posexplode("lines").alias("at", "line")).select(
        *text_key, "at", "line.*"
    )

    cutoff = F.least(
        F.greatest(F.count("*") * limits.line_share, F.lit(limits.line_floor)),
        F.lit(limits.line_ceiling),
    )
    distinct_lines = F.array_distinct(
        F.filter("lines", lambda line: line["line_words"] > 0)["line_hash"]
    )
    boilerplate = materialize(
        texts.select("host", F.explode(distinct_lines).alias("line_hash"))
        .groupBy("host", "line_hash")
        .agg(F.count("*").alias("n_texts"))
        .filter(F.col("n_texts") > min(limits.line_floor, limits.line_ceiling))
        .join(texts.groupBy("host").agg(cutoff.alias("limit")), "host")
        .filter("n_texts > limit")
        .select("host", "line_hash")
    )
    # Materialize first: large duplicate groups skew the join key, and Spark only splits skew in joins of plain tables.
    removed_lines = materialize(
        lines.join(boilerplate, ["host", "line_hash"], "semi")
        .groupBy(*text_key)
        .agg(
            F.sort_array(F.collect_list("at")).alias("removed_lines"),
            F.sum("line_words").alias("n_removed_words"),
        )
    )

    doc_stats = (
        profiles.drop("lines")
        .join(removed_lines, text_key, "left")
        .fillna(0, ["n_removed_words"])
    )
    n_words = F.col("n_words")
    n_remaining = F.col("n_words") - F.col("n_removed_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_few_remaining = (n_remaining < limits.min_words_left) | (
        n_remaining < limits.min_share_left * n_words
    )
    return doc_stats.select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_remaining).alias("kept"),
        "n_removed_words",
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        "text_hash",
        "row_hash",
    )


def strip_boilerplate(
    docs: DataFrame, host: str = "source", limits: FilterThresholds = FilterThresholds()
) -> DataFrame:
    """Return the rows that pass ``judge_documents``, with all their columns and boilerplate removed from ``text``."""
    filter_results = judge_documents(docs, host, limits)
    valid_docs = join_rows(
        docs,
        filter_results.filter("kept").select(
            *DOC_KEY_COLUMNS, "row_hash", "removed_lines"
        ),
    )

    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(indices, lambda i: F.get(lines, i)), "\n")

    stripped = F.col("document").withField(
        "text", bind_once(F.split("document.text", "\n"), join_remaining_lines)
    )
    return valid_docs.select(stripped.alias("document")).select("document.*")
