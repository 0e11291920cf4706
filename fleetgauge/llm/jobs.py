"""Jobs that run the operators with their production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality)
and ``pages`` (page_id, url, html). The conversation and embedding reports take a DataFrame as input instead.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import personal_data, secret_scan
from fleetgauge.llm.documents import with_doc_key
from fleetgauge.llm.exact_dedup import find_copies
from fleetgauge.llm.hard_negatives import mine_hard_negatives
from fleetgauge.llm.html_text import extract_main_text
from fleetgauge.llm.jaccard_join import similar_groups
from fleetgauge.llm.line_rules import judge_documents
from fleetgauge.llm.mixing import RateFitConfig, plan_mixture
from fleetgauge.llm.packing import pack_documents
from fleetgauge.llm.prefix_trie import build_prefix_trie, with_end_digests
from fleetgauge.llm.quality import RuleEnsemble
from fleetgauge.llm.sentence_pieces import encode_documents
from fleetgauge.llm.sharding import assign_shards
from fleetgauge.llm.text import format_spans, filter_spans_by_kind
from fleetgauge.plans.shaping import with_columns_no_pushdown
from fleetgauge.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
ROWS_PER_ANCHOR = 50
MIN_QUALITY = 0.3
LANGUAGE_WEIGHTS = {"en": 0.52, "de": 0.18, "fr": 0.18, "es": 0.12}


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece with a checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, EOS_TOKEN_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Fit the rule ensemble, holding out 20% of the labels for evaluation."""
    return RuleEnsemble.fit(docs, labels.filter(~_is_held_out()))


def fit_language_mixture(docs: DataFrame, max_rate: float) -> DataFrame:
    """Fit sampling rates to ``LANGUAGE_WEIGHTS``.

    The classifier is trained on rows with a ``lang``, then classifies every row by its text.
    """
    config = RateFitConfig(max_rate=max_rate)
    return plan_mixture(
        docs,
        docs.select("text", F.col("lang").alias("domain")),
        LANGUAGE_WEIGHTS,
        config,
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return build_packed_pieces(read(spark, data_dir)).drop("token_ids")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets and linked credential parts in each document."""
    return _build_span_report(
        secret_scan.find_secrets(read(spark, data_dir)), secret_scan.BASE_KINDS
    )


def scan_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data and learned identifiers in each document."""
    return _build_span_report(
        personal_data.find_personal_data(read(spark, data_dir)),
        personal_data.BASE_KINDS,
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return similar_groups(read(spark, data_dir), width=4, threshold=0.85).select(
        "doc_id", "n_shingles", "component_id"
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is kept after removing its source's boilerplate."""
    results = judge_documents(read(spark, data_dir)).drop("text_hash", "row_hash")
    return results.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    ).drop("removed_lines")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 16 shards of equal byte size, split by language, source and length."""
    return assign_shards(
        read(spark, data_dir), ("lang", "source", "n_chars"), n_shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_copies(read(spark, data_dir)).drop("text_hash")


def mix_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors and sampling rate (at most 4), plus the shortfall per language."""
    posteriors = (
        F.col("posteriors")[k].alias(f"p_{lang}")
        for k, lang in enumerate([*LANGUAGE_WEIGHTS, "other"])
    )
    shortfalls = (
        F.col("shortfalls")[k].alias(f"shortfall_{lang}")
        for k, lang in enumerate(LANGUAGE_WEIGHTS)
    )
    plan = fit_language_mixture(read(spark, data_dir), max_rate=4.0)
    return plan.select(
        "doc_id",
        "n_rows",
        "tokens",
        *posteriors,
        "rate",
        "copies",
        *shortfalls,
        "converged",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality, and whether its label was held out from training."""
    docs = read(spark, data_dir)
    score = train_quality_model(docs, read(spark, data_dir, "labels")).score(
        F.col("text")
    )
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    scored = with_columns_no_pushdown(with_doc_key(docs), score=score)
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the count and hash of each document's SentencePiece ids, and the hash of the decoded text."""
    model_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE
    )
    return encode_documents(read(spark, data_dir), model_path, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_shared_prefixes(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return each trie node with its subtree's prefix-sharing savings and a hash of the conversations ending there."""
    return with_end_digests(build_prefix_trie(turns, conv_ids)).drop("role", "text")


def build_training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine three hard negatives for each of an anchor's five positives, using every 50th id as an anchor."""
    return mine_hard_negatives(embeddings, F.col("vec_id") % ROWS_PER_ANCHOR == 0)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    spans = F.col("spans")
    return detections.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(spans, [kind])).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(spans, base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )
