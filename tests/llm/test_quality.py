import math
import re
import unicodedata
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import quality
from fleetgauge.llm.jobs import train_quality_model, read, score_quality
from fleetgauge.llm.quality import RuleEnsemble
from fleetgauge.llm.text import STOP_WORDS
from tests.llm.support import (
    make_documents_df,
    make_documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def make_quality_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id LONG, quality INT")


def test_model_is_accurate_on_held_out_documents(spark, small_data):
    scored_rows = (
        score_quality(spark, small_data)
        .join(read(spark, small_data, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored_rows)
    assert (
        np.mean([row.predicted == row.quality for row in scored_rows if row.held_out])
        > 0.95
    )


def compute_text_statistics(text: str) -> dict[str, float]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if line]
    n_chars, n_words, n_lines = (max(len(parts), 1) for parts in (text, words, lines))
    return {
        "n_words": len(words),
        "chars_per_word": len(text) / n_words,
        "words_per_line": len(words) / n_lines,
        "symbol_share": len(re.findall("[#*$%&|<>]", text)) / n_chars,
        "capital_share": sum(unicodedata.category(char) == "Lu" for char in text)
        / n_chars,
        "digit_share": len(re.findall("[0-9]", text)) / n_chars,
        "exclamations_per_word": (text.count("!") + text.count("?")) / n_words,
        "stop_word_share": sum(word in STOP_WORDS for word in words) / n_words,
        "stutter_share": sum(a == b for a, b in zip(words, words[1:])) / n_words,
        "distinct_line_share": len(set(lines)) / n_lines,
    }


def test_compiled_scores_match_rule_by_rule_evaluation(spark, small_data):
    docs = read(spark, small_data)
    model = train_quality_model(docs, read(spark, small_data, "labels"))

    def compute_expected_score(text: str) -> float:
        stats = compute_text_statistics(text)
        matched_weights = (
            w
            for rule, w in model.weights.items()
            if all((stats[c.statistic] > c.value) == c.above for c in rule)
        )
        return 1 / (1 + math.exp(-model.intercept - sum(matched_weights)))

    for text, actual_stats in docs.select(
        "text", quality.text_statistics(F.col("text"))
    ).collect():
        assert actual_stats.asDict() == compute_text_statistics(text)
    scores = {
        row.doc_id: row.score for row in score_quality(spark, small_data).collect()
    }
    assert scores == pytest.approx(
        {row.doc_id: compute_expected_score(row.text) for row in docs.collect()}
    )


def test_model_trained_on_short_texts_accepts_long_high_quality_texts(
    spark, small_data, large_data
):
    model = train_quality_model(
        read(spark, small_data), read(spark, small_data, "labels")
    )
    long_positives_df = read(spark, large_data).join(
        read(spark, large_data, "labels"), "doc_id"
    )
    long_positives_df = long_positives_df.filter("quality = 1 AND n_chars > 15000")
    n_texts, min_score = long_positives_df.select(
        F.count("*"), F.min(model.score(F.col("text")))
    ).first()
    assert n_texts > 10 and min_score > 0.5


def test_held_out_labels_do_not_leak_into_training(spark, small_data):
    docs = read(spark, small_data)
    labels = read(spark, small_data, "labels")
    flipped_labels = labels.withColumn(
        "quality", F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    assert train_quality_model(docs, labels) == train_quality_model(
        docs, flipped_labels
    )


def test_learns_conjunction_with_few_rules_and_scores_without_python_udfs(
    spark, capsys
):
    # Synthetic data: a text is low quality only if it has both uppercase letters and symbols.
    def make_text(n: int) -> str:
        base_text = (
            generate_text(n, 40).replace(" ", "# ") if n & 1 else generate_text(n, 40)
        )
        return base_text.upper() if n & 2 else base_text

    docs = make_documents_df(
        spark, [*make_documents(map(make_text, range(400))), *make_edge_case_rows()]
    )
    labels = make_quality_labels_df(
        spark,
        [
            *((n, int(n & 3 != 3)) for n in range(300)),
            (None, 1),
            (5, None),
            (-7, 0),
            (-7, 1),
        ],
    )
    model = RuleEnsemble.fit(docs, labels)
    assert 0 < len(model.weights) <= 12 and " AND " in model.describe()[0]

    scored_df = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    scored_df.explain()
    assert "Python" not in capsys.readouterr().out
    rows = scored_df.collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert all(
        (row.score > 0.5) == (row.doc_id & 3 != 3)
        for row in rows
        if (row.doc_id or 0) >= 300
    )


def test_empty_or_single_class_labels_produce_no_rules(spark):
    docs = make_documents_df(
        spark, make_documents(generate_text(n, 30) for n in range(20))
    )
    assert RuleEnsemble.fit(docs, make_quality_labels_df(spark, [])) == RuleEnsemble(
        0.0, {}
    )
    single_class_model = RuleEnsemble.fit(
        docs, make_quality_labels_df(spark, [(n, 1) for n in range(20)])
    )
    assert not single_class_model.weights and single_class_model.intercept > 2


def test_lasso_solution_satisfies_optimality_conditions():
    rng = np.random.default_rng(2)
    features = np.vstack([np.ones(2000), rng.random((30, 2000)) < 0.3]).astype(
        np.float32
    )
    labels = (
        rng.random(2000) < quality._sigmoid(2 * features[1] - 3 * features[2] + 0.5)
    ).astype(float)
    weights = quality._fit_lasso_logistic(features, labels, 0.015)
    gradient = features @ (labels - quality._sigmoid(weights @ features)) / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert (
        np.allclose(gradient[:3], [0, 0.015, -0.015], atol=1e-4)
        and np.abs(gradient[3:]).max() <= 0.015
    )
