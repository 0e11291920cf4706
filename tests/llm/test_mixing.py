import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import mixing
from fleetgauge.llm.jobs import (
    LANGUAGE_WEIGHTS,
    fit_language_mixture,
    mix_languages,
    read,
)
from fleetgauge.llm.mixing import (
    DomainClassifier,
    RateFitConfig,
    apply_mixture,
    fit_rates,
    plan_mixture,
)
from fleetgauge.llm.storage import materialize
from tests.llm.support import (
    document,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def select_text_and_domain(docs):
    return docs.select("text", F.col("lang").alias("domain"))


def test_classifier_is_accurate_on_held_out_documents(spark, small_data):
    docs = read(spark, small_data)
    domains = list(LANGUAGE_WEIGHTS)
    classifier = DomainClassifier.fit(
        select_text_and_domain(docs.filter("doc_id % 2 = 0")), domains, max_examples=200
    )
    rows = (
        classifier.predict(docs.filter("doc_id % 2 = 1"))
        .join(docs, "doc_id")
        .select("posteriors", "lang")
        .collect()
    )
    assert (
        np.mean(
            [[*domains, "other"][np.argmax(row.posteriors)] == row.lang for row in rows]
        )
        > 0.95
    )


def make_soft_memberships(spark, n_docs: int):
    rng = np.random.default_rng(1)
    posteriors = rng.dirichlet([0.3, 0.2, 0.1], n_docs)
    tokens = rng.integers(100, 500, n_docs)
    rows = [(1, int(count), p.tolist()) for count, p in zip(tokens, posteriors)]
    memberships_df = spark.createDataFrame(
        rows, "n_rows LONG, tokens LONG, posteriors ARRAY<DOUBLE>"
    )
    return materialize(memberships_df.coalesce(1)), (posteriors * tokens[:, None]).T


def solve_optimal_totals(
    matrix: np.ndarray, targets: np.ndarray, max_rate: float
) -> np.ndarray:
    """Return the exact optimal totals by trying each rate at either bound or free, and solving for the free rates."""
    scale = np.maximum(matrix.sum(axis=1), targets / max_rate) ** -0.5
    feasible_totals = []
    for assignment in itertools.product(
        (0.0, max_rate, np.nan), repeat=matrix.shape[1]
    ):
        is_free = np.isnan(assignment)
        rates = np.nan_to_num(assignment)
        rates[is_free] = np.linalg.lstsq(
            scale[:, None] * matrix[:, is_free], scale * (targets - matrix @ rates)
        )[0]
        if 0 <= rates.min() and rates.max() <= max_rate:
            feasible_totals.append(matrix @ rates)
    return min(
        feasible_totals, key=lambda totals: np.linalg.norm(scale * (totals - targets))
    )


@pytest.mark.parametrize("weights", [[0.3, 0.3, 0.4], [0.9, 0.1, 0.0]])
def test_fitted_rates_match_brute_force_optimum(spark, weights):
    memberships_df, matrix = make_soft_memberships(spark, 7)
    rate_rows = fit_rates(
        memberships_df, weights, RateFitConfig(3000, max_rate=2.0)
    ).collect()
    targets = 3000 * np.array(weights)
    assert all(0 <= row.rate <= 2 and row.converged for row in rate_rows)
    totals = sum(row.rate * row.tokens * np.array(row.posteriors) for row in rate_rows)
    assert totals == pytest.approx(solve_optimal_totals(matrix, targets, 2.0), abs=3)
    assert rate_rows[0].shortfalls == pytest.approx(targets - totals)


def test_fit_reports_not_converged_when_max_steps_is_reached(spark):
    assert (
        not fit_rates(
            make_soft_memberships(spark, 7)[0], [1, 1, 1], RateFitConfig(max_steps=1)
        )
        .first()
        .converged
    )


def test_adding_one_document_of_missing_domain_does_not_downsample_other_domains(
    spark, small_data
):
    docs = read(spark, small_data)
    no_spanish_df = docs.filter("lang <> 'es'")
    one_spanish_df = materialize(
        no_spanish_df.union(
            docs.filter("lang = 'es' AND n_chars > 1000").orderBy("doc_id").limit(1)
        )
    )
    metric_exprs = (
        "sum(rate * tokens) / sum(tokens)",
        "first(shortfalls[3]) / sum(tokens)",
    )
    (retained_before, shortfall_before), (retained_after, shortfall_after) = (
        fit_language_mixture(corpus, 1.0).selectExpr(*metric_exprs).first()
        for corpus in (no_spanish_df, one_spanish_df)
    )
    assert retained_before > 0.6 and retained_after == pytest.approx(
        retained_before, abs=0.02
    )
    assert (
        shortfall_after
        < shortfall_before
        == pytest.approx(LANGUAGE_WEIGHTS["es"], abs=1e-6)
    )
    # The mixture grows by the same amount that the scarce domain's shortfall shrinks.
    assert retained_after - retained_before == pytest.approx(
        shortfall_before - shortfall_after, abs=0.002
    )


def test_mixture_shrinks_to_exact_shares_only_when_enabled(spark):
    rows = [(1, 900, [1.0, 0.0]), (1, 100, [0.0, 1.0])]
    memberships_df = materialize(
        spark.createDataFrame(
            rows, "n_rows LONG, tokens LONG, posteriors ARRAY<DOUBLE>"
        )
    )
    for exact_shares, expected in ((False, [500, 100]), (True, [95, 95])):
        rates_df = fit_rates(
            memberships_df,
            [1, 1],
            RateFitConfig(max_rate=1.0, exact_shares=exact_shares),
        ).orderBy(F.desc("tokens"))
        assert [row.rate * row.tokens for row in rates_df.collect()] == pytest.approx(
            expected
        )


@pytest.mark.parametrize("lang", ["ru", None])
def test_out_of_domain_documents_do_not_count_toward_targets(spark, lang):
    out_of_domain_rows = [
        document(-n, " ".join(f"слово{n * k % 97}" for k in range(80)), lang)
        for n in range(1, 40)
    ]
    docs = make_documents_df(
        spark,
        [*(document(n, generate_text(n, 80)) for n in range(20)), *out_of_domain_rows],
    )
    plan = plan_mixture(docs, select_text_and_domain(docs), {"en": 1}).collect()
    assert all(
        row.rate == pytest.approx(int(row.doc_id >= 0), abs=0.01) for row in plan
    )
    assert all(
        row.posteriors[-1] == pytest.approx(int(row.doc_id < 0), abs=0.01)
        for row in plan
    )


def test_mixture_matches_target_weights_without_python_udfs(
    spark, small_data, monkeypatch, capsys
):
    monkeypatch.setattr(
        mixing, "materialize", lambda df: df.explain() or materialize(df)
    )
    plan = mix_languages(spark, small_data)
    physical_plans = capsys.readouterr().out
    assert (
        "Generate" in physical_plans
        and "Python" not in physical_plans
        and "Arrow" not in physical_plans
    )
    totals = np.array(
        plan.select(
            *(F.expr(f"sum(rate * tokens * p_{lang})") for lang in LANGUAGE_WEIGHTS)
        ).first()
    )
    assert totals / totals.sum() == pytest.approx(
        list(LANGUAGE_WEIGHTS.values()), abs=1e-3
    )
    assert plan.selectExpr("sum(copies) / sum(rate)").first()[0] == pytest.approx(
        1, abs=0.05
    )


def test_handles_edge_case_rows_and_empty_domain(spark):
    rows = [
        *(document(n, generate_text(n, 60, "zu"), "de") for n in range(30)),
        *make_edge_case_rows(),
    ]
    docs = make_documents_df(spark, rows)
    plan = plan_mixture(docs, select_text_and_domain(docs), {"en": 1, "de": 1, "fr": 5})
    plan_rows = plan.collect()
    assert sum(row.n_rows for row in plan_rows) == len(rows)
    assert all(
        sum(row.posteriors) == pytest.approx(1) and row.posteriors[2] == 0
        for row in plan_rows
    )
    mixed_df = apply_mixture(docs, plan)
    assert (
        mixed_df.schema == docs.schema
        and mixed_df.count() == sum(row.copies for row in plan_rows) > 0
    )


def test_sampling_rates_are_uniform_without_labels(spark):
    docs = make_documents_df(
        spark, [document(n, generate_text(n, 20), None) for n in range(5)]
    )
    assert {
        round(row.rate, 6)
        for row in plan_mixture(
            docs, select_text_and_domain(docs), {"en": 1, "de": 3}
        ).collect()
    } == {1.0}
