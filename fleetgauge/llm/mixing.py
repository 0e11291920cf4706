"""Resample a corpus to target domain weights using soft domain assignments. Runs entirely in the JVM.

A naive Bayes classifier, trained on a table of labelled texts, gives each document a posterior
over the domains. Each document contributes ``rate * tokens * posterior`` expected tokens to each domain,
and projected gradient descent on the squared error finds sampling rates that meet the targets.
Tokens are whitespace-separated words.

Targets are fixed before fitting. A domain that cannot reach its target is reported as a shortfall
and does not reduce the targets of the other domains.
"""

import math
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.documents import DOC_KEY_COLUMNS, with_doc_key, join_rows, row_hash
from fleetgauge.llm.storage import keeps_only_result, materialize
from fleetgauge.llm.text import hash_to_unit_interval, words
from fleetgauge.plans.shaping import repartition_small_input

# Number of feature hashing buckets, which bounds the size of the model broadcast to each executor.
_NUM_FEATURES = 1 << 15
_SMOOTHING = 0.1
# Prior for a domain that is absent from the labelled table. Its feature distribution is uniform.
_UNKNOWN_PRIOR = 0.01
# Leave slack for the fit: the full budget would need every document of the scarcest domain at its maximum rate.
_HEADROOM = 0.95
_STEPS_PER_TABLE = 8


def _hash_word_feature(word: str) -> Column:
    """Hash a word to a feature index, ignoring case and trailing punctuation, which carry no domain signal."""
    return F.pmod(
        F.hash(F.lower(F.rtrim(word, F.lit(string.punctuation)))), F.lit(_NUM_FEATURES)
    ).alias("feature")


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes domain classifier over hashed word features.

    ``evidence`` has one row per feature, with its log-likelihood ratio in each class against a uniform
    distribution. The classes are the requested domains, followed by one class for all other labelled
    domains. ``priors`` has an extra final entry for an unknown domain.
    """

    priors: Sequence[float]
    evidence: DataFrame

    @classmethod
    def fit(
        cls, labelled: DataFrame, domains: Sequence[str], max_examples: int = 20_000
    ) -> "DomainClassifier":
        """Train on a hash-based sample of about ``max_examples`` rows of ``text`` and ``domain``.

        Rows with a null domain are ignored. A domain with no rows is never predicted, unless there
        are no rows at all, in which case the given domains are equally likely.
        """
        class_filters = [
            *(F.col("domain") == domain for domain in domains),
            ~F.col("domain").isin(*domains),
        ]
        class_sizes = labelled.select(*map(F.count_if, class_filters)).first()
        per_class = max_examples / max(sum(map(bool, class_sizes)), 1)
        fraction = F.coalesce(
            *(
                F.when(cond, per_class / max(n, 1))
                for cond, n in zip(class_filters, class_sizes)
            )
        )
        examples = repartition_small_input(labelled).filter(
            hash_to_unit_interval("text") < fraction
        )
        feature_counts = materialize(
            examples.select("domain", F.explode(words(F.col("text"))).alias("word"))
            .groupBy(_hash_word_feature("word"))
            .agg(
                *(
                    F.count_if(cond).alias(f"d{k}")
                    for k, cond in enumerate(class_filters)
                )
            )
        )
        class_columns = feature_counts.columns[1:]
        totals = feature_counts.select(*map(F.sum, class_columns)).first()
        log_ratios = feature_counts.select(
            "feature",
            *(
                F.log(
                    (1 - _SMOOTHING) * _NUM_FEATURES * F.col(column) / (total or 1)
                    + _SMOOTHING
                ).alias(column)
                for column, total in zip(class_columns, totals)
            ),
        )
        if not any(class_sizes):
            return cls([*[1.0] * len(domains), 0.0, 0.0], log_ratios)
        return cls(
            [*(n / sum(class_sizes) for n in class_sizes), _UNKNOWN_PRIOR], log_ratios
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``n_rows`` (the occurrence count), ``tokens`` and ``posteriors`` for each distinct row of ``docs``.

        Posteriors are in domain order, with a final entry for all other domains. Because words are far
        from independent, the summed log-likelihood ratios are divided by the square root of the word
        count. A text with no words gets the priors.
        """
        class_columns = self.evidence.columns[1:]
        keys = [*DOC_KEY_COLUMNS, "row_hash"]
        exploded_words = F.posexplode_outer(words(F.col("text"))).alias("at", "word")
        occurrences = with_doc_key(docs, row_hash()).select(*keys, exploded_words)
        features = occurrences.select(
            *keys,
            "at",
            F.when(F.isnotnull("at"), _hash_word_feature("word")).alias("feature"),
        )
        unseen_log_ratio = F.when(F.isnotnull("at"), math.log(_SMOOTHING)).otherwise(
            0.0
        )
        doc_scores = (
            features.join(F.broadcast(self.evidence), "feature", "left")
            .groupBy(*keys)
            .agg(
                F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("n_rows"),
                F.coalesce(F.max("at") + 1, F.lit(0)).cast("long").alias("tokens"),
                *(
                    F.sum(F.coalesce(column, unseen_log_ratio)).alias(column)
                    for column in class_columns
                ),
            )
        )
        damping = F.col("n_rows") * F.sqrt(F.greatest("tokens", F.lit(1)))
        logits = [
            log_ratio / damping + (math.log(prior) if prior else -math.inf)
            for log_ratio, prior in zip(
                [*map(F.col, class_columns), F.lit(0.0)], self.priors
            )
        ]
        with_odds = doc_scores.withColumn("logits", F.array(*logits)).withColumn(
            "odds", F.expr("transform(logits, logit -> exp(logit - array_max(logits)))")
        )
        merged_sql = "array_append(slice(odds, 1, size(odds) - 2), element_at(odds, -2) + element_at(odds, -1))"
        posteriors = F.expr(
            f"transform({merged_sql}, one -> one / aggregate(odds, 0D, (total, other) -> total + other))"
        )
        return with_odds.select(
            *keys, "n_rows", "tokens", posteriors.alias("posteriors")
        )


@dataclass(frozen=True)
class RateFitConfig:
    """Settings for fitting sampling rates.

    budget: total number of tokens to sample. Defaults to the corpus's token count in the weighted domains.
    exact_shares: lower the budget until every domain can reach its share. A single scarce domain then
        causes most of the corpus to be dropped, and a missing domain causes all of it to be dropped.
    tolerance: the fit has converged once the error is within this fraction of the budget, or a
        step changes it by less than a tenth of that.
    """

    budget: float | None = None
    max_rate: float = 4.0
    exact_shares: bool = False
    tolerance: float = 1e-4
    max_steps: int = 200


def fit_rates(
    predictions: DataFrame,
    weights: Sequence[float],
    fitting: RateFitConfig = RateFitConfig(),
) -> DataFrame:
    """Add a sampling ``rate`` from 0 to ``max_rate`` to the output of ``predict``, fitted to the weights.

    Every row also carries fit diagnostics: ``shortfalls`` holds each domain's token deficit (negative
    for a surplus), and ``converged`` is false if the descent was cut off at ``max_steps``.

    Each step sums the expected tokens per domain over all documents, takes a gradient step on every rate
    and clips it to the valid range. A domain's squared error is divided by the larger of the tokens it has
    and the tokens it would need to reach its target, and each gradient is divided by the document's tokens.
    This scaling makes a step size of 1 stable. Initial rates are proportional to the probability of
    belonging to any weighted domain.
    """
    posteriors = [F.col("posteriors")[k] for k in range(len(weights))]

    def sum_expected_tokens(df: DataFrame, rate: Column) -> list[float]:
        sums = df.select(
            *(F.sum(rate * F.col("n_rows") * F.col("tokens") * p) for p in posteriors)
        ).first()
        return [total or 0.0 for total in sums]

    def clip_rate(rate: Column) -> Column:
        return F.least(F.greatest(rate, F.lit(0.0)), F.lit(fitting.max_rate))

    available = sum_expected_tokens(predictions, F.lit(1.0))
    shares = [weight / sum(weights) for weight in weights]
    budget = sum(available) if fitting.budget is None else fitting.budget
    if fitting.exact_shares:
        budget = min(
            budget,
            *(
                _HEADROOM * fitting.max_rate * n / share
                for n, share in zip(available, shares)
                if share
            ),
        )
    scales = [
        max(n, share * budget / max(fitting.max_rate, 1), 1)
        for n, share in zip(available, shares)
    ]

    with_rates = predictions.withColumn(
        "rate",
        clip_rate(
            sum(posteriors) * (budget / sum(available) if any(available) else 1.0)
        ),
    )
    shortfalls = [math.inf] * len(shares)
    for step in range(fitting.max_steps + 1):
        totals = sum_expected_tokens(with_rates, F.col("rate"))
        previous, shortfalls = shortfalls, [
            share * budget - total for share, total in zip(shares, totals)
        ]
        converged = (
            min(math.hypot(*shortfalls), 10 * math.dist(previous, shortfalls))
            <= fitting.tolerance * budget
        )
        if converged or step == fitting.max_steps:
            break
        rate_update = sum(
            p * (shortfall / scale)
            for p, shortfall, scale in zip(posteriors, shortfalls, scales)
        )
        with_rates = with_rates.withColumn(
            "rate", clip_rate(F.col("rate") + rate_update)
        )
        if (step + 1) % _STEPS_PER_TABLE == 0:
            with_rates = materialize(with_rates)
    return with_rates.withColumns(
        {"shortfalls": F.lit(shortfalls), "converged": F.lit(converged)}
    )


@keeps_only_result
def plan_mixture(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    fitting: RateFitConfig = RateFitConfig(),
    max_examples: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Return the ``fit_rates`` columns and the number of ``copies`` to sample for each distinct row of ``docs``.

    ``labelled`` has the columns ``text`` and ``domain``, and the classifier is trained on about
    ``max_examples`` of its rows. ``posteriors`` follows the order of ``weights``, with a final entry for
    all other domains, which count toward no target. ``copies`` is the rate times ``n_rows``, stochastically
    rounded using a hash of the id and text, so it is unbiased and deterministic.

    Null texts and texts without words have no tokens and get the rate of an average document. Long texts
    are classified and sampled in full. Null ids are allowed. Rows that are identical in all columns are
    counted in ``n_rows``, and rows that differ in any column are planned separately. Empty input returns no rows.
    """
    if not weights or min(weights.values()) < 0 or not any(weights.values()):
        raise ValueError(
            f"weights must not be negative, and one must be positive: {dict(weights)}"
        )
    predictions = materialize(
        DomainClassifier.fit(labelled, list(weights), max_examples).predict(docs)
    )
    with_rates = fit_rates(predictions, list(weights.values()), fitting)
    return with_rates.withColumn(
        "copies",
        F.floor(
            F.col("rate") * F.col("n_rows")
            + hash_to_unit_interval(*DOC_KEY_COLUMNS, F.lit(seed))
        ),
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs``, with all its columns, repeated according to ``copies`` in ``plan``."""
    copy_index = F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    return join_rows(
        docs, plan.filter("copies > 0").select(*DOC_KEY_COLUMNS, "row_hash", copy_index)
    ).select("document.*")
