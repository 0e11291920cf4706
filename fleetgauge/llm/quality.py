"""Score text quality with a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Shallow gradient-boosted trees are fit on a few statistics of the labelled texts. Every path from a
root becomes a rule, such as ``symbol_share > 0.1 AND n_words > 12``. L1-regularized logistic
regression selects a few of the rules, which compile into a single column expression, so scoring
needs no Python UDF and no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.documents import DOC_KEY_COLUMNS, with_doc_key
from fleetgauge.llm.text import (
    STOP_WORDS,
    SYMBOL_PATTERN,
    count_matches,
    bind_once,
    words,
)

_CUTS_PER_STATISTIC = 48
_MIN_SAMPLES_LEAF = 5
_LEARNING_RATE = 0.3


class Condition(NamedTuple):
    statistic: str
    above: bool
    value: float

    def holds(self, statistics):
        """Evaluate the condition on a struct column of statistics or a mapping of names to arrays."""
        observed = statistics[self.statistic]
        return observed > self.value if self.above else observed <= self.value

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.value:.4g}"


Rule = tuple[Condition, ...]


def text_statistics(text: Column) -> Column:
    """Return a struct of numeric features computed over the full text. All are 0 for empty text."""

    def compute_statistics(parsed: Column) -> Column:
        n_chars = parsed["n_chars"]
        n_words = F.size(parsed["words"])
        n_lines = F.size(parsed["lines"])
        stop_words = F.filter(
            parsed["words"], lambda word: word.isin(*sorted(STOP_WORDS))
        )
        # Unlike the distinct-word ratio, the ratio of consecutive repeats does not decrease with text length.
        consecutive_repeats = F.filter(
            parsed["words"], lambda word, i: word == F.get(parsed["words"], i - 1)
        )
        ratios = {
            "n_words": (n_words, F.lit(1)),
            "chars_per_word": (n_chars, n_words),
            "words_per_line": (n_words, n_lines),
            "symbol_share": (count_matches(text, SYMBOL_PATTERN), n_chars),
            "capital_share": (count_matches(text, r"\p{Lu}"), n_chars),
            "digit_share": (count_matches(text, "[0-9]"), n_chars),
            "exclamations_per_word": (count_matches(text, "[!?]"), n_words),
            "stop_word_share": (F.size(stop_words), n_words),
            "stutter_share": (F.size(consecutive_repeats), n_words),
            "distinct_line_share": (F.size(F.array_distinct(parsed["lines"])), n_lines),
        }
        return F.struct(
            *(
                (numerator / F.greatest(denominator, F.lit(1))).alias(name)
                for name, (numerator, denominator) in ratios.items()
            )
        )

    lines = F.array_remove(F.split(text, "\n"), "")
    return bind_once(
        F.struct(
            F.length(text).alias("n_chars"),
            words(text).alias("words"),
            lines.alias("lines"),
        ),
        compute_statistics,
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 30_000,
        n_trees: int = 30,
        max_depth: int = 3,
        l1_penalty: float = 0.0005,
    ) -> "RuleEnsemble":
        """Fit the ensemble on at most ``max_examples`` labelled documents, sampled by hash.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Rows with a null in either
        column are ignored, duplicate rows count once, and conflicting labels are averaged.
        With no examples, the ensemble has no rules and scores every text 0.5.
        """
        doc_labels = (
            labels.dropna(subset=["doc_id", "quality"])
            .select("doc_id", "quality")
            .distinct()
        )
        doc_labels = doc_labels.groupBy("doc_id").agg(F.avg("quality").alias("label"))
        sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
        examples = (
            with_doc_key(docs)
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(
                *DOC_KEY_COLUMNS,
                "label",
                F.inline(F.array(text_statistics(F.col("text")))),
            )
            .distinct()
            .orderBy(F.xxhash64(*DOC_KEY_COLUMNS))
            .limit(max_examples)
            .drop(*DOC_KEY_COLUMNS)
            .toArrow()
        )
        statistics = {name: examples[name].to_numpy() for name in examples.column_names}
        y = statistics.pop("label")
        if not len(y):
            return cls(0.0, {})
        rules = list(
            dict.fromkeys(_generate_boosted_rules(statistics, y, n_trees, max_depth))
        )
        rule_matrix = [
            np.ones(len(y), bool),
            *(_evaluate_rule(rule, statistics) for rule in rules),
        ]
        intercept, *weights = _fit_lasso_logistic(
            np.array(rule_matrix, np.float32), y, l1_penalty
        ).tolist()
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is good quality. Null counts as empty; long text is not truncated."""

        def predict_probability(statistics: Column) -> Column:
            terms = (
                _evaluate_rule(rule, statistics).cast("int") * weight
                for rule, weight in self.weights.items()
            )
            return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

        return bind_once(
            text_statistics(F.coalesce(text, F.lit(""))), predict_probability
        )

    def describe(self) -> list[str]:
        """Return the rules as readable strings, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.2f} if {' AND '.join(map(str, rule))}"
            for rule, weight in ranked
        ]


def _evaluate_rule(rule: Rule, statistics):
    return reduce(and_, (condition.holds(statistics) for condition in rule))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _prior_logit(y: np.ndarray) -> float:
    return float(np.log((y.sum() + 0.5) / ((1 - y).sum() + 0.5)))


def _generate_boosted_rules(
    statistics: dict[str, np.ndarray], y: np.ndarray, n_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to each node. Each tree uses a random half of the features."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in statistics.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in statistics.items()
    }
    logits = np.full(len(y), _prior_logit(y))
    rng = np.random.default_rng(0)

    def grow_tree(
        rows: np.ndarray, path: Rule, feature_names: list[str]
    ) -> Iterator[Rule]:
        predicted = _sigmoid(logits[rows])
        gradient = y[rows] - predicted
        hessian = predicted * (1 - predicted)
        splits = [
            (*_find_best_split(bins[name][rows], gradient, hessian), name)
            for name in feature_names
            if len(path) < max_depth
        ]
        gain, split_bin, name = max(splits, default=(0.0, 0, ""))
        if gain <= 1:
            logits[rows] += _LEARNING_RATE * gradient.sum() / (hessian.sum() + 1)
            return
        for above in (False, True):
            child_path = (
                *path,
                Condition(name, above, float(thresholds[name][split_bin])),
            )
            yield tuple(sorted(child_path))
            yield from grow_tree(
                rows[(bins[name][rows] > split_bin) == above], child_path, feature_names
            )

    for _ in range(n_trees):
        feature_names = rng.choice(
            sorted(statistics), (len(statistics) + 1) // 2, replace=False
        ).tolist()
        yield from grow_tree(np.arange(len(y)), (), feature_names)


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values at quantiles and in the widest gaps, where classes tend to separate."""
    distinct = np.unique(values)
    quantiles = np.quantile(
        values, np.linspace(0, 1, _CUTS_PER_STATISTIC), method="lower"
    )
    widest_gaps = np.argsort(np.diff(distinct))[-_CUTS_PER_STATISTIC:]
    split_indices = np.union1d(
        np.searchsorted(distinct, quantiles[quantiles < distinct[-1]]), widest_gaps
    )
    return (distinct[split_indices] + distinct[split_indices + 1]) / 2


def _find_best_split(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, int]:
    """Return the highest second-order split gain and the bin after which to split."""
    n, g, h = (
        np.bincount(bins, weights).cumsum() for weights in (None, gradient, hessian)
    )
    gains = (
        g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
    )
    gains[np.minimum(n, n[-1] - n) < _MIN_SAMPLES_LEAF] = 0
    return float(gains.max()), int(gains.argmax())


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, y: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Fit one weight per row of ``rule_matrix``. The first row is the unpenalized intercept.

    Each iteration minimizes a quadratic approximation of the loss by coordinate descent with soft
    thresholding, then runs a line search on the true objective in that direction.
    """
    penalties = np.r_[0.0, np.full(len(rule_matrix) - 1, l1_penalty)]
    weights = np.r_[_prior_logit(y), np.zeros(len(rule_matrix) - 1)]

    def objective(candidate: np.ndarray) -> float:
        logits = candidate.astype(np.float32) @ rule_matrix
        return np.mean(np.logaddexp(0, logits) - y * logits) + penalties @ np.abs(
            candidate
        )

    for _ in range(10):
        predicted = _sigmoid(weights.astype(np.float32) @ rule_matrix)
        hessian = (
            (rule_matrix * (predicted * (1 - predicted) + 1e-4))
            @ rule_matrix.T
            / len(y)
        )
        gradient, proposal = (
            rule_matrix @ (y - predicted).astype(np.float32) / len(y),
            weights.copy(),
        )
        for _ in range(30):
            for j in np.flatnonzero((proposal != 0) | (np.abs(gradient) > penalties)):
                rho = gradient[j] + hessian[j, j] * proposal[j]
                new_weight = (
                    np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
                )
                gradient -= hessian[j] * (new_weight - proposal[j])
                proposal[j] = new_weight
        weights = min(
            (weights + step * (proposal - weights) for step in (1, 0.5, 0.25, 0.1, 0)),
            key=objective,
        )
    return weights
