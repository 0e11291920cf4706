import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.llm import hard_negatives, jobs
from fleetgauge.llm.hard_negatives import (
    TopKHeaps,
    MiningConfig,
    mine_hard_negatives,
    strassen_matmul,
)
from tests.llm.support import sort_rows, collect_sorted_rows

# Column names that the operator uses internally.
CONFLICTING_COLUMNS = ("vector", "is_anchor", "row", "down", "rank", "a.b")


def make_embeddings_df(spark, rows: list[tuple]):
    embeddings = spark.createDataFrame(
        rows, "vec_id LONG, embedding ARRAY<DOUBLE>, label INT"
    )
    return embeddings.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def brute_force(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    valid_rows = [
        (vec_id, label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    by_id = {
        vec_id: (label, vector)
        for vec_id, label, vector in sorted(valid_rows, reverse=True)
    }
    triplets = []
    for anchor in (vec_id for vec_id in by_id if vec_id % anchor_stride == 0):
        label, vector = by_id[anchor]
        scores = {
            other: sum(x * y for x, y in zip(vector, by_id[other][1]))
            for other in by_id
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if by_id[other][0] == label][:5]:
            score = scores[positive]
            negatives = [
                n
                for n in ranked
                if by_id[n][0] != label and 50 * score <= 100 * scores[n] <= 95 * score
            ]
            triplets += [
                (anchor, positive, rank, n, score, scores[n])
                for rank, n in enumerate(negatives[:3], 1)
            ]
    return sort_rows(triplets)


@given(st.tuples(*[st.integers(0, 12)] * 3), st.integers(2, 4), st.integers(0, 99))
def test_strassen_matches_naive_matmul_for_any_shape(shape, leaf_size, seed):
    n, k, m = shape
    rng = np.random.default_rng(seed)
    a = rng.integers(-(2**28), 2**28, (n, k))
    b = rng.integers(-(2**28), 2**28, (k, m))
    assert np.array_equal(
        strassen_matmul(a, b, leaf_size), a.astype(object) @ b.astype(object)
    )


def test_strassen_is_exact_despite_intermediate_overflow():
    diagonal = np.diag([2**31 + 1] * 4)
    assert (
        strassen_matmul(diagonal, diagonal, 1).tolist()
        == np.diag([(2**31 + 1) ** 2] * 4).tolist()
    )


def test_top_k_heaps_are_independent_of_tile_order():
    scores = np.array([[5, 7, 7, 1, 7, 9]])
    ids = np.arange(6)
    for tiles in ([slice(0, 6)], [slice(4, 6), slice(2, 4), slice(0, 2)]):
        heaps = TopKHeaps(2)
        for tile in tiles:
            heaps.offer([("key",)], scores[:, tile], scores[:, tile] < 9, ids[tile])
        assert sorted(heaps) == [("key", 1, 7), ("key", 2, 7)]


@pytest.mark.parametrize(
    ("block_rows", "tile"), [(60, (19, 23)), (10_000, (256, 1024))]
)
def test_triplets_match_brute_force_with_ties_and_edge_case_rows(
    spark, monkeypatch, block_rows, tile
):
    """A third of the rows share a vector and half share a label. Few distinct values force ties and boundary scores."""
    monkeypatch.setattr(hard_negatives, "_TILE", tile)
    rng = random.Random(2)

    def make_vector() -> list[float]:
        return [
            rng.choice((-0.001, 0.0, 0.004, 0.008))
            for _ in range(rng.choice((35, 35, 37)))
        ]

    shared_vector = make_vector()
    rows = [
        (
            n,
            shared_vector if n % 3 == 0 else make_vector(),
            rng.choice((0, 0, 0, 1, 2, 3)),
        )
        for n in range(-10, 400)
    ]
    rows += [
        (400, None, 0),
        (402, make_vector(), None),
        (404, [1.0, None], 0),
        (406, [math.nan], 0),
        (408, [-math.inf], 0),
    ]
    rows += [
        (None, make_vector(), 0),
        (410, [], 0),
        (412, make_vector(), 9),
        (414, [1.0], 8),
        (415, [-1.0], 8),
    ]
    rows += [rows[0], rows[0], (2, make_vector(), -1)]
    result_df = mine_hard_negatives(
        make_embeddings_df(spark, rows),
        F.col("vec_id") % 2 == 0,
        MiningConfig(block_rows=block_rows),
    )
    expected = brute_force(rows, 2)
    assert len(expected) > 3000 and collect_sorted_rows(result_df, "*") == expected


def test_job_matches_brute_force(spark, small_data):
    embeddings = jobs.read(spark, small_data, "embeddings")
    expected = brute_force(
        collect_sorted_rows(embeddings, "vec_id", "embedding", "label"),
        jobs.ROWS_PER_ANCHOR,
    )
    assert (
        expected
        and collect_sorted_rows(jobs.build_training_triplets(embeddings), "*")
        == expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0), (2, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 0)]]
)
def test_returns_no_triplets_without_rows_anchors_or_negatives(spark, rows):
    assert jobs.build_training_triplets(make_embeddings_df(spark, rows)).count() == 0


@pytest.mark.parametrize("huge", [1e8, 1e300])
def test_raises_if_scores_would_overflow(spark, huge):
    with pytest.raises(ValueError, match="64 bits"):
        jobs.build_training_triplets(make_embeddings_df(spark, [(0, [huge], 0)]))
