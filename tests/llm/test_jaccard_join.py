import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from fleetgauge.llm import jaccard_join, jobs
from fleetgauge.llm.jaccard_join import (
    drop_near_duplicates,
    similar_groups,
    similar_pairs,
)
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    """Randomly replace, delete or insert words, using a small vocabulary so that near-duplicates share some edits."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choices(
            "xyz", k=rng.randint(0, 1)
        )
    return " ".join(words)


def corpus() -> list[dict]:
    """Build star- and chain-shaped near-duplicate clusters that straddle the thresholds, plus unrelated texts."""
    rng = random.Random(3)
    texts = ["One two", "ONE  two", "one two three", "É a", "é a"]
    for seed in range(8):
        base_text = chain_text = generate_text(seed, 60 + 20 * seed)
        texts += [
            apply_random_edits(base_text, rng, rng.randint(0, 9)) for _ in range(25)
        ]
        texts += [
            chain_text := apply_random_edits(chain_text, rng, rng.randint(1, 5))
            for _ in range(15)
        ]
    texts += [
        generate_text(100 + n, 50) + " " + generate_text(99, 10 * n) for n in range(30)
    ]
    return [*make_documents(texts), *make_edge_case_rows()]


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def links(shingle_sets: list[frozenset], threshold: Fraction) -> list[tuple[int, int]]:
    def is_similar(a: frozenset, b: frozenset) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)

    return [
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (5, "0.8")])
def test_similar_groups_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard_join, "_BLOCK_ENTRIES", 2)
    monkeypatch.setattr(jaccard_join, "_BLOCKS_PER_PART", 2)
    rows = corpus()
    shingle_sets = [shingles(row["text"], width) for row in rows]
    groups = [{idx} for idx in range(len(rows))]
    for i, j in links(shingle_sets, Fraction(threshold)):
        merged = groups[i] | groups[j]
        for idx in merged:
            groups[idx] = merged
    min_ids = [
        min(
            (rows[idx]["doc_id"] for idx in group),
            key=lambda doc_id: (doc_id is None, doc_id),
        )
        for group in groups
    ]
    expected = sort_rows(
        (row["doc_id"], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )
    assert 10 < len(set(min_ids)) < len(rows) - 100

    result_df = similar_groups(make_documents_df(spark, rows), width, float(threshold))
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_shingles", "component_id")
        == expected
    )


def test_similar_pairs_match_brute_force(spark):
    rows = [row for row in corpus() if row["doc_id"] is not None and row["doc_id"] >= 0]
    first_ids = {shingles(row["text"], 4): row["doc_id"] for row in reversed(rows)}
    shingle_sets = sorted(first_ids, key=first_ids.get)
    expected = {
        (first_ids[shingle_sets[i]], first_ids[shingle_sets[j]]): len(
            shingle_sets[i] & shingle_sets[j]
        )
        / len(shingle_sets[i] | shingle_sets[j])
        for i, j in links(shingle_sets, Fraction("0.85"))
    }
    pairs = similar_pairs(make_documents_df(spark, rows), 4, 0.85).collect()
    assert len(pairs) == len(expected) > 300
    assert {(row.doc_a, row.doc_b): row.similarity for row in pairs} == pytest.approx(
        expected
    )


def test_large_near_duplicate_cluster_collapses_to_one_document(spark):
    base_text = generate_text(1, 200)
    docs = make_documents_df(
        spark,
        make_documents(
            [
                *(f"{base_text} copy {n}" for n in range(600)),
                generate_text(2, 200),
                None,
            ]
        ),
    )
    join = jaccard_join._SetSimilarityJoin(docs, 5, jaccard_join._Threshold.of(0.8))
    assert (
        collect_sorted_rows(join.families, "n_members") == [(600,)]
        and join.candidates().isEmpty()
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.schema == docs.schema and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(0,), (600,), (601,)]


def test_prunes_candidates_sharing_boilerplate_paragraphs_before_verification(spark):
    rng = random.Random(1)
    paragraphs = [generate_text(n, 50) for n in range(40)]
    docs = make_documents_df(
        spark, make_documents(" ".join(rng.sample(paragraphs, 5)) for _ in range(1000))
    )
    join = jaccard_join._SetSimilarityJoin(docs, 4, jaccard_join._Threshold.of(0.85))
    candidates = join.candidates()
    assert candidates.count() > 20_000 and join.plausible(candidates).count() < 100


def test_job_matches_brute_force(spark, small_data):
    ids, texts = zip(
        *sorted(collect_sorted_rows(jobs.read(spark, small_data), "doc_id", "text"))
    )
    shingle_sets, component_ids = [shingles(text, 4) for text in texts], list(ids)
    for i, j in links(
        [frozenset(map(hash, shingle_set)) for shingle_set in shingle_sets],
        Fraction("0.85"),
    ):
        merged = component_ids[i], component_ids[j]
        component_ids = [
            min(merged) if component_id in merged else component_id
            for component_id in component_ids
        ]
    assert len(set(component_ids)) < len(ids) - 50
    assert collect_sorted_rows(
        jobs.group_similar_documents(spark, small_data), "*"
    ) == sort_rows(zip(ids, map(len, shingle_sets), component_ids))
