import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from fleetgauge.llm import jobs, sharding
from fleetgauge.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    document,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
)

DIMENSIONS = ("lang", "source", "n_chars")


def group_by_shard(assignments_df) -> dict[int, list]:
    shards = defaultdict(list)
    for row in assignments_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


@pytest.mark.parametrize(
    ("settings", "n_shards"), [({"n_shards": 16}, 16), ({"target_bytes": 50_000}, 5)]
)
def test_shards_are_balanced_when_half_the_rows_are_duplicates(
    spark, monkeypatch, settings, n_shards
):
    monkeypatch.setattr(sharding, "_ROWS_PER_RUN", 50)
    rows = [document(n, "x" * 49) for n in range(2400)]
    rows += [
        document(-n, "é" * (n % 50), f"l{n % 3}", f"s{n % 7}") for n in range(1, 2401)
    ]
    shards = group_by_shard(
        assign_shards(make_documents_df(spark, rows), DIMENSIONS, **settings)
    )
    sizes = [sum(row.size for row in shards[shard]) for shard in range(n_shards)]
    assert sum(sizes) == 240_000 and max(sizes) < 1.02 * min(sizes)


def test_shards_split_on_widest_dimension_regardless_of_input_partitioning(spark):
    rows = [{**document(n, "x"), "n_chars": n} for n in range(400)]
    first_df, second_df = (
        assign_shards(make_documents_df(spark, rows, n), DIMENSIONS, n_shards=4)
        for n in (1, 5)
    )
    assert collect_sorted_rows(first_df, "doc_id", "shard") == sort_rows(
        (n, n // 100) for n in range(400)
    )
    assert collect_sorted_rows(first_df, "*") == collect_sorted_rows(second_df, "*")


def build_kd_tree_leaves(
    points: np.ndarray, sizes: np.ndarray, ids: np.ndarray, n_leaves: int
) -> list[list[int]]:
    """Return the IDs in each leaf of a k-d tree built by sorting every node along its widest dimension."""
    if n_leaves == 1:
        return [sorted(ids.tolist())]
    widest_dim = np.argmax(points[ids].std(axis=0) / points.std(axis=0))
    ids = ids[np.argsort(points[ids, widest_dim])]
    cumulative_sizes = np.cumsum([0, *sizes[ids]])
    split_index = np.argmin(
        abs(cumulative_sizes - cumulative_sizes[-1] * (n_leaves // 2) / n_leaves - 1e-6)
    )
    n_left = n_leaves // 2
    n_right = n_leaves - n_leaves // 2
    return build_kd_tree_leaves(
        points, sizes, ids[:split_index], n_left
    ) + build_kd_tree_leaves(points, sizes, ids[split_index:], n_right)


def test_shards_match_reference_kd_tree(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BINS_PER_NODE", 200)
    rng = random.Random(6)
    rows = [
        (n, "x" * rng.randrange(20, 200), rng.gauss(0, 1), rng.expovariate(0.01))
        for n in range(500)
    ]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, a DOUBLE, b DOUBLE")
    shards = group_by_shard(assign_shards(docs, ["a", "b"], n_shards=7))
    points = np.array([row[2:] for row in rows])
    sizes = np.array([len(row[1]) + 1 for row in rows])
    assert [
        sorted(row.doc_id for row in shards[n]) for n in range(7)
    ] == build_kd_tree_leaves(points, sizes, np.arange(500), 7)


def test_small_duplicate_groups_are_colocated_and_hot_keys_are_split(spark):
    rows = [
        *(document(n, f"{n % 200:03d}") for n in range(800)),
        *[document(-1, "hot")] * 800,
    ]
    shards = group_by_shard(
        assign_shards(make_documents_df(spark, rows), DIMENSIONS, n_shards=8)
    )
    assert [len(shards[shard]) for shard in range(8)] == [200] * 8
    assert (
        len({(shard, row.text_hash) for shard, rows in shards.items() for row in rows})
        <= 201 + 7
    )


def test_job_produces_sixteen_shards_balanced_by_bytes(spark, small_data):
    assignments_df = jobs.shard_documents(spark, small_data)
    texts = [
        (doc_id, text.encode())
        for doc_id, text in collect_sorted_rows(
            jobs.read(spark, small_data), "doc_id", "text"
        )
    ]
    expected = sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    )
    assert (
        collect_sorted_rows(
            assignments_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    sizes = [
        sum(row.size for row in rows)
        for rows in group_by_shard(assignments_df).values()
    ]
    assert len(sizes) == 16 and max(sizes) - min(sizes) < max(
        len(text) for _, text in texts
    )


def test_edge_case_rows_are_assigned_and_written(spark, tmp_path):
    rows = [
        *make_edge_case_rows(),
        document(1, "same", source="a"),
        document(1, "same", source="b"),
    ]
    docs = make_documents_df(spark, rows)
    assignments_df = assign_shards(docs, DIMENSIONS, n_shards=4)
    assert group_by_shard(assignments_df).keys() <= {0, 1, 2, 3}
    encoded_texts = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    expected = sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded_texts
    )
    assert (
        collect_sorted_rows(assignments_df, "doc_id", "size", "text_crc32") == expected
    )

    write_shards(docs, assignments_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(written_df, "document.*") == collect_sorted_rows(
        docs, "*"
    )
    assert collect_sorted_rows(
        written_df, "document.doc_id", "shard", "slot"
    ) == collect_sorted_rows(assignments_df, "doc_id", "shard", "slot")
