import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetgauge.llm import exact_dedup
from fleetgauge.llm.exact_dedup import (
    build_directory,
    drop_exact_duplicates,
    find_copies,
)
from tests.llm.support import (
    document,
    make_documents_df,
    sort_rows,
    make_documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)


def corpus() -> list[dict]:
    whitespace_variants = ["ab c", "a b c", "a\tb\nc", "abc", "a bc", "ABC"]
    texts = [
        *whitespace_variants,
        *(generate_text(n % 50, 30) for n in range(80)),
        *["a frequent text"] * 60,
    ]
    return [*make_documents(texts), *make_edge_case_rows(), document(None, "a b c")]


def brute_force(rows: list[dict]) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups["".join(split_words(row["text"]))].append(row)
    result = []
    for normalized_text, members in groups.items():
        members.sort(
            key=lambda row: (
                -len(row["text"] or ""),
                row["doc_id"] is None,
                row["doc_id"] or 0,
            )
        )
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        keep_id = members[0]["doc_id"]
        result += [
            (row["doc_id"], keep_id, len(members), i == 0, digest)
            for i, row in enumerate(members)
        ]
    return sort_rows(result)


@pytest.mark.parametrize(
    "settings", [{}, {"bucket_bytes": 1500}, {"bucket_bytes": 1500, "key_bits": 2}]
)
def test_matches_brute_force_with_many_buckets_and_key_collisions(spark, settings):
    result_df = find_copies(make_documents_df(spark, corpus()), **settings)
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == brute_force(corpus())


def test_hot_key_does_not_skew_bucket_files(spark, settings, monkeypatch):
    """With one row per Arrow batch, every duplicate produces a separate entry."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    rows = make_documents(
        [
            *["a frequent text"] * 899,
            "a  frequent  text",
            *(generate_text(n, 5) for n in range(100)),
        ]
    )
    entries_per_file = []
    original_resolve = exact_dedup._resolve

    def resolve_spy(files_df):
        entries_per_file.extend(
            pq.read_metadata(pa.BufferReader(file.content)).num_rows
            for file in files_df.collect()
        )
        return original_resolve(files_df)

    monkeypatch.setattr(exact_dedup, "_resolve", resolve_spy)
    result_df = find_copies(make_documents_df(spark, rows), bucket_bytes=1000)
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    ) == brute_force(rows)
    assert sum(entries_per_file) > len(rows) and max(entries_per_file) < 90


def test_drop_exact_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs = make_documents_df(spark, corpus())
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.schema == docs.schema
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        row[:1] for row in brute_force(corpus()) if row[3]
    )


def test_build_directory_splits_only_oversized_buckets():
    assert build_directory(np.array([1, 1, 1, 1, 1, 1, 1, 1]), 8).tolist() == [0]
    assert build_directory(np.array([1, 1, 1, 1, 4, 4, 1, 1]), 4).tolist() == [
        0,
        0,
        0,
        0,
        1,
        2,
        3,
        3,
    ]
    assert build_directory(np.array([0, 0, 0, 99]), 4).tolist() == [0, 0, 1, 2]
