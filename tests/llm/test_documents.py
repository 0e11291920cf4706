"""Tests for selecting and joining documents by document key."""

import pytest

from fleetgauge.llm.documents import with_doc_key, join_rows, row_hash, select_rows
from fleetgauge.llm.storage import materialize
from tests.llm.support import (
    document,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
)


@pytest.fixture
def docs(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    return materialize(make_documents_df(spark, make_edge_case_rows()))


def test_select_rows_returns_rows_with_null_or_duplicate_ids_once(docs):
    keys_df = with_doc_key(docs).filter("NOT doc_id <=> -2").drop("text")
    selected_df = select_rows(docs, keys_df)
    assert selected_df.columns == docs.columns
    expected = {
        (row["doc_id"], row["text"])
        for row in make_edge_case_rows()
        if row["doc_id"] != -2
    }
    assert collect_sorted_rows(selected_df, "doc_id", "text") == sort_rows(expected)


def test_join_rows_matches_each_key_to_its_document(docs):
    joined_df = join_rows(docs, with_doc_key(docs).drop("text"))
    assert collect_sorted_rows(
        joined_df, "doc_id", "document.text"
    ) == collect_sorted_rows(docs, "doc_id", "text")


@pytest.mark.parametrize("sources", ["abc", "cba"])
def test_handles_rows_differing_only_in_non_key_column(spark, sources):
    docs = make_documents_df(
        spark, [document(1, "same", source=source) for source in sources], 1
    )
    keys_df = with_doc_key(docs, row_hash()).drop("text")
    assert collect_sorted_rows(join_rows(docs, keys_df), "document.source") == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert collect_sorted_rows(select_rows(docs, keys_df), "source") == [("a",)]


@pytest.mark.parametrize("find", [select_rows, join_rows])
def test_each_join_side_is_shuffled_once(docs, capsys, find):
    find(docs, materialize(with_doc_key(docs).drop("text"))).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
