"""Check that bulk jobs keep output and shuffle sizes to a small multiple of their input. All test data is synthetic."""

import gzip
import json

from fleetgauge.jobs import archive, document_index, ingestion
from fleetgauge.stores.document_index import DocumentIndex
from fleetgauge.stores.table import DayOverwriteTable
from tests.support import (
    at,
    line,
    make_message,
    get_physical_plan,
    sample,
    write_tables,
)


def read_gzipped_json_lines(folder) -> list[dict]:
    """Read the JSON Lines files under a folder without fleetgauge, asserting that they are gzipped by more than 4:1."""
    compressed_files = [path.read_bytes() for path in folder.rglob("*.json.gz")]
    decompressed = b"".join(map(gzip.decompress, compressed_files))
    assert not list(folder.rglob("*.json")) and 4 * sum(
        map(len, compressed_files)
    ) < len(decompressed)
    return list(map(json.loads, decompressed.splitlines()))


def test_export_writes_gzipped_json_lines(spark, tmp_path):
    samples = [sample(n, n % 3, at(n), mem_free=7919 * n) for n in range(200)]
    data_dir = write_tables(tmp_path / "data", machine_samples=samples + samples[:5])
    exported_rows = document_index.render_documents(
        spark, data_dir, str(tmp_path / "work")
    ).collect()
    entries = read_gzipped_json_lines(tmp_path / "work")
    assert sorted(json.loads(entry["doc"])["freeMemory"] for entry in entries) == [
        7919 * n for n in range(200)
    ]
    assert sorted(entry["doc"] for entry in entries) == sorted(
        row.doc for row in exported_rows
    )


def test_merge_shuffles_existing_partitions_once_without_aggregation(
    spark, tmp_path, monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []
    original_stage = DayOverwriteTable._stage
    monkeypatch.setattr(
        DayOverwriteTable,
        "_stage",
        lambda *args: plans.append(get_physical_plan(args[1])) or original_stage(*args),
    )
    existing_samples = [sample(n, None, at(n % 3), mem_free=n) for n in range(6)]
    messages = [
        make_message(n, 1, line(at(n), mem_free=10 + n), host_id=None)
        for n in (0, 1, 70)
    ]
    merged_df = archive.merge_into_archive(
        spark,
        write_tables(
            tmp_path, machine_samples=existing_samples, topic_messages=messages
        ),
    )
    merge_actions = sorted(
        (row.mem_free, row.merge_action) for row in merged_df.collect()
    )
    assert merge_actions == [
        (4, "stale"),
        (5, "untouched"),
        (10, "updated"),
        (80, "inserted"),
    ]
    create_plan, rewrite_plan = plans
    assert "max_by" not in create_plan and rewrite_plan.count(") Exchange") == 1


def test_appended_documents_are_rendered_after_last_shuffle_and_gzipped(
    spark, tmp_path, monkeypatch
):
    plans, original_stage = [], DocumentIndex._stage
    monkeypatch.setattr(
        DocumentIndex,
        "_stage",
        lambda *args: plans.append(get_physical_plan(args[2])) or original_stage(*args),
    )
    existing_docs = [
        {"doc_id": "old", "indexed_ts": at(0), "doc": "{broken on purpose"}
    ]
    messages = [make_message(n, n, line(at(n), mem_free=n)) for n in range(200)]
    data_dir = write_tables(
        tmp_path / "data", indexed_docs=existing_docs, topic_messages=messages
    )
    for _ in range(2):
        index_rows = document_index.append_documents(
            spark, data_dir, str(tmp_path / "work")
        ).collect()
        entries = read_gzipped_json_lines(tmp_path / "work/index")
        assert len({entry["doc_id"] for entry in entries}) == len(entries) == 201
        assert sorted(entry["doc"] for entry in entries) == sorted(
            row.doc for row in index_rows
        )
    assert plans[1].rindex(") Exchange") < plans[1].index("processesWaitingForRunTime")


def test_resumed_consumer_writes_gzipped_index(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingestion, "workspace", lambda *_: str(tmp_path / "work"))
    data_dir = write_tables(
        tmp_path / "data",
        topic_messages=[make_message(n, n, line(at(n))) for n in range(300)],
    )
    assert {
        row.n_cells
        for row in ingestion.ingest_resume_after_stop(spark, data_dir).collect()
    } == {17}
    assert sorted(
        entry["src_offset"]
        for entry in read_gzipped_json_lines(tmp_path / "work/index")
    ) == list(range(300))
