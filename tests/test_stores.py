"""Test atomic writes and job idempotency for tables, the archive and log file backfills."""

import gzip
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs.catalog import discover_jobs
from fleetgauge.sources.topic import FolderTopic
from fleetgauge.stores.archive import Archive
from fleetgauge.stores.keyed_table import KeyedTable
from fleetgauge.stores.loading import backfill
from fleetgauge.stores.overlap import overlapping_writes
from fleetgauge.stores.quarantine import Quarantine
from fleetgauge.stores.table import Table
from tests.support import (
    assert_same_rows,
    at,
    read_files_recursively,
    make_df,
    line,
    collect_records,
    sample,
)

JOBS = discover_jobs()


def test_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id BIGINT")
    with pytest.raises(Exception, match="made up"):
        table.add(
            "one",
            spark.range(0, 8, 1, 4).selectExpr(
                "if(id < 7, id, raise_error('made up')) AS id"
            ),
        )
    assert table.read().isEmpty()
    for _ in range(2):
        table.add("one", spark.range(8))
    assert table.read().count() == spark.read.parquet(str(tmp_path)).count() == 8


def test_aggregating_table_compacts_parts_as_it_grows(spark, tmp_path):
    table = Table(
        spark,
        str(tmp_path),
        "id BIGINT",
        fold=lambda df: df.agg(F.sum("id").alias("id")),
    )
    for batch_id in range(18):
        table.add(f"step-{batch_id}", spark.range(batch_id, batch_id + 1, 1, 1))
        if batch_id == 3:
            snapshot_df = table.read()
    assert [(part.first, part.last) for part in table.parts()] == [
        (0, 15),
        (16, 16),
        (17, 17),
    ]
    assert len(table.superseded()) == 16
    table.compact()
    table.add("step-17", spark.range(1000, 1001))
    assert (len(table.parts()), table.read().first().id, snapshot_df.first().id) == (
        1,
        sum(range(18)),
        sum(range(4)),
    )


def test_topic_compaction_preserves_offsets_and_messages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("fleetgauge.stores.table._MERGE_EVERY", 2)
    topic = FolderTopic(spark, str(tmp_path), partitions=1)
    for batch_id in range(3):
        topic.publish(
            f"step-{batch_id}",
            make_df(spark, "collector_lines", [{"line": "a"}, {"line": "b"}]),
        )
    assert (tmp_path / "_merged").is_dir()
    assert sorted(row.src_offset for row in topic.read().collect()) == list(range(6))


def test_create_if_absent_does_not_overwrite_existing_keyed_table(spark, tmp_path):
    def make_cells_df(value: bytes):
        return make_df(
            spark,
            "stored_cells",
            [{"row_key": "k", "family": "f", "qualifier": "q", "cell_value": value}],
        )

    KeyedTable(spark, str(tmp_path)).create_if_absent(make_cells_df(b"old"))
    files_before = read_files_recursively(tmp_path)
    KeyedTable(spark, str(tmp_path)).create_if_absent(make_cells_df(b"new"))
    assert read_files_recursively(tmp_path) == files_before


@pytest.mark.parametrize(
    ("name", "changing"),
    [
        ("upsert_cells", ["origin"]),
        ("append_documents", []),
        ("validate_samples", []),
        ("reindex_documents", []),
        ("ingest_all_samples", []),
        ("collect_to_stores", []),
        ("stream_minute_stats", []),
        ("decode_messages", []),
    ],
)
def test_job_is_idempotent(spark, awkward_data, tmp_path, name, changing):
    first_result, second_result = (
        JOBS[name](spark, awkward_data, str(tmp_path)).drop(*changing).toArrow()
        for _ in range(2)
    )
    assert_same_rows(second_result, first_result)


@pytest.mark.parametrize("name", ["merge_into_archive", "expire_old_samples"])
def test_archive_jobs_write_nothing_on_rerun(spark, awkward_data, tmp_path, name):
    JOBS[name](spark, awkward_data, str(tmp_path))
    files_before = read_files_recursively(tmp_path)
    JOBS[name](spark, awkward_data, str(tmp_path))
    assert read_files_recursively(tmp_path) == files_before


def test_index_repair_appends_nothing_on_rerun(spark, awkward_data, tmp_path):
    counts = [
        JOBS["repair_index_from_table"](spark, awkward_data, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert counts[0] > 0 and counts[1] == 0


def test_cells_and_documents_that_fail_migration_are_quarantined(
    spark, awkward_data, tmp_path
):
    JOBS["rekey_keyed_table"](spark, awkward_data, str(tmp_path))
    assert "probe" in {
        row.row_key for row in spark.read.parquet(str(tmp_path / "unmovable")).collect()
    }
    n_merged = (
        JOBS["reindex_documents"](spark, awkward_data, str(tmp_path))
        .agg(F.sum("n_merged"))
        .first()[0]
    )
    n_incomplete = spark.read.parquet(str(tmp_path / "incomplete")).count()
    assert (
        n_merged + n_incomplete
        == JOBS["read_document_index"](spark, awkward_data).count()
    )


def test_merge_rewrites_only_changed_day_partitions(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.create_if_absent(
        make_df(
            spark, "machine_samples", [sample(0, None, at(0)), sample(1, None, at(60))]
        )
    )
    partitions_before = archive.seconds.day_folders()
    incoming_samples = [
        sample(2, None, at(0), cpu_user=1),
        sample(3, None, at(60), cpu_user=1, arrival_ts=at(61)),
    ]
    actions_df = archive.merge(make_df(spark, "machine_samples", incoming_samples))
    assert [row.merge_action for row in actions_df.orderBy("ts").collect()] == [
        "stale",
        "updated",
    ]
    assert [row.cpu_user for row in archive.seconds.read().orderBy("ts").collect()] == [
        0,
        1,
    ]
    assert archive.seconds.superseded() == [partitions_before[date(2024, 10, 1)]]


def test_expiry_deletes_samples_only_after_rollup_is_committed(
    spark, tmp_path, monkeypatch
):
    archive = Archive(spark, str(tmp_path))
    archive.create_if_absent(
        make_df(
            spark,
            "machine_samples",
            [sample(n, 1, at(n), cpu_user=n) for n in (0, 1, 60)],
        )
    )
    for table, method_name in (
        (archive.minutes, "add"),
        (archive.seconds, "remove_days"),
    ):
        with monkeypatch.context() as patch, pytest.raises(TypeError):
            patch.setattr(table, method_name, None)
            archive.expire(date(2024, 10, 1))
        assert archive.seconds.read().count() == 3
    archive.expire(date(2024, 10, 1))
    archive.merge(make_df(spark, "machine_samples", [sample(9, 1, at(5), cpu_user=5)]))
    archive.expire(date(2024, 10, 1))
    stored_rows = archive.read_all_resolutions().orderBy("period_start").collect()
    assert [(row.resolution, row.n_samples, row.cpu_user) for row in stored_rows] == [
        ("minute", 3, 2),
        ("second", 1, 60),
    ]


def test_merge_rerun_after_expiry_does_not_double_count(spark, small_data, tmp_path):
    def merge_and_expire() -> int:
        JOBS["merge_into_archive"](spark, small_data, str(tmp_path))
        return (
            JOBS["expire_old_samples"](spark, small_data, str(tmp_path))
            .agg(F.sum("n_samples"))
            .first()[0]
        )

    n_samples = JOBS["merge_into_archive"](spark, small_data, str(tmp_path)).count()
    assert merge_and_expire() == merge_and_expire() == n_samples


def write_log(folder: Path, name: str, content: bytes) -> None:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content)


def test_backfill_is_order_independent_and_idempotent(spark, tmp_path):
    logs = {
        1: [
            line(at(0), cpu_user=1),
            line(at(59), cpu_user=1),
            line(at(59), cpu_user=2),
            "cut o",
        ],
        2: ["procs", line(at(0), cpu_user=3), line(at(60), cpu_user=4)],
    }
    for capture_id, lines in logs.items():
        write_log(
            tmp_path / "logs",
            f"capture_id={capture_id}/out.log",
            "\n".join(lines).encode(),
        )
    for scenario, folders in (
        ("together", [""]),
        ("apart", ["capture_id=2", "capture_id=1", "capture_id=2", ""]),
    ):
        for folder in folders:
            archive = backfill(
                spark, str(tmp_path / "logs" / folder), str(tmp_path / scenario)
            )
        stored_rows = collect_records(archive.seconds.read().orderBy("ts"))
        assert [(row["ts"], row["cpu_user"]) for row in stored_rows] == [
            (at(0), 3),
            (at(59), 2),
            (at(60), 4),
        ]
        (rejected_row,) = (
            Quarantine(spark, str(tmp_path / scenario / "quarantine")).read().collect()
        )
        assert (
            rejected_row.file.endswith("capture_id=1/out.log")
            and rejected_row.reason == "too_few_tokens"
        )


def test_concurrent_writes_commit_in_submission_order_on_context_exit(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id BIGINT")
    with overlapping_writes():
        table.add("large", spark.range(200_000).repartition(3))
        table.add("small", spark.range(1))
        assert not table.parts()
    assert [(part.first, part.label) for part in table.parts()] == [
        (0, "large"),
        (1, "small"),
    ]
    assert table.read().count() == 200_001


def test_failed_concurrent_write_prevents_later_commits(spark, tmp_path):
    earlier_table, failing_table, later_table = (
        Table(spark, str(tmp_path / name), "id BIGINT") for name in "abc"
    )
    with pytest.raises(Exception, match="made up"), overlapping_writes():
        earlier_table.add("step", spark.range(1))
        failing_table.add(
            "step",
            spark.range(1).filter("raise_error('failure made up by the test') IS NULL"),
        )
        later_table.add("step", spark.range(1))
    assert [
        table.has("step") for table in (earlier_table, failing_table, later_table)
    ] == [True, False, False]
