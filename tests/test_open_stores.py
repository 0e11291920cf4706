"""Tests for the keyed table and document index as seen by external readers. All test data is synthetic."""

import json
import random
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.filesystem import Location
from fleetgauge.operators.cells import decode_rows
from fleetgauge.schema import METRIC_COLUMNS
from fleetgauge.stores.document_index import DocumentIndex
from fleetgauge.stores.keyed_table import KeyedTable
from fleetgauge.stores.open_folder import PartitionedFolder
from fleetgauge.stores.snapshot import BUCKETS_SETTING
from fleetgauge.stores.table import new_write_label
from fleetgauge.streaming.consumer import Consumer, Stores
from fleetgauge.streaming.job import await_caught_up
from tests.rig import ConsumerHarness, make_tagged_line
from tests.support import START, corrupt_files, fail_once

SECONDS_PER_MONTH = 31 * 86_400


@pytest.fixture
def name() -> str:
    return f"samples_{new_write_label()}"


def samples(spark, *rows: tuple[int | None, int, int]):
    """Build samples from (host_id, second, n) tuples, using n as the batch ID, the offset and every metric value."""
    return (
        spark.createDataFrame(list(rows), "host_id LONG, second LONG, n INT")
        .coalesce(1)
        .selectExpr(
            "host_id",
            f"timestamp_seconds({int(START.timestamp())} + second) AS ts",
            *(
                f"bigint(n) AS {column}"
                for column in ("batch_id", "src_offset", "capture_id", "line_no")
            ),
            "0 AS src_partition",
            *(f"n AS {column}" for column in METRIC_COLUMNS),
        )
    )


def collect_cpu_user_values(df) -> list[int]:
    return sorted(row.cpu_user for row in decode_rows(df).collect())


def read_json_documents(directory: Path) -> list[dict]:
    """Parse every line of every JSON file under the directory, including hidden files."""
    return [
        json.loads(text)
        for path in directory.rglob("*.json")
        for text in path.read_text().splitlines()
    ]


def test_create_if_absent_preserves_existing_rows_and_schema(spark, tmp_path, name):
    KeyedTable(spark, str(tmp_path), name).create_if_absent()
    spark.sql(f"ALTER TABLE {name} ADD COLUMNS (note STRING)")
    spark.sql(f"""
        INSERT INTO {name} (host_id, row_key, key, month, note)
        VALUES (1, '2024-9-30 23:59:00', '2024-9-30 23:59:00|1', '2024-9', 'by hand')
    """)
    schema = spark.table(name).schema

    table = KeyedTable(spark, str(tmp_path), name)
    table.create_if_absent()
    assert spark.table(name).schema == schema and spark.table(name).count() == 1
    table.upsert("step", samples(spark, (1, 0, 7), (2, 0, 8)))
    table.publish()
    assert {
        (row.cpu_user, row.note) for row in decode_rows(spark.table(name)).collect()
    } == {(7, "by hand"), (8, None)}


def test_recreating_dropped_catalog_table_recovers_rows_and_buckets(
    spark, tmp_path, name, settings
):
    for n_buckets, value in ((3, 1), (5, 2)):
        settings({BUCKETS_SETTING: str(n_buckets)})
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        table = KeyedTable(spark, str(tmp_path / "odd 'path'"), name)
        table.create_if_absent()
        table.upsert(
            f"step-{value}",
            samples(spark, *((host_id, 0, value) for host_id in range(value, 9))),
        )
        table.publish()
    assert collect_cpu_user_values(spark.table(name)) == [1, *[2] * 7]


def test_snapshot_is_not_shuffled_after_small_upsert(spark, tmp_path, settings, capsys):
    settings({"spark.sql.shuffle.partitions": "9"})
    table = KeyedTable(spark, str(tmp_path))
    table.upsert("bulk", samples(spark, *((n % 7, n * 1000, n) for n in range(5000))))
    table.rows.compact()
    table.upsert("small", samples(spark, (0, 0, 9000)))
    table.rows.read().explain()
    snapshot_plan, _, changes_plan = capsys.readouterr().out.partition("Bucketed: true")
    assert (
        "Join" in snapshot_plan
        and "Exchange" not in snapshot_plan
        and "Exchange" in changes_plan
    )

    files_before = set(tmp_path.glob("snapshot/*/month=*/*.parquet"))
    table.rows.compact()
    assert (
        len(files_before) > 8
        and len(files_before - set(tmp_path.glob("snapshot/*/month=*/*.parquet"))) == 1
    )
    assert collect_cpu_user_values(table.rows.read()) == [*range(1, 5000), 9000]


def test_random_upserts_retractions_and_compactions_match_dict_model(
    spark, tmp_path, name, settings
):
    settings({BUCKETS_SETTING: "2"})
    rng, table, live_rows = (
        random.Random(3),
        KeyedTable(spark, str(tmp_path), name, merge_every=3),
        set(),
    )
    unused_offsets = rng.sample(range(1000), 1000)
    for step in range(7):
        retracted_rows = set(
            rng.sample(sorted(live_rows, key=str), len(live_rows) // 3)
        )
        new_rows = {
            (
                rng.choice((None, 1, 2)),
                rng.choice((0, 1, 60, SECONDS_PER_MONTH, step)),
                unused_offsets.pop(),
            )
            for _ in range(8)
        }
        live_rows = live_rows - retracted_rows | new_rows
        restored_rows = {
            row
            for row in live_rows
            if row[:2] in {other[:2] for other in retracted_rows}
        }
        table.upsert(
            f"step-{step}",
            samples(spark, *new_rows | restored_rows),
            samples(spark, *retracted_rows),
        )
        expected = sorted(
            {
                row[:2]: row[2] for row in sorted(live_rows, key=lambda row: row[2])
            }.values()
        )
        assert collect_cpu_user_values(table.rows.read()) == expected
    table.publish()
    parquet_rows = duckdb.sql(
        f"SELECT batch_id FROM '{tmp_path}/snapshot/buckets-2/**/*.parquet' ORDER BY 1"
    ).fetchall()
    assert (
        collect_cpu_user_values(spark.table(name))
        == [n for (n,) in parquet_rows]
        == expected
    )


def test_repeated_compaction_keeps_file_count_low(spark, tmp_path, settings):
    settings({BUCKETS_SETTING: "1"})
    table = KeyedTable(spark, str(tmp_path), merge_every=1)
    for n in range(5):
        table.upsert(f"step-{n}", samples(spark, (1, n, n)))
    assert (
        collect_cpu_user_values(table.rows.read()) == list(range(5))
        and len(table.rows.read().inputFiles()) <= 2
    )
    assert all(
        Path(path.removeprefix("file:")).is_dir() for path in table.rows.superseded()
    )


def test_retracted_sample_is_removed_from_catalog_table_and_index_files(
    spark, tmp_path, name, monkeypatch
):
    harness = ConsumerHarness(spark, tmp_path, keep="first")
    harness.stores = Stores.in_folder(
        spark,
        str(tmp_path / "stores"),
        table_name=name,
        index_folder=str(tmp_path / "docs"),
    )

    def read_tags_externally() -> list[str]:
        index_tags = [
            json.loads(entry["doc"])["processesWaitingForRunTime"]
            for entry in read_json_documents(tmp_path / "docs")
        ]
        table_tags = [int.from_bytes(row.pwfrt) for row in spark.table(name).collect()]
        return ["".join(map(chr, sorted(tags))) for tags in (table_tags, index_tags)]

    harness.deliver(0, make_tagged_line("A", 0))
    harness.deliver(1, make_tagged_line("B", 0), partition=1)
    harness.run()
    assert read_tags_externally() == ["B", "AB"]
    harness.deliver(1, make_tagged_line("C", 1))
    fail_once(monkeypatch, PartitionedFolder, "_complete")
    with pytest.raises(StreamingQueryException, match="made up"):
        harness.run()
    harness.run()
    assert read_tags_externally() == ["AC", "AC"]
    (superseded_path,) = harness.stores.index.superseded()
    assert len(read_json_documents(Path(superseded_path))) == 2


def test_running_consumer_updates_catalog_table(spark, tmp_path, name):
    harness = ConsumerHarness(spark, tmp_path)
    table = KeyedTable(spark, str(tmp_path / "table"), name, merge_every=2)
    consumer = Consumer(
        spark,
        Stores(table, harness.stores.index, harness.stores.quarantine),
        str(tmp_path / "progress"),
    )
    query = consumer.start(harness.topic.subscribe(), every_seconds=0.1)
    try:
        for batch, tag in enumerate("ABC"):
            harness.deliver(batch, make_tagged_line(tag, batch))
            await_caught_up(query)
    finally:
        query.stop()
    consumer._upkeep.wait()
    assert (spark.table(name).count(), table.rows.read().count()) == (2, 3)


@pytest.mark.parametrize("n_moves", range(4))
def test_retraction_is_idempotent_after_crash_at_any_file_move(
    spark, tmp_path, monkeypatch, n_moves
):
    index = DocumentIndex(spark, str(tmp_path / "index"))
    index.append("first", samples(spark, (1, 0, 1), (1, 1, 2)))
    fail_once(monkeypatch, Location, "move_to", after=n_moves)
    with pytest.raises(RuntimeError, match="made up"):
        index.withdraw("second", samples(spark, (1, 0, 1)), [0], range(1, 2))
    for _ in range(2):
        DocumentIndex(spark, str(tmp_path / "index")).withdraw(
            "second", samples(spark, (1, 0, 1)), [0], range(1, 2)
        )
    assert [
        entry["src_offset"] for entry in read_json_documents(tmp_path / "index")
    ] == [2]


def test_retraction_prunes_files_by_batch_and_rewrites_only_affected_files(
    spark, tmp_path
):
    index = DocumentIndex(spark, str(tmp_path / "index"))
    for label, batches in {"early": (1, 2), "wide": (3, 9), "holder": (5, 6)}.items():
        index.append(label, samples(spark, *((1, batch, batch) for batch in batches)))
    corrupt_files(tmp_path.glob("index/*/*_early_*.json"))
    index.withdraw("late", samples(spark, (1, 5, 5)), [0], range(5, 6))
    assert sorted(
        path.name.split("_")[3] for path in tmp_path.glob("index/*/*.json")
    ) == ["early", "late", "wide"]
    assert [row.src_offset for row in index.read("late").collect()] == [6]
