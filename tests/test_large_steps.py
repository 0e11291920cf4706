"""Keyed table task count must scale with topic size while task size stays bounded. All test data is synthetic."""

import re

import pytest

from fleetgauge.jobs import ingestion
from fleetgauge.operators import series
from fleetgauge.plans import shaping
from fleetgauge.stores.keyed_table import MergeOnReadTable
from fleetgauge.streaming import consumer
from tests.support import at, line, make_message, get_physical_plan, write_tables

# Only the lenient parser accepts a timestamp with a suffix. The first such line is overwritten; the second is not.
MESSAGES = [
    make_message(0, 0, f"{line(at(0))}Z"),
    *(make_message(n, 2 * n, line(at(n // 2))) for n in range(1, 61)),
    make_message(61, 122, f"{line(at(1))}Z"),
]


@pytest.fixture
def upserts(monkeypatch):
    """Set the target task and file size to five rows, and capture the physical plan of every keyed table write."""
    plans, original_add = [], MergeOnReadTable.add
    monkeypatch.setattr(shaping, "_ROWS_PER_TASK", 5)
    monkeypatch.setattr(shaping, "_SMALLEST_SPLIT", 0)
    monkeypatch.setattr(shaping, "ROWS_WORTH_A_FILE", 5)
    monkeypatch.setattr(consumer, "_LINES_PER_TASK", 5)
    monkeypatch.setattr(
        MergeOnReadTable,
        "add",
        lambda *args: plans.append(get_physical_plan(args[-1])) or original_add(*args),
    )
    return plans


def get_fixed_shuffle_partitions(plan: str) -> dict[str, int]:
    """Map partitioning keys to partition count for each shuffle that Spark cannot coalesce."""
    matches = re.findall(r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", plan)
    return {
        re.sub(r"#\w+", "", keys): int(n_partitions) for keys, n_partitions in matches
    }


def test_recovery_bounds_task_size_for_table_reads_and_writes(spark, tmp_path, upserts):
    recovered_df = ingestion.recover_quarantined_lines(
        spark, write_tables(tmp_path, topic_messages=MESSAGES)
    )
    assert get_fixed_shuffle_partitions(upserts[0]) == {"host_id, ts": 12}
    assert upserts[0].count("hashpartitioning") == 1 and "Partial" not in upserts[0]
    plan = get_physical_plan(recovered_df)
    assert get_fixed_shuffle_partitions(plan) == {
        "key": 8,
        "src_partition, src_offset": 8,
    }
    assert re.search(r"Condition : .*\brecovered#", plan)
    assert sorted(
        (row.src_offset, row.is_current) for row in recovered_df.collect()
    ) == [(0, False), (61, True)]


def test_lenient_ingestion_sizes_joins_without_counting_rows(
    spark, tmp_path, monkeypatch, upserts
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "count",
        lambda _: pytest.fail("a table was read to count it"),
    )
    # A duplicated message with a null host_id, plus a null line and an empty line.
    edge_cases = [
        *[make_message(62, 124, line(at(0)), None)] * 2,
        make_message(63, 124, None),
        make_message(64, 124, ""),
    ]
    documents_df = ingestion.ingest_lenient(
        spark, write_tables(tmp_path, topic_messages=MESSAGES + edge_cases)
    )
    assert get_fixed_shuffle_partitions(get_physical_plan(documents_df)) == {
        "src_partition, src_offset": 8
    }
    current = sorted(
        (row.keep_mode, row.src_offset)
        for row in documents_df.collect()
        if row.is_current
    )
    latest_offsets = [1, *range(5, 60, 2), 60, 61, 62]
    assert current == [("all", n) for n in (*latest_offsets, 62)] + [
        ("first", n) for n in latest_offsets
    ]


@pytest.mark.parametrize("per_host", [True, False])
@pytest.mark.parametrize("flood", [10, 1000])
def test_large_micro_batch_keeps_latest_write_per_second(
    spark, tmp_path, monkeypatch, upserts, per_host, flood
):
    monkeypatch.setattr(series, "_FLOOD", flood)
    messages = ingestion.open_metrics_topic(
        spark, write_tables(tmp_path, topic_messages=MESSAGES)
    ).subscribe()
    stores = ingestion.consume(
        spark,
        messages,
        str(tmp_path / "work"),
        consumer.ConsumerPolicy(per_host=per_host),
    ).stores
    assert sorted(row.src_offset for row in stores.table.rows.read().collect()) == [
        *range(1, 60, 2),
        60,
    ]
    assert stores.index.read().count() == 60
    # Only a skewed day gets a map-side reduction and a separate shuffle.
    assert ("Partial" in upserts[0]) == (flood == 10)
    assert upserts[0].count("hashpartitioning") == (2 if flood == 10 else 1)
