"""Compacting the keyed table's change log must avoid redundant passes over the data. All test data is synthetic."""

import pytest

from fleetgauge.plans import shaping
from fleetgauge.stores.change_log import ChangeLog
from fleetgauge.stores.keyed_table import KeyedTable
from fleetgauge.stores.snapshot import Snapshot
from fleetgauge.stores.table import Table
from tests.support import get_physical_plan
from tests.test_open_stores import collect_cpu_user_values, samples


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    """Return a table with two upserts covering a null host_id, a null timestamp, duplicates and a late sample."""
    table = KeyedTable(spark, str(tmp_path))
    table.upsert(
        "first", samples(spark, (None, 0, 1), (1, 0, 5), (1, None, 3), (2, 0, 6))
    )
    table.upsert(
        "second", samples(spark, (None, 0, 4), (1, 0, 2), (2, 0, 6), (2, 0, 6))
    )
    return table


def test_first_compaction_scans_and_sorts_change_log_once(spark, table, monkeypatch):
    plans, original_replace = [], Snapshot.replace
    with monkeypatch.context() as patch:
        patch.setattr(shaping, "_SMALLEST_SPLIT", 0)
        patch.setattr(shaping, "_ROWS_PER_TASK", 1)
        patch.setattr(
            Snapshot,
            "replace",
            lambda *args: plans.append(get_physical_plan(args[2]))
            or original_replace(*args),
        )
        patch.setattr(
            type(spark.range(0)),
            "count",
            lambda _: pytest.fail("the log was read to count it"),
        )
        table.rows.compact()
    (plan,) = plans
    assert [
        plan.count(f") {node}") for node in ("Scan", "Exchange", "Sort", "InMemory")
    ] == [1, 1, 1, 0]
    assert ", 8), REPARTITION_BY_NUM" in plan
    assert collect_cpu_user_values(table.rows.read()) == [3, 4, 5, 6]


@pytest.mark.parametrize("has_counts", [True, False])
def test_first_compaction_applies_retractions(
    spark, tmp_path, table, monkeypatch, has_counts
):
    if not has_counts:
        monkeypatch.setattr(ChangeLog, "_stage_part", Table._stage_part)
    table.upsert(
        "third", samples(spark, (None, 0, 1)), samples(spark, (None, 0, 4), (2, 0, 6))
    )
    change_log = ChangeLog(spark, str(tmp_path / "rows"))
    assert change_log.counts(change_log.parts()) == (
        (10, 2) if has_counts else (None, None)
    )
    table.rows.compact()
    assert collect_cpu_user_values(table.rows.read()) == [1, 3, 5]


def test_compacting_empty_upsert_yields_empty_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path))
    table.upsert("nothing", samples(spark).limit(0))
    table.rows.compact()
    assert table.rows.read().collect() == []
