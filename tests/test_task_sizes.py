"""Check that task count scales with archive size while task size stays bounded. All test data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import detection, series
from fleetgauge.plans import shaping
from fleetgauge.schema import METRIC_COLUMNS
from tests.support import make_df, get_physical_plan

SIZES_AND_TASK_COUNTS = [(1_600_000, 8), (8_000_000, 40)]
ALERT_RULE = {
    "rule_id": 1,
    "metric": "cpu_user",
    "direction": "above",
    "threshold": 98,
    "min_samples": 2,
}


def archive(spark, n_rows: int):
    metric_exprs = (f"int(id % 100) AS {column}" for column in METRIC_COLUMNS)
    return spark.range(n_rows).selectExpr(
        "id AS sample_id",
        "id % 500 AS host_id",
        "timestamp_seconds(id DIV 250) AS ts",
        *metric_exprs,
    )


def get_host_day_task_counts(plan: str) -> set[int]:
    """Return the partition counts of the shuffles by host and day that AQE cannot coalesce."""
    return set(
        map(
            int,
            re.findall(
                r"hashpartitioning\(host_id#\w+, _?day#\w+, (\d+)\), REPARTITION_BY_NUM",
                plan,
            ),
        )
    )


@pytest.mark.parametrize(("n_rows", "n_tasks"), SIZES_AND_TASK_COUNTS)
def test_gap_filling_has_bounded_task_size(spark, n_rows, n_tasks):
    assert get_host_day_task_counts(
        get_physical_plan(series.fill_short_gaps(archive(spark, n_rows)))
    ) == {n_tasks}


@pytest.mark.parametrize(("n_rows", "n_tasks"), SIZES_AND_TASK_COUNTS)
def test_rule_evaluation_has_bounded_task_size(spark, n_rows, n_tasks):
    rules_df = make_df(spark, "alert_rules", [ALERT_RULE])
    hosts_df = make_df(spark, "hosts", [{"host_id": 1}])
    assert get_host_day_task_counts(
        get_physical_plan(
            detection.alert_episodes(archive(spark, n_rows), rules_df, hosts_df)
        )
    ) == {n_tasks}


def test_rule_backtesting_has_bounded_task_size(spark, monkeypatch):
    plans, original_pin = [], detection.pin
    monkeypatch.setattr(shaping, "_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(
        detection,
        "pin",
        lambda df: plans.append(get_physical_plan(df)) or original_pin(df),
    )
    rules_df = make_df(spark, "alert_rules", [ALERT_RULE])
    hosts_df = make_df(spark, "hosts", [{"host_id": 1}])
    (result,) = detection.backtest_rules(
        archive(spark, 12_000), rules_df, hosts_df, make_df(spark, "incidents", [])
    ).collect()
    assert get_host_day_task_counts(plans[0]) == {12}
    assert (result.n_firings, result.n_false) == (5, 5)


@pytest.mark.parametrize(("n_rows", "n_tasks"), SIZES_AND_TASK_COUNTS)
def test_rollup_has_bounded_task_size(spark, n_rows, n_tasks):
    assert get_host_day_task_counts(
        get_physical_plan(
            series.rollup(series.deduplicate_samples_by_day(archive(spark, n_rows)))
        )
    ) == {n_tasks}


@pytest.mark.parametrize(("n_rows", "n_tasks"), SIZES_AND_TASK_COUNTS)
def test_downsampling_has_bounded_task_size(spark, n_rows, n_tasks):
    assert get_host_day_task_counts(
        get_physical_plan(
            series.downsample(series.deduplicate_samples_by_day(archive(spark, n_rows)))
        )
    ) == {n_tasks}


def test_downsampling_deduplicates_with_one_sort_and_no_per_sample_hash_aggregate(
    spark,
):
    # Each (host_id, ts) key appears twice, and the later sample has the value 1.
    metric_exprs = {
        column: F.expr("int(sample_id DIV 1000)") for column in METRIC_COLUMNS
    }
    samples_df = archive(spark, 2000).withColumns(
        {"ts": F.expr("timestamp_seconds(sample_id % 1000)"), **metric_exprs}
    )
    downsampled_df = series.downsample(series.deduplicate_samples_by_day(samples_df))
    plan = get_physical_plan(downsampled_df)
    assert len(re.findall(r"\(\d+\) Sort\b", plan)) == 1 and not re.search(
        r"Keys \[\d+\]: \[.*\bts#", plan
    )
    assert dict(downsampled_df.groupBy("metric_value").count().collect()) == {
        1: 1000 * len(METRIC_COLUMNS)
    }
