"""Data skew tests: a host with a stuck clock or endless resends must not overload a single task."""

import pytest

from fleetgauge.jobs.catalog import discover_jobs
from fleetgauge.jobs.expected import load_expected_sql
from fleetgauge.operators import series
from tests.support import assert_same_rows, get_physical_plan, query_duckdb


def test_deduplicates_only_skewed_host_days_before_shuffle(spark):
    samples_df = spark.range(0, 1_200_000, 1, 4).selectExpr(
        "id AS sample_id",
        "id % 3 AS host_id",
        "timestamp_seconds(if(host_id = 0, id % 2, id DIV 6)) AS ts",
    )
    reduced_df = series.reduce_sample_skew(samples_df)
    assert dict(reduced_df.groupBy("host_id").count().collect()) == {
        0: 2,
        1: 400_000,
        2: 400_000,
    }
    assert {row.sample_id for row in reduced_df.filter("host_id = 0").collect()} == {
        1_199_994,
        1_199_997,
    }
    plan = get_physical_plan(reduced_df)
    assert plan.count("hashpartitioning") == 1
    assert plan.index("row_number(), 1, Partial") < plan.index("hashpartitioning")


@pytest.mark.parametrize(
    "name",
    ["rollup_minute_hour_day", "fill_short_gaps", "rolling_spikes", "alert_episodes"],
)
def test_skew_handling_does_not_change_results(spark, awkward_data, monkeypatch, name):
    daily_counts_sql = "SELECT count(host_id) AS n FROM machine_samples GROUP BY host_id, floor(epoch(ts) / 86400)"
    daily_counts = sorted(
        set(query_duckdb(awkward_data, daily_counts_sql)["n"].to_pylist())
    )
    assert len(daily_counts) > 3
    monkeypatch.setattr(series, "_FLOOD", daily_counts[len(daily_counts) // 2])
    assert_same_rows(
        discover_jobs()[name](spark, awkward_data),
        query_duckdb(awkward_data, load_expected_sql(name)),
    )
