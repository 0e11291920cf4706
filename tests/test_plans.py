"""Tests for physical plan shapes and the helpers that preserve parallelism under key skew."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs._inputs import read_daily_host_series
from fleetgauge.jobs.catalog import discover_jobs
from fleetgauge.models.root_causes import get_candidate_hosts
from fleetgauge.operators.series import downsample, rollup
from fleetgauge.plans.components import connected_components
from fleetgauge.plans.intervals import with_covering_intervals
from fleetgauge.plans.percentiles import exact_percentiles
from fleetgauge.plans.scans import (
    RANGE_BUCKET_COLUMN,
    with_range_bucket,
    with_running_aggregates,
)
from fleetgauge.plans.scratch import pin, create_scratch_dir, scratch_scope

JOBS = discover_jobs()


@pytest.fixture
def plan(spark, small_data, settings, capsys):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "200",
        }
    )

    def explain(name: str) -> str:
        JOBS[name](spark, small_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["first_per_batch", "line_quality_by_host"])
def test_lines_are_split_once_without_python_udfs(plan, name):
    plan_text = plan(name)
    assert len(re.findall(r"\bsplit\(", plan_text)) == 1
    assert "Python" not in plan_text
    assert "EqualTo(topic,vmstat)" in plan_text


def test_first_per_batch_applies_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("first_per_batch"))


def test_unused_metric_columns_are_pruned(plan):
    read_schema = re.search(
        r"ReadSchema: struct<(sample_id[^>]*)>", plan("rolling_spikes")
    )[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "sample_id",
        "host_id",
        "ts",
        "cpu_user",
        "cpu_system",
    ]


def test_row_key_time_range_is_pushed_down_to_scan(plan):
    pushed_filters = re.search(
        r"PushedFilters: \[.*\]", plan("scan_keyed_table_by_time")
    )[0]
    assert (
        "StringStartsWith(row_key,2024-9-)" in pushed_filters
        and "EqualTo(qualifier,fm)" in pushed_filters
    )


@pytest.mark.parametrize(
    "name",
    [
        "alert_episodes",
        "noisy_neighbours",
        "incident_before_after",
        "downtime_losses",
        "rank_root_causes",
    ],
)
def test_no_cartesian_or_nested_loop_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(name))


@pytest.mark.parametrize("operator", [rollup, downsample])
def test_series_aggregations_shuffle_once(spark, small_data, capsys, operator):
    operator(read_daily_host_series(spark, small_data)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


@pytest.mark.parametrize(
    ("name", "module"),
    [
        ("load_averages", "operators.series"),
        ("host_capacity_percentiles", "plans.percentiles"),
    ],
)
def test_samples_are_scanned_once(spark, small_data, monkeypatch, capsys, name, module):
    monkeypatch.setattr(f"fleetgauge.{module}.pin", lambda df: df.explain() or pin(df))
    JOBS[name](spark, small_data).explain()
    assert capsys.readouterr().out.count("ReadSchema: struct<sample_id") == 1


@pytest.mark.parametrize(
    "name", ["alert_episodes", "rolling_spikes", "fill_short_gaps"]
)
def test_sample_deduplication_reuses_window_shuffle(plan, name):
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(host_id#\d+L, ([a-z_]+)#", plan(name)
    )
    assert "_day" in shuffle_keys and "ts" not in shuffle_keys


def test_upsert_cells_origin_lookup_shuffles_only_changes(plan):
    plan_text = plan("upsert_cells")
    assert plan_text.count("Exchange") == 1
    assert plan_text.index("Bucketed: true") < plan_text.index("Exchange")


def test_root_cause_candidates_are_limited_to_related_hosts(spark):
    host_rows = [(1, 10, 20), (2, 10, 21), (3, 11, 20), (4, 11, 21), (5, None, None)]
    hosts_df = spark.createDataFrame(
        host_rows, "host_id LONG, hypervisor_id LONG, service_id LONG"
    )
    onsets_df = hosts_df.filter("host_id IN (1, 5)").withColumn(
        "onset", 100 * F.col("host_id")
    )
    assert sorted(map(tuple, get_candidate_hosts(onsets_df, hosts_df).collect())) == [
        (1, 100),
        (2, 100),
        (3, 100),
        (5, 500),
    ]


def test_interval_lookup_handles_very_long_and_unbounded_intervals(spark):
    intervals = [
        (1, 0, 10),
        (2, 5, None),
        (3, None, 0),
        (4, 20, 253_402_300_799),
        (5, 7, 7),
    ]
    intervals_df = spark.createDataFrame(
        intervals, "id INT, a LONG, b LONG"
    ).selectExpr(
        "id", "timestamp_seconds(a) AS start_ts", "timestamp_seconds(b) AS end_ts"
    )
    timestamps_df = spark.range(-2, 23).selectExpr(
        "id AS second", "timestamp_seconds(id) AS at"
    )
    for row in with_covering_intervals(
        timestamps_df, "at", intervals_df, "id"
    ).collect():
        expected_ids = [
            id
            for id, start, end in intervals
            if (start is None or start <= row.second)
            and (end is None or row.second < end)
        ]
        assert sorted(row.id) == expected_ids


def test_hot_key_with_single_timestamp_is_split_across_buckets(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    bucketed_df = with_range_bucket(
        spark.range(4000).selectExpr("1 AS key", "0 AS instant", "id"),
        ["key"],
        ["instant", "id"],
    )
    assert (
        bucketed_df.groupBy(RANGE_BUCKET_COLUMN).count().agg(F.max("count")).first()[0]
        < 2000
    )
    running_counts_df = with_running_aggregates(
        bucketed_df,
        ["key"],
        F.col(RANGE_BUCKET_COLUMN),
        ["instant", "id"],
        sums={"n": F.lit(1)},
    )
    assert running_counts_df.filter("coalesce(n, 0) = id").count() == 4000


def test_exact_percentiles_across_bins(spark):
    rng = random.Random(2)
    groups = {
        key: sorted(rng.randrange(-(10**key), 10**key) for _ in range(1 + 37 * key))
        for key in range(9)
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key INT, v BIGINT",
    )
    percentiles = {f"p{percent}": percent for percent in (0, 1, 50, 99, 100)}
    for row in exact_percentiles(df, ["key"], "v", percentiles).collect():
        values = groups.pop(row.key)
        assert all(
            row[name] == values[max(-(-p * len(values) // 100), 1) - 1]
            for name, p in percentiles.items()
        )
    assert not groups


def test_connected_components_of_chain_star_and_pair_graphs(spark):
    expected = [
        [f"chain{n}" for n in range(300)],
        [f"star{n}" for n in range(200)],
        ["a", "b"],
        ["c", "d"],
    ]
    edges = [
        *zip(expected[0], expected[0][1:]),
        *((expected[1][9], leaf) for leaf in expected[1]),
        ("a", "b"),
        ("d", "c"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a STRING, b STRING")
    )
    actual = (
        components_df.groupBy("component")
        .agg(F.collect_list("vertex").alias("members"))
        .collect()
    )
    assert sorted(sorted(row.members) for row in actual) == sorted(
        map(sorted, expected)
    )


def test_scratch_uses_checkpoint_dir_and_is_cleaned_up_only_when_scoped(spark):
    unscoped_dir = Path(create_scratch_dir(spark, "test"))
    assert unscoped_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    with scratch_scope():
        scoped_file = Path(pin(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert scoped_file.exists()
    assert not scoped_file.exists() and unscoped_dir.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "test")
