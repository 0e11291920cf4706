"""Evaluate the models on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from fleetgauge.jobs import learning
from fleetgauge.jobs.expected import render_sql
from fleetgauge.models.workloads import cluster_host_minutes
from fleetgauge.plans.scratch import observed
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    query_duckdb,
    collect_records,
    sample,
    write_tables,
)

CUTOFF = datetime(2024, 11, 1, tzinfo=UTC)
AFTER_CUTOFF_FILTER = "ts >= '2024-11-01 00:00:00+00'"
WINDOWS_SQL = f"""
    SELECT host_id, to_timestamp(floor(second / 10) * 10) AS window_start, count(*) AS n_samples
    FROM series WHERE {AFTER_CUTOFF_FILTER} GROUP BY 1, 2
"""


def compute_roc_auc(rows: list[dict], score_col: str, label_col: str) -> float:
    ranks = pd.Series([row[score_col] for row in rows]).rank().to_numpy()
    is_positive = np.array([row[label_col] for row in rows])
    n_positive = is_positive.sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(rows) - n_positive)
    )


def test_clusters_converge_and_explain_most_variance(spark, large_data):
    rows = collect_records(learning.cluster_workloads(spark, large_data))
    points = np.array(
        [
            [row[f"mean_{name}"] for name in ("user", "system", "iowait", "steal")]
            for row in rows
        ]
    )
    labels = np.array([row["cluster_id"] for row in rows])
    centroids = {(row["cluster_id"], tuple(row["centre"])) for row in rows}
    assert sorted(label for label, _ in centroids) == [0, 1, 2, 3, 4]
    distances = (
        (points[:, None] - np.array([centroid for _, centroid in sorted(centroids)]))
        ** 2
    ).sum(axis=2)
    cost = distances[np.arange(len(rows)), labels]
    assert np.allclose(cost, distances.min(axis=1))
    within_cluster_sse = sum(
        ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
        for k in range(5)
    )
    assert cost.sum() <= 1.05 * within_cluster_sse
    assert cost.sum() <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    "levels", [[7], [0, 1, 1, 2], [0] * 50 + [1, 10**3, 10**6, 10**9]]
)
def test_few_distinct_points_each_get_a_centroid(spark, levels):
    series_df = make_df(
        spark,
        "machine_samples",
        [sample(n, n, at(0), cpu_user=level) for n, level in enumerate(levels)],
    )
    assert all(
        row.centre[0] == row.mean_user
        for row in cluster_host_minutes(series_df).collect()
    )


def test_forecast_beats_persistence_baseline(spark, large_data):
    rows = [
        row
        for row in collect_records(learning.forecast_cpu_load(spark, large_data))
        if row["next_busy"] is not None
    ]
    errors = {
        name: math.dist(*zip(*((r[name], r["next_busy"]) for r in rows)))
        for name in ("forecast", "mean_busy")
    }
    assert len(rows) >= 500
    assert errors["forecast"] <= 0.95 * errors["mean_busy"]


def test_incident_risk_meets_auc_threshold(spark, large_data):
    assert (
        compute_roc_auc(
            collect_records(learning.predict_incidents(spark, large_data)),
            "risk",
            "is_positive",
        )
        >= 0.75
    )


def test_anomaly_score_meets_auc_threshold(spark, large_data):
    assert (
        compute_roc_auc(
            collect_records(learning.score_anomalies(spark, large_data)),
            "score",
            "in_incident",
        )
        >= 0.8
    )


def test_incident_classifier_meets_accuracy_threshold(spark, large_data):
    rows = [
        r
        for r in collect_records(learning.classify_incident_kind(spark, large_data))
        if r["kind"] and r["predicted_kind"]
    ]
    assert np.mean([row["kind"] == row["predicted_kind"] for row in rows]) >= 0.8


@pytest.mark.parametrize(
    "job", [learning.predict_incidents, learning.classify_incident_kind]
)
def test_forest_models_score_in_session_with_observed_metrics(spark, awkward_data, job):
    observed(spark.range(1), "count(*) AS n")
    assert collect_records(job(spark, awkward_data))


OBSERVED_SQL_BY_JOB = {
    "forecast_cpu_load": f"""
        WITH full_minutes AS (
          SELECT host_id, minute_start, avg(busy) AS mean_busy FROM series WHERE {AFTER_CUTOFF_FILTER}
          GROUP BY 1, 2 HAVING count(*) >= 30
        )
        SELECT a.*, b.mean_busy AS next_busy FROM full_minutes a
        LEFT JOIN full_minutes b ON a.host_id = b.host_id AND b.minute_start = a.minute_start + INTERVAL 1 MINUTE
    """,
    "predict_incidents": f"""
        SELECT host_id, window_start, EXISTS (
          SELECT * FROM incidents i WHERE i.host_id = w.host_id
          AND started_ts >= window_start + INTERVAL 10 SECOND AND started_ts < window_start + INTERVAL 40 SECOND
        ) AS is_positive FROM ({WINDOWS_SQL}) w
    """,
    "score_anomalies": f"""
        SELECT *, EXISTS (
          SELECT * FROM incident_spans i WHERE i.host_id = w.host_id
          AND started_ts < window_start + INTERVAL 10 SECOND AND end_ts > window_start
        ) AS in_incident FROM ({WINDOWS_SQL}) w
    """,
    "classify_incident_kind": """
        SELECT incident_id, count(ts) AS n_samples, kind FROM incidents i
        LEFT JOIN series s ON i.host_id = s.host_id AND ts >= started_ts AND ts < started_ts + INTERVAL 30 SECOND
        WHERE started_ts >= '2024-11-01 00:00:00+00' GROUP BY incident_id, kind
    """,
}


@pytest.mark.parametrize("name", OBSERVED_SQL_BY_JOB)
def test_observed_columns_match_reference_sql_on_edge_case_data(
    spark, awkward_data, name
):
    result_df = getattr(learning, name)(spark, awkward_data)
    *observed_cols, prediction_col = result_df.columns
    assert_same_rows(
        result_df.select(observed_cols),
        query_duckdb(awkward_data, render_sql(OBSERVED_SQL_BY_JOB[name])),
    )
    for row in collect_records(result_df):
        if prediction_col == "predicted_kind":
            assert (row[prediction_col] is None) == (row["n_samples"] == 0)
        else:
            assert math.isfinite(row[prediction_col])


@pytest.mark.parametrize("name", OBSERVED_SQL_BY_JOB)
def test_handles_empty_training_set(spark, awkward_data, name):
    result_df = getattr(learning, name)(
        spark, awkward_data, train_before=date(1900, 1, 1)
    )
    predictions = [row[-1] for row in result_df.collect()]
    assert predictions and all(
        (value is None) == (name == "classify_incident_kind") for value in predictions
    )


@pytest.mark.parametrize(
    ("name", "start", "length"),
    [
        ("forecast_cpu_load", "minute_start", 60),
        ("predict_incidents", "window_start", 10),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, small_data, tmp_path, name, start, length
):
    samples, incidents = (
        collect_records(query_duckdb(small_data, f"FROM {table}"))
        for table in ("machine_samples", "incidents")
    )
    holdout_timestamps = sorted(row["ts"] for row in samples if row["ts"] >= CUTOFF)
    as_of = holdout_timestamps[len(holdout_timestamps) // 2].replace(second=0)
    predictions = []
    for subdir, input_samples, input_incidents in (
        ("whole", samples, incidents),
        (
            "cut",
            [row for row in samples if row["ts"] < as_of],
            [row for row in incidents if row["started_ts"] < CUTOFF],
        ),
    ):
        data_dir = write_tables(
            tmp_path / subdir, machine_samples=input_samples, incidents=input_incidents
        )
        result_df = getattr(learning, name)(spark, data_dir)
        rows = collect_records(
            result_df.select("host_id", start, result_df.columns[-1])
        )
        predictions.append(
            [row for row in rows if row[start] + timedelta(seconds=length) <= as_of]
        )
    assert predictions[0]
    assert_same_rows(*predictions)


def test_root_cause_metrics_match_reported_incident_kind(spark, large_data):
    expected_metrics = {
        "cpu_saturation": {"cpu_idle", "cpu_user", "cpu_system", "procs_runnable"},
        "memory_leak": {"mem_free", "mem_swapped", "swap_in", "swap_out"},
        "io_stall": {"cpu_iowait", "procs_blocked", "blocks_in", "blocks_out"},
        "cpu_steal": {"cpu_steal"},
    }
    kinds = {
        row["incident_id"]: row["kind"]
        for row in collect_records(query_duckdb(large_data, "FROM incidents"))
    }
    metrics_by_incident = defaultdict(set)
    for row in collect_records(
        learning.rank_root_causes(spark, large_data).where("candidate = 'metric'")
    ):
        metrics_by_incident[row["incident_id"]].add(row["metric"])
    match_counts = Counter(
        bool(metrics & expected_metrics[kinds[n]])
        for n, metrics in metrics_by_incident.items()
        if kinds[n]
    )
    assert match_counts[True] >= 0.85 * match_counts.total() > 100


def test_root_cause_identifies_noisy_neighbour(spark, tmp_path):
    spikes = {
        1: {"cpu_steal": 40},
        2: {"cpu_user": 90},
        3: {"cpu_user": 20},
        4: {"cpu_user": 100},
        5: {},
    }
    samples = [
        sample(
            host_id * 1000 + second,
            host_id,
            at(second),
            **(spike if second >= 200 else {}),
        )
        for host_id, spike in spikes.items()
        for second in range(260)
    ]
    topology = {1: (1, 1), 2: (1, 1), 3: (2, 1), 4: (2, 2), 5: (1, None)}
    hosts = [
        {"host_id": n, "hypervisor_id": ids[0], "service_id": ids[1]}
        for n, ids in topology.items()
    ]
    incidents = [
        {"incident_id": 1, "host_id": 1, "started_ts": at(200)},
        {"incident_id": 2, "started_ts": at(200)},
    ]
    data_dir = write_tables(
        tmp_path, machine_samples=samples, hosts=hosts, incidents=incidents
    )
    ranked = learning.rank_root_causes(spark, data_dir).orderBy("place").collect()
    assert {row.incident_id for row in ranked} == {1}
    assert [row.metric for row in ranked if row.candidate == "metric"][0] == "cpu_steal"
    related_hosts = [
        (row.host_id, row.relation) for row in ranked if row.candidate == "host"
    ]
    assert related_hosts == [(2, "hypervisor"), (3, "service"), (5, "hypervisor")]


def test_extreme_outliers_do_not_reduce_centroid_count(spark):
    levels = [0, 1] * 25 + [40, 10**3, 10**6, 10**9]
    series_df = make_df(
        spark,
        "machine_samples",
        [sample(n, n, at(0), cpu_user=level) for n, level in enumerate(levels)],
    )
    assert {row.centre[0] for row in cluster_host_minutes(series_df).collect()} == {
        0.5,
        40,
        10**3,
        10**6,
        10**9,
    }
