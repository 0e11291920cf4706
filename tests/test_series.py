"""Check recurrences and estimates that SQL cannot express against sequential Python reference implementations."""

import cProfile
import math
import pstats
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.clock import DAY, HOUR
from fleetgauge.jobs import monitoring, reports
from fleetgauge.operators.detection import rolling_spikes
from fleetgauge.operators.fleet import (
    estimate_active_hosts,
    compute_metric_correlations,
)
from fleetgauge.operators.level_shifts import _scan, level_shifts
from fleetgauge.operators.series import fill_short_gaps, deduplicate_samples
from fleetgauge.schema import METRIC_COLUMNS
from fleetgauge.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    query_duckdb,
    collect_records,
    sample,
    series_by_host,
    write_tables,
)


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_expected_load_averages(data_dir):
    for host_id, rows in series_by_host(data_dir).items():
        averages, previous_ts = {}, None
        for row in rows:
            n_tasks = row["procs_runnable"] + row["procs_blocked"]
            for name, time_constant in (
                ("load_1", 60),
                ("load_5", 300),
                ("load_15", 900),
            ):
                decay = (
                    math.exp(-(row["ts"] - previous_ts).total_seconds() / time_constant)
                    if previous_ts
                    else 0
                )
                averages[name] = decay * averages.get(name, 0) + (1 - decay) * float(
                    n_tasks
                )
            previous_ts = row["ts"]
            yield {"host_id": host_id, "ts": row["ts"], "n_tasks": n_tasks, **averages}


def compute_expected_level_shifts(data_dir):
    for host_id, rows in series_by_host(data_dir).items():
        for previous, row in zip([None, *rows], rows):
            busy = row["cpu_user"] + row["cpu_system"]
            if previous is None or row["ts"] - previous["ts"] > timedelta(seconds=60):
                level = busy
                cusums = {"up": 0, "down": 0}
                count = 0
                continue
            cusums = {
                "up": max(0, cusums["up"] + busy - level - 10),
                "down": max(0, cusums["down"] + level - busy - 10),
            }
            count += 1
            direction = max(cusums, key=cusums.get)
            if cusums[direction] > 100:
                shift = {
                    "direction": direction,
                    "old_level": level,
                    "new_level": busy,
                    "n_samples": count,
                }
                yield {"host_id": host_id, "ts": row["ts"], **shift}
                level = busy
                cusums = {"up": 0, "down": 0}
                count = 0


def test_load_averages(spark, data_dir):
    assert_same_rows(
        reports.load_averages(spark, data_dir),
        list(compute_expected_load_averages(data_dir)),
    )


def test_load_averages_carry_state_across_many_periods(spark, tmp_path):
    rng = random.Random(3)
    seconds = sorted(
        {
            *(rng.randrange(3 * DAY) for _ in range(2000)),
            *range(6 * HOUR, 6 * HOUR + 120),
            40 * DAY,
        }
    )
    rows = [
        sample(n, 1, at(s), procs_runnable=rng.choice((0, 3, 50, 10**6)))
        for n, s in enumerate(seconds)
    ]
    input_dir = write_tables(tmp_path, machine_samples=rows)
    assert_same_rows(
        reports.load_averages(spark, input_dir),
        list(compute_expected_load_averages(input_dir)),
    )


def test_level_shifts(spark, data_dir):
    assert_same_rows(
        monitoring.detect_level_shifts(spark, data_dir),
        list(compute_expected_level_shifts(data_dir)),
    )


def test_level_shifts_carry_state_across_chunks_and_arrow_batches(
    spark, settings, awkward_data
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    series_df = deduplicate_samples(read_table(spark, awkward_data, "machine_samples"))
    assert_same_rows(
        level_shifts(series_df, piece_seconds=70),
        list(compute_expected_level_shifts(awkward_data)),
    )


def test_level_shift_scan_is_vectorized():
    n = 100_000
    zeros = np.zeros(n, np.int64)
    values = np.repeat([10, 90], n // 2)
    batch = pa.record_batch(
        [zeros, zeros, np.arange(n), values, zeros, zeros, zeros], list("abcdefg")
    )
    with cProfile.Profile() as profile:
        shifts, _ = _scan(10, 100, 60)(iter([batch]))
    assert shifts["second"].to_pylist() == [n // 2 + 1]
    assert pstats.Stats(profile).total_calls < n // 20


def test_value_exactly_at_threshold_is_not_a_spike(spark):
    baseline = [(second, 10 + 6 * (second % 2)) for second in range(60)]
    rows = [
        sample(0, host_id, at(second + 30), cpu_user=busy)
        for host_id, last_value in ((1, 25), (2, 26))
        for second, busy in [*baseline, (60, last_value)]
    ]
    spikes = rolling_spikes(
        deduplicate_samples(make_df(spark, "machine_samples", rows))
    ).collect()
    assert [
        (row.host_id, row.n_baseline, row.baseline_mean, row.baseline_sd)
        for row in spikes
    ] == [(2, 60, 13, 3)]


def test_gap_filling_is_idempotent(spark, awkward_data):
    filled_df = reports.fill_short_gaps(spark, awkward_data)
    assert fill_short_gaps(filled_df.drop("is_filled")).filter("is_filled").isEmpty()


def test_correlation_is_numerically_stable_for_large_low_variance_values(
    spark, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rows = [
        sample(
            n,
            1,
            at(n),
            mem_free=2**31 - 1 - n % 2,
            mem_cache=2**31 - 9 + n % 2,
            swap_in=5,
        )
        for n in range(99)
    ]
    result_df = compute_metric_correlations(
        make_df(spark, "machine_samples", rows).repartition(3),
        make_df(spark, "hosts", []),
    )
    non_null_rows = result_df.filter("correlation IS NOT NULL").collect()
    assert [(row.metric_a, row.metric_b) for row in non_null_rows] == [
        ("mem_free", "mem_cache")
    ]
    assert non_null_rows[0].correlation == pytest.approx(-1, abs=1e-6)


@pytest.mark.parametrize("data", ["large_data", "awkward_data"])
def test_approx_percentiles_are_within_half_percent_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sorted_lists_sql = ", ".join(
        f"list_sort(list({column})) AS {column}" for column in METRIC_COLUMNS
    )
    groups = query_duckdb(
        data_dir,
        f"""SELECT zone_name, date_trunc('month', ts)::DATE AS month_start, {sorted_lists_sql}
            FROM machine_samples LEFT JOIN hosts USING (host_id) GROUP BY 1, 2""",
    )
    exact = {
        (row["zone_name"], row["month_start"]): row for row in collect_records(groups)
    }
    estimates = collect_records(reports.approx_fleet_percentiles(spark, data_dir))
    assert len(estimates) == len(exact) * len(METRIC_COLUMNS)
    for row in estimates:
        values = exact[row["zone_name"], row["month_start"]][row["metric"]]
        n = len(values)
        assert (row["n_samples"], row["min_value"], row["max_value"]) == (
            n,
            values[0],
            values[-1],
        )
        for percent in (50, 95, 99):
            min_rank = max(math.floor((percent - 0.5) * n / 100), 1)
            max_rank = min(math.ceil((percent + 0.5) * n / 100) + 1, n)
            assert values[min_rank - 1] <= row[f"p{percent}"] <= values[max_rank - 1]


def test_active_host_counts_are_exact_at_low_cardinality(spark, data_dir):
    keys_by_day = defaultdict(set)
    row_counts = defaultdict(int)
    for row in collect_records(
        query_duckdb(
            data_dir,
            "SELECT host_id, ts FROM machine_samples WHERE host_id IS NOT NULL",
        )
    ):
        keys_by_day[row["ts"].date()].add((row["host_id"], row["ts"]))
        row_counts[row["ts"].date()] += 1
    hosts_by_day = {
        day: {host_id for host_id, _ in keys} for day, keys in keys_by_day.items()
    }
    expected = [
        {
            "sample_date": day,
            "n_rows": row_counts[day],
            "n_hosts": len(hosts_by_day[day]),
            "n_keys": len(keys_by_day[day]),
            "n_hosts_30d": len(
                set().union(
                    *(
                        hosts_by_day[other]
                        for other in hosts_by_day
                        if 0 <= (day - other).days < 30
                    )
                )
            ),
        }
        for day in keys_by_day
    ]
    assert_same_rows(reports.approx_active_hosts(spark, data_dir), expected)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    samples_df = spark.range(0, 300_000, 1, 1).select(
        F.expr("id % 100000 AS host_id"),
        F.expr("timestamp_seconds(id DIV 100000) AS ts"),
    )
    estimate = estimate_active_hosts(samples_df).drop("n_rows").first()
    assert (estimate.n_hosts, estimate.n_keys, estimate.n_hosts_30d) == pytest.approx(
        (100_000, 300_000, 100_000), rel=0.05
    )
    assert (
        estimate_active_hosts(samples_df.union(samples_df).repartition(5))
        .drop("n_rows")
        .first()
        == estimate
    )
