"""Tests that breach rows stay in the task that processes their host and day. All rows are synthetic."""

import re

from fleetgauge.operators import detection
from fleetgauge.schema import METRIC_COLUMNS
from tests.support import make_df, get_physical_plan

MIDNIGHT_EPOCH_SECONDS = 20_000 * 86_400
ALERT_RULE = {"metric": "cpu_user", "direction": "above", "threshold": 90}
HOSTS = [{"host_id": 0, "host_role": "web"}, {"host_id": 1, "host_role": "batch"}]


def make_breaching_samples(spark, first_second: int, last_second: int):
    """Build samples for three hosts that breach every second from ``first_second`` to ``last_second`` after midnight."""
    return spark.range(3 * (last_second - first_second + 1)).selectExpr(
        "id AS sample_id",
        "id % 3 AS host_id",
        f"timestamp_seconds({MIDNIGHT_EPOCH_SECONDS + first_second} + id DIV 3) AS ts",
        *(f"99 AS {column}" for column in METRIC_COLUMNS),
    )


def test_readings_are_shuffled_once_with_auto_broadcast_disabled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rules = [
        {**ALERT_RULE, "rule_id": 1, "min_samples": 8},
        {**ALERT_RULE, "rule_id": 2, "min_samples": 8, "host_role": "web"},
        {**ALERT_RULE, "rule_id": 3, "min_samples": 11},
    ]
    episodes_df = detection.alert_episodes(
        make_breaching_samples(spark, -5, 4),
        make_df(spark, "alert_rules", rules),
        make_df(spark, "hosts", HOSTS),
    )
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", get_physical_plan(episodes_df)
    )
    assert [
        bool(re.search(r"\b(ts|value|last_ts)#", columns))
        for columns in exchange_inputs
    ].count(True) == 2
    assert not any("value#" in columns for columns in exchange_inputs)
    actual = sorted(
        (row.rule_id, row.host_id, row.n_samples) for row in episodes_df.collect()
    )
    assert actual == [(1, 0, 10), (1, 1, 10), (1, 2, 10), (2, 0, 10)]


def test_backtest_materializes_firings_instead_of_every_breach(spark, monkeypatch):
    materialized_dfs, original_pin = [], detection.pin
    monkeypatch.setattr(
        detection,
        "pin",
        lambda df: materialized_dfs.append(original_pin(df)) or materialized_dfs[-1],
    )
    # One episode spans three days, with firings on both sides of each midnight and on its last sample.
    min_sample_counts = [1, 5, 6, 86_405, 86_406, 86_410, 86_411]
    rules_df = make_df(
        spark,
        "alert_rules",
        [
            {**ALERT_RULE, "rule_id": n, "min_samples": n, "host_role": "web"}
            for n in min_sample_counts
        ],
    )
    backtest_df = detection.backtest_rules(
        make_breaching_samples(spark, -5, 86_404),
        rules_df,
        make_df(spark, "hosts", HOSTS),
        make_df(spark, "incidents", []),
    )
    assert {row.rule_id: row.n_firings for row in backtest_df.collect()} == {
        n: int(n <= 86_410) for n in min_sample_counts
    }
    assert max(df.count() for df in materialized_dfs) == 6
    firings = (
        materialized_dfs[0]
        .selectExpr("rule_id", f"unix_seconds(ts) - {MIDNIGHT_EPOCH_SECONDS}")
        .collect()
    )
    assert dict(firings) == {n: n - 6 for n in min_sample_counts[:-1]}
