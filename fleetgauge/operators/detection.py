"""Detect anomalies in samples: out-of-range values, rule breaches, CPU spikes and memory leaks.

The rule and spike operators accept either raw samples or a series.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.clock import DAY, MINUTE, add_seconds, slot, floor_timestamp
from fleetgauge.functions.load import busy, total
from fleetgauge.operators.fleet import with_inventory
from fleetgauge.operators.series import with_trailing_readings
from fleetgauge.plans.intervals import range_join
from fleetgauge.plans.joins import join_null_safe
from fleetgauge.plans.scans import WINDOW_DAY_COLUMN
from fleetgauge.plans.scratch import pin
from fleetgauge.plans.shaping import broadcast_if_small
from fleetgauge.plans.spans import (
    is_far_from_midnight,
    merge_across_days,
    merge_spans,
    merge_within_days,
    with_prior_days_sum,
)
from fleetgauge.schema import CPU_COLUMNS, METRIC_COLUMNS

# A longer gap between a host's readings starts a new run.
RUN_GAP_SECONDS = MINUTE

_EPISODE_KEY = ("rule_id", "host_id")
_EPISODE_LENGTH_AGGS = {"n_samples": "sum", "min_samples": "max"}


def find_out_of_range_samples(samples: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return one row per sample and failed range check, with the observed value."""
    min_metric = F.least(*METRIC_COLUMNS)
    max_cpu = F.greatest(*CPU_COLUMNS)
    cpu_sum = total(*CPU_COLUMNS)
    available_memory = total("mem_free", "mem_buffer", "mem_cache")
    checks = {
        "negative": F.when(min_metric < 0, min_metric.cast("long")),
        "cpu_over_100": F.when(max_cpu > 100, max_cpu.cast("long")),
        "cpu_sum": F.when(~cpu_sum.between(98, 102), cpu_sum),
        "memory_over_total": F.when(
            available_memory > F.col("mem_total_kib"), available_memory
        ),
    }
    return (
        with_inventory(samples, hosts, "mem_total_kib")
        .withColumns(checks)
        .unpivot(["sample_id", "host_id", "ts"], list(checks), "check_name", "observed")
        .filter("observed IS NOT NULL")
        .select("sample_id", "check_name", "host_id", "ts", "observed")
        .distinct()
    )


def alert_episodes(
    series: DataFrame, rules: DataFrame, hosts: DataFrame, max_gap_seconds: int = 5
) -> DataFrame:
    """Find episodes of at least ``min_samples`` consecutive readings that breach a rule."""
    breaches = _find_breaches(
        series, _filter_valid_rules(rules), hosts, max_gap_seconds
    ).withColumn("began_ts", F.col("last_ts"))
    return _build_episodes(
        breaches, began_ts="min", severity="max", sign="max"
    ).selectExpr(
        "rule_id",
        "host_id",
        "began_ts AS first_ts",
        "last_ts",
        "n_samples",
        "int(sign * severity) AS worst_value",
    )


def backtest_rules(
    series: DataFrame,
    rules: DataFrame,
    hosts: DataFrame,
    incidents: DataFrame,
    max_gap_seconds: int = 5,
    tolerance_seconds: int = MINUTE,
) -> DataFrame:
    """Report firings, false positives, detected incidents and mean detection delay for each valid rule.

    An episode fires when it reaches ``min_samples`` readings. A firing matches incidents on the
    same host that start at most ``tolerance_seconds`` before or after it.
    """
    rules = _filter_valid_rules(rules).filter("min_samples > 0")
    firings = pin(
        _find_firing_times(_find_breaches(series, rules, hosts, max_gap_seconds))
    )

    host_incidents = incidents.filter("host_id IS NOT NULL").select(
        "incident_id", "host_id", "started_ts"
    )
    match_windows = host_incidents.withColumns(
        {
            "start_ts": add_seconds("started_ts", -tolerance_seconds),
            "end_ts": add_seconds("started_ts", tolerance_seconds + 1),
        }
    )
    delay = F.expr("(unix_micros(ts) - unix_micros(started_ts)) / 1E6")
    matches = pin(
        range_join(firings, match_windows, 2 * tolerance_seconds)
        .withColumn("delay", delay)
        .filter(f"delay <= {tolerance_seconds}")
    )

    # Count each incident under its host's role, and under null for rules that apply to all hosts.
    incident_roles = with_inventory(host_incidents, hosts, "host_role").selectExpr(
        "explode(array_distinct(array(host_role, NULL))) AS rule_role"
    )
    rule_stats = join_null_safe(
        rules, incident_roles.groupBy("rule_role").count(), ["rule_role"], "left"
    )
    detected_incidents = matches.groupBy("rule_id", "incident_id").agg(
        F.min("delay").alias("delay")
    )
    for totals in (
        firings.groupBy("rule_id").agg(F.expr("count(*) AS n_firings")),
        matches.groupBy("rule_id").agg(F.expr("count(DISTINCT host_id, ts) AS n_true")),
        detected_incidents.groupBy("rule_id").agg(
            F.expr("count(*) AS n_caught"), F.expr("avg(delay) AS mean_delay_seconds")
        ),
    ):
        rule_stats = rule_stats.join(totals, "rule_id", "left")
    return rule_stats.fillna(
        0, ["count", "n_firings", "n_true", "n_caught"]
    ).selectExpr(
        "rule_id",
        "n_firings",
        "n_firings - n_true AS n_false",
        "count AS n_incidents",
        "n_caught",
        "mean_delay_seconds",
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(
        F.col("metric").isin(*METRIC_COLUMNS)
        & F.expr(
            "direction IN ('above', 'below') AND threshold IS NOT NULL AND min_samples IS NOT NULL"
        )
    ).withColumnRenamed("host_role", "rule_role")


def _find_breaches(
    series: DataFrame, rules: DataFrame, hosts: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Return a time span for each reading that breaches a rule.

    A span covers the seconds since the previous reading, provided the gap is at most ``max_gap_seconds``.
    Two breach spans are adjacent exactly when no other reading or longer gap lies between them,
    so only breaches need to be merged and all rules are evaluated in a single pass.

    The output preserves the readings' partitioning by host and ``day``.
    """
    rule_counts = dict(rules.groupBy("metric").count().collect())
    monitored_metrics = sorted(rule_counts) or list(METRIC_COLUMNS[:1])
    indexed_rules = rules.withColumn(
        "place",
        F.array_position(F.lit(monitored_metrics), F.col("metric")).cast("int") - 1,
    )
    # If the inventory is too large to broadcast, joining on host alone would shuffle a host's entire history into one partition.
    roles = with_inventory(
        series.select("host_id", slot("ts", DAY).alias("day")).distinct(),
        hosts,
        "host_role",
    )
    reading_spans = with_trailing_readings(
        series,
        max_gap_seconds,
        lambda window: {
            "before": F.lag("ts").over(window),
            "day": F.col(WINDOW_DAY_COLUMN),
        },
    ).selectExpr(
        "*",
        f"if(unix_seconds(ts) - unix_seconds(before) <= {max_gap_seconds}, timestamp_seconds(unix_seconds(before) + 1), ts)"
        " AS first_ts",
    )
    return (
        reading_spans.join(roles.hint("merge"), ["host_id", "day"], "left")
        # Unlike unpivot, posexplode preserves the output partitioning.
        .select(
            "host_id",
            "day",
            "host_role",
            "first_ts",
            "ts",
            F.posexplode(F.array(monitored_metrics)).alias("place", "value"),
        )
        .join(broadcast_if_small(indexed_rules, sum(rule_counts.values())), "place")
        .filter("if(direction = 'above', value > threshold, value < threshold)")
        .filter("rule_role IS NULL OR rule_role = host_role")
        .selectExpr(
            "rule_id",
            "host_id",
            "day",
            "min_samples",
            "if(direction = 'above', 1L, -1L) AS sign",
            "first_ts",
            "ts AS last_ts",
            "1L AS n_samples",
            "sign * value AS severity",
        )
    )


def _build_daily_episodes(breaches: DataFrame, **aggregations: str) -> DataFrame:
    """Merge breaches into per-day episodes, dropping those that are too short and cannot extend into another day."""
    daily_episodes = merge_within_days(
        breaches, [*_EPISODE_KEY, "day"], 1, {**_EPISODE_LENGTH_AGGS, **aggregations}
    )
    return daily_episodes.filter(
        F.expr("n_samples >= min_samples") | ~is_far_from_midnight(1)
    ).drop("day")


def _build_episodes(breaches: DataFrame, **aggregations: str) -> DataFrame:
    merged = merge_across_days(
        _build_daily_episodes(breaches, **aggregations),
        _EPISODE_KEY,
        1,
        {**_EPISODE_LENGTH_AGGS, **aggregations},
    )
    return merged.filter("n_samples >= min_samples")


def _find_firing_times(breaches: DataFrame) -> DataFrame:
    """Return the ``ts`` at which each episode reaches ``min_samples`` breaches.

    It can only be among the first ``min_samples`` timestamps of a per-day episode, so only those are shuffled.
    """
    daily_episodes = _build_daily_episodes(
        breaches.withColumn("times", F.col("last_ts")), times="collect_list"
    )
    truncated = daily_episodes.withColumn(
        "times", F.expr("slice(sort_array(times), 1, min_samples)")
    )
    return (
        with_prior_days_sum(truncated, _EPISODE_KEY, 1, "n_samples", "n_before")
        .filter("min_samples - n_before BETWEEN 1 AND n_samples")
        .selectExpr(*_EPISODE_KEY, "get(times, int(min_samples - n_before - 1)) AS ts")
    )


def rolling_spikes(
    series: DataFrame,
    seconds: int = MINUTE,
    min_baseline_samples: int = 30,
    z_threshold: int = 4,
) -> DataFrame:
    """Find readings whose CPU usage z-score, relative to the host's previous ``seconds``, exceeds ``z_threshold``.

    The standard deviation is clamped to a minimum of 1. The comparison uses integer arithmetic, so
    rounding errors never flag a reading that is exactly at the threshold.
    """

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        # Subtracting two cumulative sums keeps the cost independent of the window length.
        def rolling_sum(value_sql: str) -> Column:
            sum_before_current = F.expr(f"sum({value_sql})").over(
                window.rangeBetween(Window.unboundedPreceding, -1)
            )
            sum_before_window = F.expr(f"sum({value_sql})").over(
                window.rangeBetween(Window.unboundedPreceding, -seconds - 1)
            )
            return sum_before_current - F.coalesce(sum_before_window, F.lit(0))

        return {
            "n": rolling_sum("1"),
            "total": rolling_sum("busy"),
            "squares": rolling_sum(
                "CAST(busy AS DECIMAL(10)) * CAST(busy AS DECIMAL(10))"
            ),
        }

    to_decimal = "CAST({} AS DECIMAL(18))".format
    candidates = (
        with_trailing_readings(
            series.withColumn("busy", busy()), seconds, build_baseline_columns
        )
        .filter(f"n >= {min_baseline_samples} AND n * busy - total > {z_threshold} * n")
        .selectExpr(
            "*",
            f"{to_decimal('n * busy - total')} AS excess",
            f"greatest({to_decimal('n')} * squares - {to_decimal('total')} * {to_decimal('total')}, n * n) AS spread",
        )
    )
    return candidates.filter(
        f"excess * excess > {z_threshold * z_threshold} * spread"
    ).selectExpr(
        "host_id",
        "ts",
        "busy",
        "n AS n_baseline",
        "total / n AS baseline_mean",
        "sqrt(spread) / n AS baseline_sd",
        "double(excess) / sqrt(spread) AS z_score",
    )


def compute_memory_trends(series: DataFrame) -> DataFrame:
    """Compute the least-squares slope of free memory and the time to exhaustion for each contiguous run.

    A minute never contains two runs, so the regression sums are pre-aggregated per minute. They
    remain exact integers until the final division.
    """
    per_minute = (
        series.selectExpr(
            "host_id", "ts", f"pmod(unix_seconds(ts), {MINUTE}) AS s", "mem_free AS y"
        )
        .groupBy(
            "host_id", F.unix_seconds(floor_timestamp("ts", MINUTE)).alias("start")
        )
        .agg(
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
            F.expr("struct(max(ts) AS ts, max_by(y, ts) AS mem_free) AS latest"),
            F.expr("count(*) AS n"),
            *(
                F.expr(f"sum({' * '.join(factors)}) AS {factors}")
                for factors in ("s", "ss", "y", "sy")
            ),
        )
        .withColumn("start", F.expr("CAST(start AS DECIMAL(12))"))
        .selectExpr(
            "host_id",
            "first_ts",
            "last_ts",
            "latest",
            "n",
            "CAST(y AS DECIMAL(20)) AS y",
            "start * n + s AS t",
            "start * start * n + 2 * start * s + ss AS tt",
            "start * y + sy AS ty",
        )
    )
    aggregations = {
        "latest": "max",
        **dict.fromkeys(("n", "y", "t", "tt", "ty"), "sum"),
    }
    runs = merge_spans(
        per_minute, ["host_id"], RUN_GAP_SECONDS, aggregations
    ).selectExpr("*", "n * ty - t * y AS rise", "n * tt - t * t AS run")
    return runs.selectExpr(
        "host_id",
        "first_ts",
        "last_ts",
        "n AS n_samples",
        "latest.mem_free AS last_mem_free",
        "try_divide(double(rise), double(run)) AS slope_kib_per_s",
        "if(rise + run < 0, latest.mem_free / -(double(rise) / double(run)), NULL) AS seconds_left",
    )
