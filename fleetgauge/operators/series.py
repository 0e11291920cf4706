"""Each host's series of readings: gaps, interpolation, summaries and load averages.

A *series* has one row per ``host_id`` and second of ``ts``: the result of ``readings``, or the
content of an ``Archive``. Any period of one host therefore holds a bounded number of rows, which
is what lets these operators split even the busiest host by time.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.clock import DAY, HOUR, MINUTE, slot, floor_timestamp
from fleetgauge.functions.load import total
from fleetgauge.plans.joins import join_null_safe
from fleetgauge.plans.picks import last_row_per_group
from fleetgauge.plans.scans import with_trailing_row_window, with_trailing_time_window
from fleetgauge.plans.scratch import pin
from fleetgauge.plans.shaping import broadcast_if_small, repartition_by_row_count
from fleetgauge.schema import METRIC_COLUMNS

RESOLUTIONS = {"minute": MINUTE, "hour": HOUR, "day": DAY}
LOAD_AVERAGES = {"load_1": MINUTE, "load_5": 5 * MINUTE, "load_15": 15 * MINUTE}

# Within this period exp(elapsed / 60) still fits a double.
_LOAD_PERIOD = 6 * HOUR
# exp(-746) is zero as a double: nothing older than this many time constants has any effect.
_EXP_UNDERFLOW_THRESHOLD = 746
# More samples than this in one day of a host are not left to a single task.
_FLOOD = 4 * DAY


def deduplicate_samples(
    samples: DataFrame, with_unnamed: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """One row per host and second: the one received last, which has the greatest ``sample_id``.

    Samples without a host are left out, or with ``with_unnamed`` count as one more host. Metrics
    that the caller does not use are neither read nor shuffled.
    """
    named = samples if with_unnamed else samples.filter("host_id IS NOT NULL")
    if also:
        # Whole rows are wanted. As aggregates, each column would take its own ``sample_id`` through the shuffle.
        return last_row_per_group(named, ["host_id", "ts"], ["sample_id"]).select(
            "host_id", "ts", *also, *METRIC_COLUMNS
        )
    return named.groupBy("host_id", "ts").agg(
        *(
            F.expr(f"max_by({column}, sample_id) AS {column}")
            for column in METRIC_COLUMNS
        )
    )


def reduce_sample_skew(samples: DataFrame) -> DataFrame:
    """The samples of named hosts, with the same ``readings`` but a bounded number of rows in each host's day.

    A stuck clock or a storm of resends can put any share of all samples into one such day. Those days
    are found now, by a pass over two columns. Only they take an extra shuffle, and are reduced before it.
    """
    return _reduce_skew_and_count(samples)[0]


def _reduce_skew_and_count(samples: DataFrame) -> tuple[DataFrame, int]:
    """``thin_floods``, and from the same pass the most rows that it can have."""
    return deduplicate_skewed_days(samples.filter("host_id IS NOT NULL"), ["sample_id"])


def deduplicate_skewed_days(
    samples: DataFrame, order: Sequence[str]
) -> tuple[DataFrame, int]:
    """``samples`` with only the last in ``order`` of each second of a flooded day, and at most how many are left."""
    keys = ["host_id", "_day"]
    dated = samples.withColumn("_day", slot("ts", DAY))
    days = dated.groupBy(*keys).agg(F.expr("count(*) AS n"))
    n_floods, n_rows = days.selectExpr(
        f"count_if(n > {_FLOOD})", f"coalesce(sum(least(n, {_FLOOD})), 0)"
    ).first()
    if not n_floods:
        return samples, n_rows
    floods = broadcast_if_small(
        pin(days.filter(f"n > {_FLOOD}").select(*keys)), n_floods
    )
    calm, flooded = (
        join_null_safe(dated, floods, keys, how) for how in ("left_anti", "left_semi")
    )
    return (
        calm.unionByName(last_row_per_group(flooded, ["host_id", "ts"], order)).drop(
            "_day"
        ),
        n_rows,
    )


def deduplicate_samples_by_day(samples: DataFrame) -> DataFrame:
    """``readings`` with their ``day``, in partitions of whole host days. Operators that work by day reuse those."""
    keys = ["host_id", "day", "ts"]
    # A sort holds each sample once. Two hash tables would hold it, each with a ``sample_id`` for every metric.
    return last_row_per_group(
        _repartition_by_host_day(*_reduce_skew_and_count(samples)), keys, ["sample_id"]
    ).select(*keys, *METRIC_COLUMNS)


def with_trailing_readings(
    rows: DataFrame, seconds: int, columns: Callable[[WindowSpec], Mapping[str, Column]]
) -> DataFrame:
    """``with_recent`` for a series, or for raw samples, which become ``readings`` without a shuffle of their own."""
    if "sample_id" not in rows.columns:
        return with_trailing_time_window(rows, seconds, columns)
    thinned, n_rows = _reduce_skew_and_count(rows)
    return with_trailing_time_window(thinned, seconds, columns, "sample_id", n_rows)


def _repartition_by_host_day(series: DataFrame, n_rows: int | None = None) -> DataFrame:
    if "day" in series.columns:
        return series
    return repartition_by_row_count(
        series.withColumn("day", slot("ts", DAY)), n_rows, "host_id", "day"
    )


def find_sampling_gaps(series: DataFrame) -> DataFrame:
    """Every pair of neighbouring readings of a host that lie more than a second apart."""
    neighbours = with_trailing_row_window(
        series.select("host_id", "ts"),
        ["host_id"],
        slot("ts", DAY),
        "ts",
        1,
        lambda window: {"last_seen": F.lag("ts").over(window)},
    )
    return neighbours.selectExpr(
        "host_id",
        "last_seen",
        "ts AS next_seen",
        "unix_seconds(ts) - unix_seconds(last_seen) - 1 AS missing_seconds",
    ).filter("missing_seconds > 0")


def fill_short_gaps(series: DataFrame, max_seconds: int = 10) -> DataFrame:
    """Interpolate the missing seconds between readings that lie at most ``max_seconds`` apart."""
    paired = with_trailing_readings(
        series,
        max_seconds,
        lambda window: {"before": F.lag(F.struct("ts", *METRIC_COLUMNS)).over(window)},
    )
    steps = paired.selectExpr(
        "*", "unix_seconds(ts) - unix_seconds(before.ts) AS distance"
    ).selectExpr(
        "*",
        f"explode(sequence(0L, if(distance <= {max_seconds}, distance - 1, 0L))) AS back",
    )
    return steps.selectExpr(
        "host_id",
        "timestamp_seconds(unix_seconds(ts) - back) AS ts",
        "back > 0 AS is_filled",
        *(
            f"if(back = 0, double({c}), (before.{c} * back + {c} * (distance - back)) / distance) AS {c}"
            for c in METRIC_COLUMNS
        ),
    )


def rollup(series: DataFrame) -> DataFrame:
    """Count, extremes, sum and mean of every metric per host and minute, hour and day.

    One shuffle brings a host's day together. Its minutes are summed up there, and the coarser
    periods from the minutes.
    """
    days = _repartition_by_host_day(series)
    totals = [
        (function, column)
        for column in METRIC_COLUMNS
        for function in ("min", "max", "sum")
    ]
    minutes = days.groupBy(
        "host_id", "day", floor_timestamp("ts", MINUTE).alias("minute")
    ).agg(
        F.expr("count(*) AS n"),
        *(F.expr(f"{function}({c}) AS {function}_{c}") for function, c in totals),
    )
    periods = F.array(
        *(
            F.struct(
                F.lit(name).alias("resolution"),
                floor_timestamp("minute", seconds).alias("period_start"),
            )
            for name, seconds in RESOLUTIONS.items()
        )
    )
    by_metric = ", ".join(f"'{c}', min_{c}, max_{c}, sum_{c}" for c in METRIC_COLUMNS)
    return (
        minutes.select("*", F.inline(periods))
        .selectExpr(
            "host_id",
            "day",
            "resolution",
            "period_start",
            "n",
            f"stack({len(METRIC_COLUMNS)}, {by_metric}) AS (metric, low, high, total)",
        )
        .groupBy("host_id", "day", "resolution", "period_start", "metric")
        .agg(
            F.expr("sum(n) AS n_samples"),
            F.expr("min(low) AS min_value"),
            F.expr("max(high) AS max_value"),
            F.expr("sum(total) AS sum_value"),
            F.expr("sum(total) / sum(n) AS mean_value"),
        )
        .drop("day")
    )


def downsample(series: DataFrame, bucket_seconds: int = 5 * MINUTE) -> DataFrame:
    """Keep the first, last, lowest and highest reading of each metric in every bucket.

    A line through these points looks like the full series at one bucket per pixel column. Among
    equal values the earliest is kept.
    """
    if DAY % bucket_seconds:
        raise ValueError(
            f"a day must be a whole number of buckets, not of {bucket_seconds} seconds"
        )
    # Rows are brought together while they are wide, before each becomes 17 points.
    buckets = (
        _repartition_by_host_day(series)
        .withColumn("bucket_start", floor_timestamp("ts", bucket_seconds))
        .withColumn("second", F.expr("unix_seconds(ts) - unix_seconds(bucket_start)"))
    )
    points = buckets.selectExpr(
        "host_id",
        "day",
        "bucket_start",
        "second",
        f"posexplode(array({', '.join(METRIC_COLUMNS)})) AS (place, value)",
    )
    # Value and second share one number, which keeps the aggregation in a hash table.
    point = f"value * {bucket_seconds}L + second"
    chosen = points.groupBy("host_id", "day", "bucket_start", "place").agg(
        F.expr(
            f"array_distinct(array(min_by({point}, second), max_by({point}, second), min({point}),"
            f" max_by({point}, value * {bucket_seconds}L - second))) AS points"
        )
    )
    names = ", ".join(f"'{column}'" for column in METRIC_COLUMNS)
    return (
        chosen.selectExpr("*", "explode(points) AS point")
        .withColumn("second", F.expr(f"pmod(point, {bucket_seconds})"))
        .selectExpr(
            "host_id",
            f"array({names})[place] AS metric",
            "timestamp_seconds(unix_seconds(bucket_start) + second) AS ts",
            "bucket_start",
            f"int((point - second) DIV {bucket_seconds}) AS metric_value",
        )
    )


def load_averages(series: DataFrame) -> DataFrame:
    """Exponentially decaying 1, 5 and 15 minute averages of runnable plus blocked tasks.

    The recurrence is linear, so it needs no sequential pass. Each six-hour period is first
    averaged as if the host had started there, as a running sum of weighted readings. What its
    true starting value differs by is then found from one row per period, and decays from there.
    """
    tasks = _repartition_by_host_day(series).select(
        "host_id",
        "day",
        "ts",
        slot("ts", _LOAD_PERIOD).alias("period"),
        F.unix_seconds("ts").alias("second"),
        total("procs_runnable", "procs_blocked").alias("n_tasks"),
    )
    within = "OVER (PARTITION BY host_id, day, period ORDER BY second ROWS UNBOUNDED PRECEDING)"
    elapsed = f"pmod(second, {_LOAD_PERIOD})"
    local = tasks.selectExpr(
        "*",
        "second - lag(second) OVER (PARTITION BY host_id, day, period ORDER BY second) AS waited",
    ).selectExpr(
        "*",
        *(
            f"sum(coalesce(-expm1(-waited / {t}), 1) * n_tasks * exp({elapsed} / {t})) {within}"
            f" / exp({elapsed} / {t}) AS {name}"
            for name, t in LOAD_AVERAGES.items()
        ),
    )
    local = pin(local.drop("day", "waited"))
    periods = local.groupBy("host_id", "period").agg(
        F.expr("min(second) AS first"),
        F.expr("max(second) AS last"),
        F.expr("min_by(n_tasks, second) AS first_tasks"),
        *(F.expr(f"max_by({name}, second) AS {name}") for name in LOAD_AVERAGES),
    )
    across = "OVER (PARTITION BY host_id ORDER BY first)"
    jumps = periods.selectExpr(
        "host_id",
        "period",
        "first",
        *(
            f"coalesce(exp((lag(last) {across} - first) / {t}) * (lag({name}) {across} - first_tasks), 0) AS {name}"
            for name, t in LOAD_AVERAGES.items()
        ),
    )
    memory = _EXP_UNDERFLOW_THRESHOLD * max(LOAD_AVERAGES.values())
    recent = Window.partitionBy("host_id").orderBy("first").rangeBetween(-memory, 0)
    offsets = jumps.withColumn(
        "jumps", F.collect_list(F.struct("first", *LOAD_AVERAGES)).over(recent)
    ).selectExpr(
        "host_id",
        "period",
        "first",
        *(
            f"aggregate(jumps, 0D, (sum, j) -> sum + j.{name} * exp((j.first - first) / {t})) AS {name}_offset"
            for name, t in LOAD_AVERAGES.items()
        ),
    )
    return local.join(offsets, ["host_id", "period"]).selectExpr(
        "host_id",
        "ts",
        "n_tasks",
        *(
            f"{name} + {name}_offset * exp((first - second) / {t}) AS {name}"
            for name, t in LOAD_AVERAGES.items()
        ),
    )
