"""Fleet-wide reports built from per-host time series and the host inventory.

The inventory grows with the fleet, so joins to it have no broadcast hint: Spark broadcasts it when
its runtime size allows, and otherwise splits the skewed partitions of high-volume hosts.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import utc_date
from fleetgauge.functions.load import busy, total
from fleetgauge.plans.percentiles import exact_percentiles
from fleetgauge.plans.picks import top_n_per_group
from fleetgauge.plans.scratch import pin
from fleetgauge.schema import CPU_COLUMNS, METRIC_COLUMNS

# Limits the rank error to 0.1 percent.
_PERCENTILE_ACCURACY = 1000
# Distinct counts are exact up to 2^14 and have a standard error of 0.8 percent above that.
_SKETCH_BITS = 14

_METRIC_NAMES_EXPR = "array({})".format(
    ", ".join(f"'{column}'" for column in METRIC_COLUMNS)
)


def with_inventory(df: DataFrame, hosts: DataFrame, *columns: str) -> DataFrame:
    """Left join ``columns`` from the host inventory. They are null if ``host_id`` is null or unmatched."""
    return df.join(hosts.select("host_id", *columns), "host_id", "left")


def _aggregate_host_days(series: DataFrame) -> DataFrame:
    return (
        series.withColumn("busy", busy())
        .groupBy("host_id", utc_date("ts").alias("sample_date"))
        .agg(
            F.expr("count(*) AS n_samples"),
            F.expr("sum(busy) AS sum_busy"),
            F.expr("max(busy) AS peak_busy"),
            F.expr("sum(cpu_iowait) AS sum_iowait"),
            F.expr("count_if(swap_in > 0 OR swap_out > 0) AS n_swapping"),
        )
    )


def compute_usage_subtotals(series: DataFrame, hosts: DataFrame) -> DataFrame:
    """Aggregate load over a cube of day, zone and role. Rolled-up dimensions are null in subtotal rows."""
    return (
        with_inventory(_aggregate_host_days(series), hosts, "zone_name", "host_role")
        .fillna("unknown", ["zone_name", "host_role"])
        .cube("sample_date", "zone_name", "host_role")
        .agg(
            F.expr("sum(n_samples) AS n_samples"),
            F.expr("count(DISTINCT host_id) AS n_hosts"),
            F.expr("sum(double(sum_busy)) / sum(n_samples) AS mean_busy"),
            F.expr("sum(double(sum_iowait)) / sum(n_samples) AS mean_iowait"),
            F.expr("sum(n_swapping) AS n_swapping"),
        )
    )


def rank_busiest_hosts(
    series: DataFrame, hosts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` hosts by mean CPU usage for each day, breaking ties by lowest ``host_id``."""
    daily_means = _aggregate_host_days(series).withColumn(
        "mean_busy", F.expr("sum_busy / n_samples")
    )
    ranked = top_n_per_group(
        daily_means, ["sample_date"], [F.desc("mean_busy"), "host_id"], top_n
    )
    return with_inventory(ranked, hosts, "host_name", "host_role").select(
        "sample_date",
        "place",
        "host_id",
        "host_name",
        "host_role",
        "n_samples",
        "mean_busy",
        "peak_busy",
    )


def compute_capacity_percentiles(series: DataFrame, hosts: DataFrame) -> DataFrame:
    """Compute exact CPU and memory usage percentiles for every inventory host, including those with no samples."""
    # Used memory is total minus available, so rank the negated available memory and add the host's total afterwards.
    measures = series.select(
        "host_id",
        busy().alias("busy"),
        (-total("mem_free", "mem_buffer", "mem_cache")).alias("memory"),
    ).selectExpr("host_id", "stack(2, true, busy, false, memory) AS (is_cpu, value)")
    percentiles = exact_percentiles(
        measures, ["host_id", "is_cpu"], "value", {"p50": 50, "p95": 95, "p99": 99}
    )
    per_host = percentiles.groupBy("host_id").agg(
        F.expr("max(n_values) AS n_samples"),
        *(
            F.expr(f"max({p}) FILTER (WHERE is_cpu) AS {p}_busy")
            for p in ("p50", "p95", "p99")
        ),
        F.expr("max(p95) FILTER (WHERE NOT is_cpu) AS p95_memory"),
    )
    return hosts.join(per_host, "host_id", "left").selectExpr(
        "host_id",
        "coalesce(n_samples, 0) AS n_samples",
        "p50_busy",
        "p95_busy",
        "p99_busy",
        "mem_total_kib + p95_memory AS p95_mem_used_kib",
        "double(p95_busy) * cpu_cores / 100 AS p95_cores_used",
    )


def compute_metric_histograms(series: DataFrame, hosts: DataFrame) -> DataFrame:
    """Compute the sample count and cumulative share of each bucket, per role and metric.

    CPU percentages use buckets of width five and other metrics use powers of two. Negative values go in bucket -1.
    """
    cpu_positions = ", ".join(
        str(METRIC_COLUMNS.index(column)) for column in CPU_COLUMNS
    )
    # Add 0.5 so floating-point error in log2 cannot push an exact power of two into the bucket below.
    bucket_sql = f"""
        CASE WHEN value <= 0 THEN greatest(value, -1)
             WHEN place IN ({cpu_positions}) THEN value - value % 5
             ELSE shiftleft(1, int(log2(value + 0.5D))) END AS bucket_low
    """
    counts = (
        with_inventory(series, hosts, "host_role")
        .selectExpr(
            "host_role",
            f"posexplode(array({', '.join(METRIC_COLUMNS)})) AS (place, value)",
        )
        .groupBy("host_role", "place", F.expr(bucket_sql))
        .agg(F.expr("count(*) AS n_samples"))
    )
    window = Window.partitionBy("host_role", "place")
    cumulative_share = F.sum("n_samples").over(window.orderBy("bucket_low")) / F.sum(
        "n_samples"
    ).over(window)
    return counts.select(
        "host_role",
        F.expr(f"{_METRIC_NAMES_EXPR}[place] AS metric"),
        "bucket_low",
        "n_samples",
        cumulative_share.alias("cumulative_share"),
    )


def compute_metric_correlations(series: DataFrame, hosts: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each metric pair per role, or null if either metric is constant.

    Samples with a negative metric are excluded. Each partition is reduced to one co-moment matrix
    (sums of centred products) per role, and the matrices are then merged around the role's overall mean.
    Centring keeps the result numerically stable for large counters with low variance.
    """
    valid = series.filter(f"least({', '.join(METRIC_COLUMNS)}) >= 0")
    moments = _compute_partition_moments(
        with_inventory(valid, hosts, "host_role").select("host_role", *METRIC_COLUMNS)
    )
    n_metrics = len(METRIC_COLUMNS)
    pair_indices = ", ".join(
        f"{a * n_metrics + b}" for a, b in itertools.combinations(range(n_metrics), 2)
    )
    over_pair = "OVER (PARTITION BY host_role, cell)"
    per_pair = (
        moments.selectExpr("*", f"explode(array({pair_indices})) AS cell")
        .selectExpr("*", f"int(cell DIV {n_metrics}) AS a", f"cell % {n_metrics} AS b")
        .selectExpr(
            "host_role",
            "cell",
            "a",
            "b",
            "n",
            "means[a] AS mean_a",
            "means[b] AS mean_b",
            *(
                f"products[{x} * {n_metrics} + {y}] AS {x}{y}"
                for x, y in ("aa", "ab", "bb")
            ),
        )
        .selectExpr(
            "*", *(f"mean_{x} - min(mean_{x}) {over_pair} AS shift_{x}" for x in "ab")
        )
        .selectExpr(
            "*",
            *(
                f"shift_{x} - sum(n * shift_{x}) {over_pair} / sum(n) {over_pair} AS off_{x}"
                for x in "ab"
            ),
        )
        .groupBy("host_role", "cell", "a", "b")
        .agg(
            F.expr("sum(n) AS n_samples"),
            *(
                F.expr(f"sum({x}{y} + n * off_{x} * off_{y}) AS {x}{y}")
                for x, y in ("aa", "ab", "bb")
            ),
        )
    )
    return per_pair.selectExpr(
        "host_role",
        f"{_METRIC_NAMES_EXPR}[a] AS metric_a",
        f"{_METRIC_NAMES_EXPR}[b] AS metric_b",
        "n_samples",
        "if(aa > 0 AND bb > 0, greatest(-1D, least(1D, ab / sqrt(aa * bb))), NULL) AS correlation",
    )


def _compute_partition_moments(df: DataFrame) -> DataFrame:
    """Compute the count, means and co-moment matrix of the metric columns per partition and ``host_role``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_role = {}
        for batch in batches:
            roles = batch.column(0).dictionary_encode(null_encoding="encode")
            values = np.column_stack(
                [column.to_numpy() for column in batch.columns[1:]]
            ).astype(float)
            for role_index, role in enumerate(roles.dictionary.to_pylist()):
                role_values = values[roles.indices.to_numpy() == role_index]
                n = len(role_values)
                means = role_values.mean(axis=0)
                centred = role_values - means
                products = centred.T @ centred
                if role in moments_by_role:
                    prev_n, prev_means, prev_products = moments_by_role[role]
                    delta = means - prev_means
                    products += prev_products + np.outer(delta, delta) * (
                        prev_n * n / (prev_n + n)
                    )
                    n, means = prev_n + n, prev_means + delta * (n / (prev_n + n))
                moments_by_role[role] = n, means, products
        for role, (n, means, products) in moments_by_role.items():
            columns = [pa.array([role], pa.string()), [n], [means], [products.ravel()]]
            yield pa.record_batch(columns, ["host_role", "n", "means", "products"])

    return df.mapInArrow(
        aggregate_partition,
        "host_role STRING, n BIGINT, means ARRAY<DOUBLE>, products ARRAY<DOUBLE>",
    )


def estimate_monthly_percentiles(samples: DataFrame, hosts: DataFrame) -> DataFrame:
    """Compute approximate percentiles of every metric per zone and month, in one pass and without deduplication."""
    summaries = (
        with_inventory(samples, hosts, "zone_name")
        .groupBy("zone_name", F.trunc(utc_date("ts"), "month").alias("month_start"))
        .agg(
            F.expr("count(*) AS n_samples"),
            *(
                F.expr(
                    f"struct('{c}' AS metric, min({c}) AS min_value, max({c}) AS max_value,"
                    f" percentile_approx({c}, array(0.5, 0.95, 0.99), {_PERCENTILE_ACCURACY}) AS estimates) AS {c}"
                )
                for c in METRIC_COLUMNS
            ),
        )
    )
    return summaries.selectExpr(
        "zone_name",
        "month_start",
        "n_samples",
        f"inline(array({', '.join(METRIC_COLUMNS)}))",
    ).selectExpr(
        "zone_name",
        "month_start",
        "metric",
        "n_samples",
        "min_value",
        "max_value",
        *(
            f"double(estimates[{i}]) AS {name}"
            for i, name in enumerate(("p50", "p95", "p99"))
        ),
    )


def estimate_active_hosts(samples: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate distinct hosts and row keys per day, and distinct hosts over a trailing window.

    Theta sketches depend only on the set of input values, so duplicate rows do not affect the
    estimates. The daily sketches are merged for the trailing count, which avoids a second scan.
    """
    daily_sketches = pin(
        samples.filter("host_id IS NOT NULL")
        .groupBy(utc_date("ts").alias("sample_date"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"theta_sketch_agg(host_id, {_SKETCH_BITS}) AS hosts"),
            F.expr(
                f"theta_sketch_estimate(theta_sketch_agg(xxhash64(host_id, ts), {_SKETCH_BITS})) AS n_keys"
            ),
        )
    )
    trailing_counts = (
        daily_sketches.selectExpr(
            "hosts", f"explode(sequence(0, {trailing_days - 1})) AS age", "sample_date"
        )
        .groupBy(F.expr("date_add(sample_date, age) AS sample_date"))
        .agg(
            F.expr(
                f"theta_sketch_estimate(theta_union_agg(hosts, {_SKETCH_BITS})) AS trailing"
            )
        )
    )
    return daily_sketches.join(trailing_counts, "sample_date").selectExpr(
        "sample_date",
        "n_rows",
        "theta_sketch_estimate(hosts) AS n_hosts",
        "n_keys",
        f"trailing AS n_hosts_{trailing_days}d",
    )
