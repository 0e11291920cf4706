"""Point-in-interval joins implemented as equi-joins on time buckets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import slot

# Maximum number of quantile boundaries used to bucket an interval table.
_MAX_BUCKETS = 256


def with_covering_intervals(
    df: DataFrame, ts_col: str, intervals: DataFrame, tag_col: str
) -> DataFrame:
    """Add ``tag_col`` as an array of the tags of all intervals with ``start_ts <= ts_col < end_ts``.

    A null ``start_ts`` or ``end_ts`` leaves that side unbounded. Intended for schedules such as
    consumer runs. Bucket boundaries are quantiles of ``start_ts``, so they adapt to any spacing.
    Each row joins a single interval array for its bucket, so ``df`` may be a stream. The join key
    is salted to avoid hot keys when the interval table is too large for Spark to broadcast.
    """
    quantiles = ", ".join(str(n / _MAX_BUCKETS) for n in range(_MAX_BUCKETS))
    start_quantiles = intervals.selectExpr(
        f"percentile_approx(unix_micros(start_ts), array({quantiles}))"
    ).first()[0]
    boundaries = sorted(set(start_quantiles or []))

    def build_bucket_sql(column: str, low: int = 0, high: int = len(boundaries)) -> str:
        """Build a SQL binary search that counts the boundaries at or before the timestamp in ``column``."""
        if low == high:
            return str(low)
        middle = (low + high) // 2
        left_sql = build_bucket_sql(column, low, middle)
        right_sql = build_bucket_sql(column, middle + 1, high)
        return (
            f"if(unix_micros({column}) < {boundaries[middle]}, {left_sql}, {right_sql})"
        )

    n_salts = df.sparkSession.sparkContext.defaultParallelism
    bucket_range_sql = f"sequence(if(start_ts IS NULL, 0, {build_bucket_sql('start_ts')}), {build_bucket_sql('end_ts')})"
    intervals_by_bucket = (
        intervals.filter("coalesce(start_ts < end_ts, true)")
        .withColumn("_bucket", F.explode(F.expr(bucket_range_sql)))
        .groupBy("_bucket")
        .agg(
            F.collect_list(F.struct(tag_col, "start_ts", "end_ts")).alias("_intervals")
        )
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))))
    )
    contains_ts = f"coalesce(i.start_ts <= {ts_col}, true) AND coalesce({ts_col} < i.end_ts, true)"
    return (
        df.withColumns(
            {
                "_bucket": F.expr(build_bucket_sql(ts_col)),
                "_salt": F.pmod(F.hash(ts_col), F.lit(n_salts)),
            }
        )
        .join(intervals_by_bucket, ["_bucket", "_salt"], "left")
        .withColumn(
            tag_col, F.expr(f"filter(_intervals, i -> {contains_ts}).{tag_col}")
        )
        .drop("_bucket", "_salt", "_intervals")
    )


def with_covering_interval(
    df: DataFrame, ts_col: str, intervals: DataFrame, tag_col: str
) -> DataFrame:
    """Add ``tag_col`` as the smallest tag found by ``with_covering_intervals``, or null if there is none."""
    return with_covering_intervals(df, ts_col, intervals, tag_col).withColumn(
        tag_col, F.array_min(tag_col)
    )


def range_join(series: DataFrame, spans: DataFrame, bucket_seconds: int) -> DataFrame:
    """Join each row of ``series`` to the spans of the same host with ``start_ts <= ts < end_ts``.

    Each span is replicated once per bucket that it overlaps, so spans should cover only a few buckets.
    """
    buckets = F.sequence(
        slot("start_ts", bucket_seconds), slot("end_ts", bucket_seconds)
    )
    bucketed_spans = spans.filter("start_ts < end_ts").withColumn(
        "_bucket", F.explode(buckets)
    )
    join_keys = ["host_id", "_bucket"]
    # Unlike the inner join, the semi-join can be pushed below an aggregation that produces the series.
    candidates = series.withColumn("_bucket", slot("ts", bucket_seconds)).join(
        bucketed_spans.select(*join_keys), join_keys, "left_semi"
    )
    return (
        candidates.join(bucketed_spans, join_keys)
        .filter("start_ts <= ts AND ts < end_ts")
        .drop("_bucket")
    )
