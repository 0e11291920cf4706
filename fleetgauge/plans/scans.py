"""Ordered per-key scans that avoid putting all rows for a key in one window partition.

Each function splits a key's rows into buckets of bounded size, scans the buckets in parallel, and
carries only a constant amount of state from one bucket to the next. Bucket expressions must be
non-decreasing in the sort order.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.clock import DAY, slot
from fleetgauge.plans.picks import last_row_per_group
from fleetgauge.plans.scratch import pin
from fleetgauge.plans.shaping import repartition_by_row_count

RANGE_BUCKET_COLUMN = "_range"
WINDOW_DAY_COLUMN = "_day"


def with_range_bucket(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``RANGE_BUCKET_COLUMN`` by range partitioning, for when fixed-width buckets could grow without bound.

    Any number of messages can share a timestamp, so the boundaries are derived from the data. They
    come from a random sample, so the result is materialized to give every reader the same buckets.
    """
    return pin(
        df.repartitionByRange(*keys, *order_by).withColumn(
            RANGE_BUCKET_COLUMN, F.spark_partition_id()
        )
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima over all preceding rows with the same key, or null if there are none.

    The aggregates of all preceding buckets are prepended to each bucket as a single carry-over row.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    bucketed_df = df.withColumns({"_bucket": bucket, **sums, **maxima})

    def accumulate(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return input_df.withColumns(
            {
                name: func(name).over(preceding_window)
                for name, func in agg_funcs.items()
            }
        )

    bucket_totals = bucketed_df.groupBy(*keys, "_bucket").agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    carry_over_df = accumulate(
        bucket_totals, Window.partitionBy(*keys).orderBy("_bucket")
    ).withColumn("_carried", F.lit(True))
    accumulated_df = accumulate(
        bucketed_df.unionByName(carry_over_df, allowMissingColumns=True),
        Window.partitionBy(*keys, "_bucket").orderBy(F.desc("_carried"), *order_by),
    )
    return accumulated_df.filter("_carried IS NULL").drop("_bucket", "_carried")


def with_trailing_row_window(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_by: str,
    lookback_rows: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most ``lookback_rows`` rows, across any number of buckets.

    Only the first rows of a bucket depend on earlier buckets. They are recomputed in a per-key
    window that contains just the first and last ``lookback_rows`` rows of each bucket.
    """
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(order_by)
    flagged_df = df.withColumn("_bucket", bucket).withColumns(
        {
            "_is_head": F.row_number().over(bucket_window) <= lookback_rows,
            "_is_tail": F.lead(order_by, lookback_rows).over(bucket_window).isNull(),
            **build_columns(bucket_window),
        }
    )
    head_rows = (
        flagged_df.filter("_is_head OR _is_tail")
        .withColumns(build_columns(Window.partitionBy(*keys).orderBy(order_by)))
        .filter("_is_head")
    )
    return (
        flagged_df.filter("NOT _is_head")
        .unionByName(head_rows)
        .drop("_bucket", "_is_head", "_is_tail")
    )


def with_trailing_time_window(
    series: DataFrame,
    seconds: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    latest_by: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add window columns that look back at most ``seconds`` in each host's series.

    The series has at most one row per ``host_id`` and second of ``ts``, which bounds the size of
    each daily window partition. Rows at the end of a day are replicated into the next day, so one
    shuffle is enough. The window is ordered by epoch seconds and therefore supports range frames.

    If ``latest_by`` is set, a second may have multiple rows, and the one with the highest value in
    that column is kept. Deduplication shares the same shuffle and sort, with tasks sized by ``n_rows``.

    ``build_columns`` may copy ``WINDOW_DAY_COLUMN``. Downstream operations keyed by host and that
    copy reuse the existing partitioning.
    """
    day = slot("ts", DAY)
    keys = ["host_id", WINDOW_DAY_COLUMN]
    replicated_df = series.withColumn(
        WINDOW_DAY_COLUMN, F.explode(F.sequence(day, slot("ts", DAY, shift=seconds)))
    )
    window_input = (
        repartition_by_row_count(replicated_df, n_rows, *keys)
        if latest_by
        else replicated_df
    ).withColumn("_second", F.unix_seconds("ts"))
    if latest_by:
        window_input = last_row_per_group(
            window_input, [*keys, "_second", "ts"], [latest_by]
        )
    window = Window.partitionBy(*keys).orderBy("_second")
    return (
        window_input.withColumns(build_columns(window))
        .filter(F.col(WINDOW_DAY_COLUMN) == day)
        .drop(WINDOW_DAY_COLUMN, "_second")
    )
