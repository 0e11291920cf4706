"""Merge time spans into maximal runs (gaps and islands): sessions, alert episodes, contiguous series.

A span is a row with ``first_ts`` and ``last_ts``, and is assigned to the UTC day of ``last_ts``. It
may start at most one minute before that day. Spans are merged within each day first, so only the
results near midnight need a shared per-key window partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.clock import DAY, MINUTE, slot


def _with_run_index(
    spans: DataFrame, keys: Sequence[str], bucket: Column, gap_seconds: int
) -> DataFrame:
    window = Window.partitionBy(*keys, "_bucket").orderBy("first_ts")
    prev_max_end = F.max(F.unix_micros("last_ts")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = F.when(
        F.unix_micros("first_ts") - prev_max_end <= gap_seconds * 1_000_000, 0
    ).otherwise(1)
    return (
        spans.withColumn("_bucket", bucket)
        .withColumn("_opens", is_run_start)
        .withColumn("_run", F.sum("_opens").over(window))
        .drop("_opens")
    )


def _merge(
    spans: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    gap_seconds: int,
    measures: Mapping[str, str],
) -> DataFrame:
    aggregates = {"first_ts": "min", "last_ts": "max", **measures}
    return (
        _with_run_index(spans, keys, bucket, gap_seconds)
        .groupBy(*keys, "_bucket", "_run")
        .agg(
            *(
                F.expr(f"{function}({name}) AS {name}")
                for name, function in aggregates.items()
            )
        )
        .drop("_bucket", "_run")
    )


def merge_within_days(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Mapping[str, str]
) -> DataFrame:
    """Merge spans on the same day that are at most ``gap_seconds`` apart.

    ``measures`` maps additional columns to their aggregate function, such as sum, min or max.
    """
    return _merge(spans, keys, slot("last_ts", DAY), gap_seconds, measures)


def is_far_from_midnight(gap_seconds: int) -> Column:
    """Return a predicate for ``merge_within_days`` results that cannot merge with a span from another day."""
    margin = gap_seconds + MINUTE
    return slot("first_ts", DAY, shift=-margin) == slot("last_ts", DAY, shift=margin)


def merge_across_days(
    daily_runs: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    measures: Mapping[str, str],
) -> DataFrame:
    """Merge the results of ``merge_within_days`` across day boundaries."""
    return _merge(
        daily_runs,
        keys,
        F.when(is_far_from_midnight(gap_seconds), F.col("first_ts")),
        gap_seconds,
        measures,
    )


def with_prior_days_sum(
    daily_runs: DataFrame,
    keys: Sequence[str],
    gap_seconds: int,
    measure: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` to ``merge_within_days`` results: the sum of ``measure`` over earlier days of the same run."""
    indexed_df = _with_run_index(
        daily_runs,
        keys,
        F.when(is_far_from_midnight(gap_seconds), F.col("first_ts")),
        gap_seconds,
    )
    run_window = Window.partitionBy(*keys, "_bucket", "_run").orderBy("first_ts")
    prior_sum = F.sum(measure).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return indexed_df.withColumn(output_col, F.coalesce(prior_sum, F.lit(0))).drop(
        "_bucket", "_run"
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, measures: Mapping[str, str]
) -> DataFrame:
    """Merge spans that are at most ``gap_seconds`` apart into runs of any length."""
    return merge_across_days(
        merge_within_days(spans, keys, gap_seconds, measures),
        keys,
        gap_seconds,
        measures,
    )
