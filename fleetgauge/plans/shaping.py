"""Partitioning and optimizer helpers that keep CPU-heavy parsing parallel and avoid re-evaluating it."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SMALLEST_SPLIT = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10
_MAX_SINGLE_TASK_BYTES = 32 << 20
_MAX_BROADCAST_ROWS = 200_000
_ROWS_PER_TASK = 200_000

ROWS_WORTH_A_FILE = 10_000


def repartition_small_input(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Repartition an input that is too small for Spark to split across all cores.

    Compressed lines take far longer to parse than their size suggests. Inputs that are large
    enough to use the whole cluster are returned unchanged, without a shuffle. ``size_bytes``
    defaults to Spark's estimate and is required for a streaming DataFrame.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if size_bytes is None:
        size_bytes = _estimate_size_bytes(df)
    n_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < cores * _SMALLEST_SPLIT
        else df
    )


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition for a write partitioned by ``partition_col``.

    Small output partitions get one file each, and large ones are split across tasks. Small inputs
    are repartitioned explicitly, as Spark would otherwise write all their files serially in one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if _estimate_size_bytes(df) < _MAX_SINGLE_TASK_BYTES:
        return df.repartition(cores, partition_col)
    return df.hint("rebalance", F.col(partition_col))


def repartition_by_row_count(
    df: DataFrame, n_rows: int | None, *keys: str
) -> DataFrame:
    """Hash-partition by ``keys``, scaling the partition count with ``n_rows``, if known, to bound rows per task.

    Spark sizes tasks by compressed bytes, which for small integers are a twentieth of the memory needed to group them.
    """
    if n_rows is None or n_rows <= _ROWS_PER_TASK:
        return df.repartition(*keys)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(n_rows / _ROWS_PER_TASK / cores), *keys)


def count_if_large(stored_df: DataFrame, known_count: int | None = None) -> int | None:
    """Return the row count for ``repartition_by_row_count``, or None for small files. ``known_count`` avoids a job."""
    if _estimate_size_bytes(stored_df) <= _SMALLEST_SPLIT:
        return None
    return stored_df.count() if known_count is None else known_count


def coalesce_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a cached DataFrame according to its row count, since Spark does not coalesce cached partitions."""
    return df.coalesce(n_rows // ROWS_WORTH_A_FILE + 1)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is small; otherwise Spark picks the join strategy. Assumes narrow rows."""
    return F.broadcast(df) if n_rows <= _MAX_BROADCAST_ROWS else df


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing predicate pushdown from re-evaluating them.

    Catalyst pushes a filter below a projection by inlining the projected expressions into it,
    but never pushes it below the generator that produces the filtered column.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(fields)))


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
