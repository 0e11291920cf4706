"""Offset ranges for a directory-backed topic, expressed as filters that push down to the Parquet scan."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fleetgauge.plans.scans import with_running_aggregates
from fleetgauge.schema import POSITION_COLUMNS

RANGE_SCHEMA = """
    step_no BIGINT, src_partition INT, first_offset BIGINT, last_offset BIGINT, n_messages BIGINT, n_behind BIGINT,
    files ARRAY<STRING>
"""
_OFFSETS_PER_BUCKET_BITS = 20
# Approximate rows per Parquet page, the smallest unit that a scan can skip.
_ROWS_PER_PAGE = 20_000


def at_or_after_offsets(next_offsets: Mapping[int, int]) -> Column:
    """Return a predicate matching rows at or after each partition's offset, and all rows of unlisted partitions.

    Unlisted partitions are expressed as ranges, since file statistics can prune on a range but not on ``NOT IN``.
    """
    partitions = sorted(next_offsets)
    predicates = [
        f"src_partition = {partition} AND src_offset >= {next_offsets[partition]}"
        for partition in partitions
    ]
    for lower, upper in zip([-(2**31) - 1, *partitions], [*partitions, 2**31]):
        if upper - lower > 1:
            predicates.append(
                f"src_partition >= {lower + 1} AND src_partition <= {upper - 1}"
            )
    return F.expr(" OR ".join(predicates))


def in_offset_ranges(ranges: Iterable[Row]) -> Column:
    """Return a predicate matching ``first_offset`` to ``last_offset``, inclusive, in each range's ``src_partition``."""
    template = "src_partition = {src_partition} AND src_offset >= {first_offset} AND src_offset <= {last_offset}"
    return F.expr(" OR ".join(template.format(**row.asDict()) for row in ranges))


def plan_offset_ranges(
    messages: DataFrame, max_messages: int, first_step: int
) -> DataFrame:
    """Split each partition into consecutive offset ranges of at most ``max_messages`` messages, one per step.

    ``messages`` must be a direct file scan; only the position columns are read. Offsets may have gaps,
    so messages are counted, using buckets to parallelize large partitions. Each range also includes the
    ``files`` and page count (``n_pages``) that it spans, and the backlog remaining after it (``n_behind``).
    """
    positions = messages.selectExpr(
        *POSITION_COLUMNS,
        "_metadata.file_path AS file",
        f"_metadata.row_index DIV {_ROWS_PER_PAGE} AS page",
    )
    bucket = F.shiftright("src_offset", _OFFSETS_PER_BUCKET_BITS)
    numbered_df = with_running_aggregates(
        positions,
        ["src_partition"],
        bucket,
        ["src_offset"],
        sums={"n_before": F.lit(1)},
    )
    step_no = F.expr(
        f"{first_step} + coalesce(n_before, 0) DIV {max_messages} AS step_no"
    )
    ranges = numbered_df.groupBy(step_no, "src_partition").agg(
        F.expr("min(src_offset) AS first_offset"),
        F.expr("max(src_offset) AS last_offset"),
        F.expr("count(*) AS n_messages"),
        F.expr("collect_set(file) AS files"),
        F.expr("size(collect_set(hash(file, page))) AS n_pages"),
    )
    descending_window = Window.partitionBy("src_partition").orderBy(F.desc("step_no"))
    return ranges.withColumn(
        "n_behind", F.sum("n_messages").over(descending_window) - F.col("n_messages")
    )


def are_ranges_fragmented(ranges: DataFrame) -> bool:
    """Return whether reading the ranges separately would scan several times more pages than their messages fill."""
    return bool(
        ranges.selectExpr(
            f"sum(n_pages) > 4 * sum(n_messages DIV {_ROWS_PER_PAGE} + 2)"
        ).first()[0]
    )
