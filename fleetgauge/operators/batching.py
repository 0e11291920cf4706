"""Assign lines to batches, and sample or aggregate each batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import HOUR, slot, floor_timestamp
from fleetgauge.functions.load import busy
from fleetgauge.operators.parsing import IS_MALFORMED, NOISE, VALID
from fleetgauge.plans.picks import first_row_per_group
from fleetgauge.plans.scans import (
    RANGE_BUCKET_COLUMN,
    with_range_bucket,
    with_running_aggregates,
)
from fleetgauge.plans.scratch import pin
from fleetgauge.schema import BATCH_SECONDS, CAPTURE_POSITION, POSITION_COLUMNS

LINES_PER_TRANSACTION = 1000
LINES_PER_PUBLISH = 60

# Aggregate expressions that count classified lines, in total and by outcome.
LINE_COUNT_EXPRS = (
    "count(*) AS n_messages",
    f"count_if(outcome = '{NOISE}') AS n_noise",
    f"count_if({IS_MALFORMED}) AS n_malformed",
    f"count_if(outcome = '{VALID}') AS n_samples",
)


def assign_batches(lines: DataFrame) -> DataFrame:
    """Add ``batch_id``, the index since the epoch of the two-second window in which each line arrived."""
    return lines.withColumn("batch_id", slot("arrival_ts", BATCH_SECONDS))


def first_per_batch(
    samples: DataFrame,
    group_by: Sequence[str] = (),
    order_by: Sequence[str] = POSITION_COLUMNS,
) -> DataFrame:
    """Keep the first sample per batch, or per batch and ``group_by`` key.

    By default, samples are ordered by source position, not event time.
    """
    return first_row_per_group(samples, ["batch_id", *group_by], order_by)


def count_per_batch(classified: DataFrame) -> DataFrame:
    """Count the messages, noise lines, malformed lines, samples and bytes in each batch."""
    return classified.groupBy("batch_id").agg(
        *map(F.expr, [*LINE_COUNT_EXPRS, "coalesce(sum(n_bytes), 0) AS n_bytes"])
    )


def compute_sampling_loss(samples: DataFrame) -> DataFrame:
    """Compare sample counts and peak CPU per host and hour before and after downsampling.

    The ``shared`` policy keeps one sample per batch across the fleet; ``own`` keeps one per batch and host.
    """
    per_host = pin(
        samples.withColumn("busy", busy())
        .groupBy("batch_id", "host_id")
        .agg(
            F.expr("count(*) AS n_samples"),
            F.expr("max(busy) AS peak_busy"),
            F.min(F.struct(*POSITION_COLUMNS, "busy")).alias("first"),
        )
    )
    shared_samples = first_row_per_group(per_host, ["batch_id"], ["first"]).selectExpr(
        "batch_id", "host_id", "first.busy AS shared"
    )
    return (
        per_host.unionByName(shared_samples, allowMissingColumns=True)
        .groupBy(
            "host_id",
            floor_timestamp(
                f"timestamp_seconds(batch_id * {BATCH_SECONDS})", HOUR
            ).alias("hour_start"),
        )
        .agg(
            F.expr("sum(n_samples) AS n_samples"),
            F.expr("count(shared) AS n_kept_shared"),
            F.expr("count(first.busy) AS n_kept_own"),
            F.expr("max(peak_busy) AS peak_busy"),
            F.expr("max(shared) AS peak_busy_shared"),
            F.expr("max(first.busy) AS peak_busy_own"),
        )
    )


def plan_transfers(
    lines: DataFrame,
    lines_per_transaction: int = LINES_PER_TRANSACTION,
    lines_per_publish: int = LINES_PER_PUBLISH,
) -> DataFrame:
    """Split each host's captured lines, in time order, into transactions and then into publish batches."""
    order_by = ["captured_ts", *CAPTURE_POSITION]
    line_sizes = lines.select(
        "host_id", *order_by, F.octet_length("line").alias("n_bytes")
    ).distinct()
    numbered = with_running_aggregates(
        with_range_bucket(line_sizes, ["host_id"], order_by),
        ["host_id"],
        F.col(RANGE_BUCKET_COLUMN),
        order_by,
        sums={"n_before": F.lit(1)},
    ).fillna({"n_before": 0})
    return numbered.groupBy(
        "host_id",
        F.expr(f"n_before DIV {lines_per_transaction} + 1 AS transaction_no"),
        F.expr(
            f"int(n_before % {lines_per_transaction} DIV {lines_per_publish} + 1) AS publish_no"
        ),
    ).agg(
        F.expr("int(count(*)) AS n_lines"),
        F.expr("sum(n_bytes) AS n_bytes"),
        F.expr("min_by(capture_id, n_before) AS first_capture_id"),
        F.expr("min_by(line_no, n_before) AS first_line_no"),
    )
