"""Convert timestamps to UTC for collectors that log in local time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import DAY, HOUR, MINUTE, slot
from fleetgauge.operators.parsing import VALID
from fleetgauge.plans.joins import join_null_safe
from fleetgauge.plans.scans import with_trailing_row_window
from fleetgauge.plans.scratch import pin
from fleetgauge.schema import BATCH_SECONDS

_LINES_PER_BUCKET_BITS = 16
_MAX_CLOCK_SKEW_SECONDS = 5 * MINUTE
# Range of epoch seconds covering the years 1 to 9999.
_VALID_EPOCH_RANGE_SQL = "BETWEEN -62135596800 AND 253402300799"


def resolve_local_times(
    samples: DataFrame, zone: Column | str = "UTC", log: Sequence[str] = ("capture_id",)
) -> DataFrame:
    """Convert ``ts`` from local time in ``zone`` to UTC, and add ``is_ambiguous`` for times in a DST overlap.

    ``zone`` is a time zone name such as ``Europe/Berlin``, or a column of names where null means UTC. ``log``
    lists the key columns that identify a log, whose rows are ordered by ``line_no``. Ambiguous times resolve
    to the earlier instant until the log's clock jumps back by more than half the overlap, and to the later
    instant from that row on. Small backward jumps, such as a resent line, therefore have no effect. A time
    in the spring-forward gap is converted using the offset from before the transition.

    Only rows with ambiguous times are shuffled.
    """
    zone_col = F.lit(zone) if isinstance(zone, str) else F.coalesce(zone, F.lit("UTC"))
    candidates = pin(
        _with_utc_candidates(samples, zone_col).withColumn(
            "_night", slot("ts", DAY, shift=12 * HOUR)
        )
    )

    group_keys = [*log, "_night"]
    ambiguous = candidates.filter("is_ambiguous")
    with_previous = with_trailing_row_window(
        ambiguous.select(*group_keys, "line_no", "_earlier", "_later"),
        group_keys,
        F.shiftright("line_no", _LINES_PER_BUCKET_BITS),
        "line_no",
        1,
        lambda window: {"_previous": F.lag("_earlier").over(window)},
    )
    transitions = with_previous.filter(
        "2 * (_previous - _earlier) > _later - _earlier"
    ).groupBy(*group_keys)
    resolved = join_null_safe(
        ambiguous,
        pin(transitions.agg(F.min("line_no").alias("_turn"))),
        group_keys,
        "left",
    )
    return (
        candidates.filter("NOT is_ambiguous")
        .unionByName(resolved, allowMissingColumns=True)
        .withColumn(
            "ts", F.expr("timestamp_seconds(if(line_no >= _turn, _later, _earlier))")
        )
        .select(*samples.columns, "is_ambiguous")
    )


def resolve_by_arrival(lines: DataFrame, zone: str) -> DataFrame:
    """Convert the ``ts`` of each classified line from local time in ``zone`` to UTC, using its arrival time.

    A stream has no reliable line order, but a line cannot arrive before it is logged. A time in a DST overlap
    therefore resolves to the later instant if ``batch_id`` shows it arrived no more than five minutes before that
    instant (allowing for clock skew), and otherwise to the earlier one. A line from the first occurrence of the hour
    is misassigned only if delayed by almost an hour. A result outside the years 1 to 9999 marks the line as malformed.
    """
    if zone == "UTC":
        return lines
    use_later = f"is_ambiguous AND batch_id * {BATCH_SECONDS} + {_MAX_CLOCK_SKEW_SECONDS} >= _later"
    utc_seconds = f"if({use_later}, _later, _earlier)"
    outcome = f"if(outcome = '{VALID}' AND {utc_seconds} NOT {_VALID_EPOCH_RANGE_SQL}, 'bad_timestamp', outcome)"
    resolved_columns = {
        "ts": F.expr(f"timestamp_seconds({utc_seconds})"),
        "outcome": F.expr(outcome),
    }
    return (
        _with_utc_candidates(lines, F.lit(zone))
        .withColumns(resolved_columns)
        .select(*lines.columns)
    )


def _with_utc_candidates(samples: DataFrame, zone: Column) -> DataFrame:
    """Add ``_earlier``, the epoch seconds for local time ``ts``, and ``_later``, the alternative if ``is_ambiguous``."""

    def utc_offset(instant: Column) -> Column:
        return (
            F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(instant), zone))
            - instant
        )

    local = F.unix_seconds("ts")
    # The UTC offsets one day before and one day after give the only two candidate instants for a local time.
    candidates = samples.withColumns(
        {
            "_earlier": local - utc_offset(local - DAY),
            "_later": local - utc_offset(local + DAY),
        }
    )
    earlier_valid, later_valid = (
        F.col(name) + utc_offset(F.col(name)) == local
        for name in ("_earlier", "_later")
    )
    near_transition = F.col("_earlier") != F.col("_later")
    earlier = F.when(
        near_transition & ~earlier_valid & later_valid, F.col("_later")
    ).otherwise(F.col("_earlier"))
    return candidates.withColumns(
        {
            "_earlier": earlier,
            "is_ambiguous": near_transition & earlier_valid & later_valid,
        }
    )
