"""Track the selected line for each two-second batch.

Streaming micro-batches do not align with these batches: a batch's messages may span several
micro-batches, out of order and arbitrarily late. The ledger therefore never finalizes a batch. It stores
the current selection, and a micro-batch updates only the batches for which it has a higher-priority line.

Each micro-batch looks up only its own batches. Entries are partitioned by day and sorted by batch, so
the lookup prunes partitions, pushes batch ranges down to the scan, and filters by key before any
shuffle. A state store would instead keep the full history on the executors.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.clock import DAY, HOUR
from fleetgauge.operators.parsing import NOISE, VALID
from fleetgauge.plans.joins import join_null_safe
from fleetgauge.plans.picks import first_row_per_group
from fleetgauge.plans.scratch import pin
from fleetgauge.plans.shaping import broadcast_if_small
from fleetgauge.schema import (
    BATCH_SECONDS,
    LINE_ORDER,
    LINE_ORDER_DDL,
    METRICS_DDL,
    POSITION_COLUMNS,
)
from fleetgauge.stores.table import DayPartitionedTable

BATCHES_PER_DAY = DAY // BATCH_SECONDS
BATCH_DAY_EXPR = f"floor(batch_id / {BATCHES_PER_DAY})"

_SCHEMA = f"""
    batch_id BIGINT, host_id BIGINT, {LINE_ORDER_DDL}, outcome STRING, ts TIMESTAMP, {METRICS_DDL}, filed_under BIGINT
"""
_OUTCOME_RANK_EXPR = (
    f"CASE outcome WHEN '{NOISE}' THEN 2 WHEN '{VALID}' THEN 1 ELSE 0 END"
)
_PRECEDENCE_EXPR = f"struct({_OUTCOME_RANK_EXPR} AS kind, {', '.join(LINE_ORDER)})"
_BATCHES_PER_HOUR = HOUR // BATCH_SECONDS
# Maximum number of batch ranges pushed down to a scan.
_MAX_BATCH_RANGES = 64


def precedence() -> Column:
    """Return the sort key for selecting a batch's line (lowest wins): malformed, valid, noise, then line order."""
    return F.expr(_PRECEDENCE_EXPR)


class BatchLedger:
    """Stores one selected line per value of ``keys``: ``batch_id`` and optionally ``host_id``."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._keys = keys
        # Batch range of each part written by this run, tracked until the part is compacted.
        self._extents: dict[str, range] = {}
        self._table = DayPartitionedTable(
            spark,
            path,
            _SCHEMA,
            lambda entries: self._choose(entries, "filed_under"),
            "filed_under",
            "batch_id",
        )

    def has(self, label: str) -> bool:
        return self._table.has(label)

    def add(self, label: str, lines: DataFrame, batch_range: range) -> None:
        """Write the lines in ``batch_range`` to the day partitions of both their batch and their event time."""
        self._extents[label] = batch_range
        days_expr = f"array({BATCH_DAY_EXPR}, coalesce(floor(unix_seconds(ts) / {DAY}), {BATCH_DAY_EXPR}))"
        self._table.add(
            label,
            lines.selectExpr(
                "*", f"explode(array_distinct({days_expr})) AS filed_under"
            ),
        )

    def read(self) -> DataFrame:
        return self._table.read().filter(f"filed_under = {BATCH_DAY_EXPR}")

    def changes(
        self, lines: DataFrame, n_lines: int, batch_range: range, allow_updates: bool
    ) -> DataFrame:
        """Return the newly selected lines, each with the sample it replaces, if any, in ``displaces``.

        Unless ``allow_updates`` is set, an existing selection is replaced only if it is noise.
        """
        sample_expr = f"if(outcome = '{VALID}', struct({', '.join(POSITION_COLUMNS)}, host_id, ts), NULL)"
        entries = self.entries_of(lines, n_lines, batch_range)
        if entries is None:
            return self._choose(lines).selectExpr(
                "*", f"if(false, {sample_expr}, NULL) AS displaces"
            )
        existing = entries.selectExpr(
            *self._keys,
            f"{_PRECEDENCE_EXPR} AS standing",
            f"{sample_expr} AS displaces",
        )
        incoming = lines.selectExpr(
            *self._keys, f"{_PRECEDENCE_EXPR} AS claim", "struct(*) AS challenger"
        )
        # Find both the best incoming line and the current selection in a single shuffle.
        incoming_aggs = ("min(claim) claim", "min_by(challenger, claim) challenger")
        existing_aggs = (
            "min(standing) standing",
            "min_by(displaces, standing) displaces",
        )
        candidates = incoming.unionByName(existing, allowMissingColumns=True)
        best_per_key = candidates.groupBy(*self._keys).agg(
            *map(F.expr, incoming_aggs + existing_aggs)
        )
        can_update = "true" if allow_updates else "standing.kind = 2"
        should_upsert = f"claim IS NOT NULL AND (standing IS NULL OR {can_update} AND claim < standing)"
        return best_per_key.filter(should_upsert).selectExpr(
            "challenger.*", "displaces"
        )

    def entries_of(
        self, lines: DataFrame, n_lines: int, batch_range: range
    ) -> DataFrame | None:
        """Return the entries matching the keys of ``lines``, or None if every file is pruned.

        ``lines`` must have at most ``n_lines`` rows, all within ``batch_range``.
        """
        parts = self._table.parts()
        unmerged_labels = {part.label for part in parts if not part.is_merged}
        self._extents = {
            label: extent
            for label, extent in self._extents.items()
            if label in unmerged_labels
        }
        parts = [
            part
            for part in parts
            if _ranges_overlap(self._extents.get(part.label, batch_range), batch_range)
        ]
        days = range(
            batch_range[0] // BATCHES_PER_DAY, batch_range[-1] // BATCHES_PER_DAY + 1
        )
        scan_ranges = (
            _get_batch_ranges(lines, batch_range)
            if self._table.folders(parts, days)
            else []
        )
        days = {batch // BATCHES_PER_DAY for bounds in scan_ranges for batch in bounds}
        if not self._table.folders(parts, days):
            return None
        range_filter = " OR ".join(
            f"batch_id BETWEEN {first} AND {last}"
            for first, last in _coalesce_ranges(scan_ranges)
        )
        keys = broadcast_if_small(lines.select(*self._keys), n_lines)
        return join_null_safe(
            self._table.read_unfolded(parts, days).filter(range_filter),
            keys,
            self._keys,
            "left_semi",
        )

    def samples_under(
        self, displaced: DataFrame, days: Collection[int], epoch_seconds: range
    ) -> DataFrame | None:
        """Return other selected samples sharing a row key with a ``displaced`` one, or None if none was ever written.

        None is the common case, and is detected by scanning only the ``days`` and ``epoch_seconds`` that cover
        the displaced samples. A match may have been superseded since, so its batch is then looked up.
        """
        row_key = [*(key for key in self._keys if key != "batch_id"), "ts"]
        time_filter = f"ts >= timestamp_seconds({epoch_seconds.start}) AND ts < timestamp_seconds({epoch_seconds.stop})"
        same_key = " AND ".join(
            f"{column} <=> displaced.{column}" for column in row_key
        )
        different_message = " OR ".join(
            f"{column} <> displaced.{column}" for column in POSITION_COLUMNS
        )
        candidates = self._table.read_unfolded(self._table.parts(), days).filter(
            time_filter
        )
        is_conflict = F.expr(f"{same_key} AND ({different_message})")
        # Materialize the conflicting keys: they are used three times, and each use would rescan the ledger.
        conflicts = pin(
            candidates.join(
                displaced.selectExpr("struct(*) AS displaced"), is_conflict, "semi"
            ).select(*self._keys)
        )
        n_conflicts, first_batch, last_batch = conflicts.selectExpr(
            "count(*)", "min(batch_id)", "max(batch_id)"
        ).first()
        if not n_conflicts:
            return None
        selected = self._choose(
            self.entries_of(conflicts, n_conflicts, range(first_batch, last_batch + 1))
        )
        matching = join_null_safe(
            selected.filter(F.col("outcome") == VALID), displaced, row_key, "left_semi"
        )
        return matching.join(displaced, list(POSITION_COLUMNS), "left_anti")

    def _choose(self, lines: DataFrame, *extra_keys: str) -> DataFrame:
        return first_row_per_group(lines, [*self._keys, *extra_keys], [precedence()])


def _ranges_overlap(a: range, b: range) -> bool:
    return a.start < b.stop and b.start < a.stop


def _get_batch_ranges(lines: DataFrame, batch_range: range) -> list[tuple[int, int]]:
    """Return the min and max batch ID for each hour with lines. A range of up to an hour needs no Spark job."""
    if len(batch_range) <= _BATCHES_PER_HOUR:
        return [(batch_range[0], batch_range[-1])]
    by_hour = lines.groupBy(F.expr(f"floor(batch_id / {_BATCHES_PER_HOUR})"))
    return sorted(
        (first, last)
        for _, first, last in by_hour.agg(
            F.min("batch_id"), F.max("batch_id")
        ).collect()
    )


def _coalesce_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``_MAX_BATCH_RANGES``, preserving the widest gaps."""
    gaps = [(left[1], right[0]) for left, right in zip(ranges, ranges[1:])]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_BATCH_RANGES - 1]
    )
    bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))
