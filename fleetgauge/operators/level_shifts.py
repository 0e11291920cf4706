"""Detect sustained level shifts in CPU usage with a two-sided cumulative sum (CUSUM) test.

The test resets at every shift, so each step depends on all earlier steps in its run, which a window
function cannot express. Between shifts, however, each statistic is a running sum minus its running
minimum, so the scan is vectorized over arrays of samples and loops only over the shifts.
"""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.clock import slot
from fleetgauge.functions.load import busy
from fleetgauge.operators.detection import RUN_GAP_SECONDS
from fleetgauge.plans.scratch import pin

_SEGMENT_SECONDS = 1 << 21
# Number of samples to examine after a reset. The lookahead doubles until a shift is found.
_INITIAL_LOOKAHEAD = 128
_SEGMENT_KEY = ("host_id", "piece")
# CUSUM state after the sample at ``second``. A non-null ``new_level`` marks that sample as a shift.
_STATE_COLUMNS = (*_SEGMENT_KEY, "second", "level", "up", "down", "n_samples")
_RESULT_COLUMNS = (*_STATE_COLUMNS, "new_level")

Batches = Iterator[pa.RecordBatch]


def level_shifts(
    series: DataFrame,
    slack: int = 10,
    threshold: int = 100,
    piece_seconds: int = _SEGMENT_SECONDS,
) -> DataFrame:
    """Return one row for each sample at which the cumulative deviation beyond ``slack`` exceeds ``threshold``.

    Each host's series is split into segments of ``piece_seconds``. Segments that do not continue a run are
    scanned in parallel first, then the segments that continue those, and so on. Each sample is scanned once.
    """
    points = series.select(
        "host_id",
        slot("ts", piece_seconds).alias("piece"),
        F.unix_seconds("ts").alias("second"),
        busy().alias("level"),
    )
    continuations = pin(_find_continuation_segments(points))
    max_depth = continuations.agg(F.max("depth")).first()[0] or 0
    if max_depth:
        points = pin(
            points.join(continuations, list(_SEGMENT_KEY), "left").fillna({"depth": 0}),
            split_by="depth",
        )

    schema = ", ".join(f"{column} BIGINT" for column in _RESULT_COLUMNS)
    shift_dfs, state_dfs = [], []
    for depth in range(max_depth + 1):
        segments = points.filter(f"depth = {depth}") if max_depth else points
        # Represent each sample as an initial state, so samples and carried-over state share one schema and one sort.
        samples = segments.selectExpr(
            *_SEGMENT_KEY,
            "second",
            "level",
            "0L AS up",
            "0L AS down",
            "0L AS n_samples",
        )
        scanned = (
            functools.reduce(DataFrame.unionByName, state_dfs, samples)
            .repartition(*_SEGMENT_KEY)
            .sortWithinPartitions(*_SEGMENT_KEY, "second")
            .mapInArrow(_scan(slack, threshold, RUN_GAP_SECONDS), schema)
        )
        scanned = pin(scanned) if depth < max_depth else scanned
        state_dfs = [
            scanned.filter("new_level IS NULL")
            .select(*_STATE_COLUMNS)
            .withColumn("piece", F.expr("piece + 1"))
        ]
        shift_dfs.append(scanned.filter("new_level IS NOT NULL"))
    return functools.reduce(DataFrame.unionByName, shift_dfs).selectExpr(
        "host_id",
        "timestamp_seconds(second) AS ts",
        f"if(up > {threshold}, 'up', 'down') AS direction",
        "level AS old_level",
        "new_level",
        "n_samples",
    )


def _find_continuation_segments(points: DataFrame) -> DataFrame:
    """Return the segments that continue a run, with ``depth``: how many segments earlier the run started."""
    over_host = "OVER (PARTITION BY host_id ORDER BY piece)"
    return (
        points.groupBy(*_SEGMENT_KEY)
        .agg(F.expr("min(second) AS first"), F.expr("max(second) AS last"))
        .selectExpr(
            "*", f"first - lag(last) {over_host} <= {RUN_GAP_SECONDS} AS continues"
        )
        .selectExpr(
            *_SEGMENT_KEY,
            f"piece - max(if(continues, NULL, piece)) {over_host} AS depth",
        )
        .filter("depth > 0")
    )


def _scan(slack: int, threshold: int, max_gap: int) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that scans sorted segments and emits each shift and each segment's end state."""
    schema = pa.schema([(column, pa.int64()) for column in _RESULT_COLUMNS])

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [[row[i] for row in rows] for i in range(len(schema))], schema=schema
        )

    def compute_cusum(increments: np.ndarray, initial: int) -> np.ndarray:
        """Vectorize the recurrence ``sum = max(0, sum + increment)`` and return every intermediate sum."""
        totals = initial + increments.cumsum()
        return totals - np.minimum.accumulate(np.minimum(totals, 0))

    def scan_run(
        key: tuple, seconds: np.ndarray, values: np.ndarray, state: tuple, shifts: list
    ) -> tuple:
        """Scan a contiguous run of samples, append detected shifts to ``shifts``, and return the final state."""
        (level, up, down, count), pos, lookahead = state, 0, _INITIAL_LOOKAHEAD
        while pos < len(values):
            deviations = values[pos : pos + lookahead] - level
            ups = compute_cusum(deviations - slack, up)
            downs = compute_cusum(-deviations - slack, down)
            breaches = np.flatnonzero(np.maximum(ups, downs) > threshold)
            n_read = breaches[0] + 1 if len(breaches) else len(deviations)
            up = ups[n_read - 1]
            down = downs[n_read - 1]
            count = count + n_read
            pos = pos + n_read
            lookahead = 2 * lookahead
            if len(breaches):
                shifts.append(
                    (*key, seconds[pos - 1], level, up, down, count, values[pos - 1])
                )
                level = values[pos - 1]
                up = 0
                down = 0
                count = 0
                lookahead = _INITIAL_LOOKAHEAD
        return level, up, down, count

    def scan_partition(batches: Batches) -> Batches:
        key = prev_second = state = None
        for batch in batches:
            host_ids, segment_ids, seconds, values, ups, downs, counts = (
                column.to_numpy() for column in batch.columns
            )
            is_boundary = (
                (np.diff(host_ids) != 0)
                | (np.diff(segment_ids) != 0)
                | (np.diff(seconds) > max_gap)
            )
            bounds = [0, *(np.flatnonzero(is_boundary) + 1), len(seconds)]
            rows = []
            for start, end in zip(bounds, bounds[1:]):
                is_same_segment = (host_ids[start], segment_ids[start]) == key
                if key and not is_same_segment:
                    rows.append((*key, prev_second, *state, None))
                if not is_same_segment or seconds[start] - prev_second > max_gap:
                    key = host_ids[start], segment_ids[start]
                    state = (values[start], ups[start], downs[start], counts[start])
                    start = start + 1
                state = scan_run(
                    key, seconds[start:end], values[start:end], state, rows
                )
                prev_second = seconds[end - 1]
            yield to_batch(rows)
        if key:
            yield to_batch([(*key, prev_second, *state, None)])

    return scan_partition
