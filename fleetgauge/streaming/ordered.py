"""Stateful streaming jobs whose result for a sample depends on its host's earlier samples.

Spark's stateful operators would send all of a host's rows in a micro-batch to one task, and cannot
retract results. These jobs instead keep a few state rows per host in a table and prepend them to the
next micro-batch, which is then scanned in parallel. State is updated only for the hosts in the
micro-batch. It is written last, so it also serves as the commit marker.

Data may arrive out of order across micro-batches. The state holds each host's last arrival position.
If a micro-batch has a row before that position, the host is *rewound*: its stored samples from that
row on are reprocessed with the new ones. Only the day partitions from that row on are read.
"""

from abc import abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.clock import DAY, MINUTE, slot
from fleetgauge.functions.load import SATURATION_IDLE_THRESHOLD
from fleetgauge.operators.parsing import parse_messages
from fleetgauge.plans.joins import join_null_safe
from fleetgauge.plans.picks import last_row_per_group, top_n_per_group
from fleetgauge.plans.scans import (
    RANGE_BUCKET_COLUMN,
    with_range_bucket,
    with_running_aggregates,
    with_trailing_row_window,
)
from fleetgauge.plans.scratch import cached, pin
from fleetgauge.schema import (
    ARRIVAL_ORDER,
    METRIC_COLUMNS,
    METRICS_DDL,
    POSITION_COLUMNS,
)
from fleetgauge.stores.overlap import overlapping_writes
from fleetgauge.stores.table import DayPartitionedTable, Part, Table
from fleetgauge.streaming.job import StreamJob

_HOST_KEY = ["host_id"]
_ARRIVAL_POSITION_EXPR = f"struct({', '.join(ARRIVAL_ORDER)})"
_ARRIVAL_POSITION_DDL = "arrival_ts TIMESTAMP, src_partition INT, src_offset BIGINT"
# ``newest_ts`` is the host's max event time before the sample arrived.
_SAMPLE_DDL = (
    f"{_ARRIVAL_POSITION_DDL}, host_id BIGINT, ts TIMESTAMP, newest_ts TIMESTAMP"
)
# State row kinds: a host's max event time and last arrival position, its latest samples, and its open alert.
_NEWEST = "newest"
_SAMPLE = "sample"
_ALERT = "alert"
_STATE_DDL = f"host_id BIGINT, step BIGINT, kind STRING, ts TIMESTAMP, cpu_idle INT, last STRUCT<{_ARRIVAL_POSITION_DDL}>"


class _Rewind(NamedTuple):
    """The rewound ``hosts`` with their max ``ts`` at the rewind point, and the earliest such point in epoch seconds."""

    hosts: DataFrame
    since: int


class _OrderedJob(StreamJob):
    def __init__(self, spark: SparkSession, path: str):
        super().__init__(f"{path}/_checkpoint")
        self._memory = Table(spark, f"{path}/hosts", _STATE_DDL, _get_latest_state)

    @abstractmethod
    def _stored_samples(self, label: str, since: int) -> DataFrame:
        """Return all sample versions written before micro-batch ``label`` that arrived from epoch second ``since`` on."""

    @abstractmethod
    def _answer(
        self, scanned: DataFrame, state: DataFrame, rewind: _Rewind | None, label: str
    ) -> DataFrame | None:
        """Write the results for the ``scanned`` samples and return any additional state for their hosts.

        ``state`` covers the hosts in the micro-batch that are not rewound.
        """

    def write_step(self, rows: DataFrame, label: str) -> None:
        if self._memory.has(label):
            return
        with cached(rows):
            state, rewind, replay_samples = self._recall(rows, label)
            seed_rows = state.filter(f"kind = '{_NEWEST}'").select("host_id", "ts")
            if rewind:
                seed_rows = seed_rows.union(rewind.hosts).unionByName(
                    replay_samples, allowMissingColumns=True
                )
            bucketed = with_range_bucket(
                rows.unionByName(seed_rows, allowMissingColumns=True),
                _HOST_KEY,
                ARRIVAL_ORDER,
            )
        scanned = with_running_aggregates(
            bucketed,
            _HOST_KEY,
            F.col(RANGE_BUCKET_COLUMN),
            ARRIVAL_ORDER,
            maxima={"newest_ts": F.col("ts")},
        )
        high_water_marks = bucketed.groupBy("host_id").agg(
            F.lit(_NEWEST).alias("kind"),
            F.max("ts").alias("ts"),
            F.expr(f"max({_ARRIVAL_POSITION_EXPR}) AS last"),
        )
        with overlapping_writes():
            extra_state = self._answer(
                pin(scanned.filter("arrival_ts IS NOT NULL")), state, rewind, label
            )
            new_state = (
                high_water_marks
                if extra_state is None
                else high_water_marks.unionByName(extra_state, allowMissingColumns=True)
            )
            self._memory.add(
                label, new_state.withColumn("step", F.lit(self._memory.n_writes()))
            )

    def _recall(
        self, rows: DataFrame, label: str
    ) -> tuple[DataFrame, _Rewind | None, DataFrame | None]:
        """Return the state of in-order hosts, the rewind for out-of-order hosts, and the samples to reprocess."""
        if not self._memory.parts():
            return self._memory.read(), None, None
        first_arrivals = rows.groupBy("host_id").agg(
            F.expr(f"min({_ARRIVAL_POSITION_EXPR}) AS first")
        )
        state = pin(join_null_safe(self._memory.read(), first_arrivals, _HOST_KEY))
        out_of_order = state.filter("first < last").select("host_id", "first")
        (since,) = out_of_order.selectExpr(
            "unix_seconds(min(first.arrival_ts))"
        ).first()
        if since is None:
            return state, None, None
        later_versions = join_null_safe(
            self._stored_samples(label, since), out_of_order, _HOST_KEY
        ).filter(f"{_ARRIVAL_POSITION_EXPR} > first")
        replay_samples = pin(
            _get_latest_versions(later_versions).select(
                *rows.columns, F.col("newest_ts").alias("was_newest_ts")
            )
        )
        hosts = pin(
            replay_samples.groupBy("host_id").agg(
                F.expr(f"min_by(was_newest_ts, {_ARRIVAL_POSITION_EXPR}) AS ts")
            )
        )
        in_order_state = join_null_safe(
            state, out_of_order.select(_HOST_KEY), _HOST_KEY, "left_anti"
        )
        return (
            in_order_state,
            _Rewind(hosts, since),
            replay_samples.withColumn("is_stored", F.lit(True)),
        )


class LateSampleRouter(_OrderedJob):
    """Routes each sample to the timely or late table based on its lag behind its host's max event time.

    Unlike a watermark, this drops no data, and one host's clock skew cannot affect other hosts.
    If a rewind increases a sample's lag, the sample is rewritten and the latest version takes precedence.
    """

    def __init__(self, spark: SparkSession, path: str, max_lag_seconds: int = MINUTE):
        super().__init__(spark, path)
        self._timely = _create_sample_table(
            spark, f"{path}/timely", f"lag_seconds BIGINT, {METRICS_DDL}"
        )
        self._late = _create_sample_table(
            spark, f"{path}/late", f"lag_seconds BIGINT, {METRICS_DDL}"
        )
        self._max_lag_seconds = max_lag_seconds

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_messages(stream).select(
            "host_id", "ts", *ARRIVAL_ORDER, *METRIC_COLUMNS
        )

    def read(self) -> DataFrame:
        """Return the union of both tables, with a ``route`` column identifying the source."""
        timely = (
            self._timely.read()
            .filter(self._is_timely("newest_ts"))
            .withColumn("route", F.lit("timely"))
        )
        return timely.unionByName(self._late.read().withColumn("route", F.lit("late")))

    def _stored_samples(self, label: str, since: int) -> DataFrame:
        return _read_arrived_since(self._timely, label, since).union(
            _read_arrived_since(self._late, label, since)
        )

    def _answer(
        self, scanned: DataFrame, state: DataFrame, rewind: _Rewind | None, label: str
    ) -> None:
        samples = scanned.withColumn("lag_seconds", _lag_seconds("newest_ts"))
        in_timely_table = self._is_timely("newest_ts")
        if rewind:
            samples = samples.filter(
                "is_stored IS NULL OR NOT newest_ts <=> was_newest_ts"
            )
            # A sample reclassified as late is also written to the timely table, where it acts as a tombstone.
            in_timely_table |= F.isnotnull("is_stored") & self._is_timely(
                "was_newest_ts"
            )
        self._timely.add(
            label, self._timely.in_few_files(samples.filter(in_timely_table))
        )
        self._late.add(
            label,
            self._late.in_few_files(samples.filter(~self._is_timely("newest_ts"))),
        )

    def _is_timely(self, newest_ts_col: str) -> Column:
        return _lag_seconds(newest_ts_col) <= self._max_lag_seconds


class SaturationAlerts(_OrderedJob):
    """Raises an alert after ``streak_length`` consecutive saturated samples and clears it after as many healthy ones.

    Samples between the two thresholds count as neither; this hysteresis prevents flapping. Samples
    that do not advance their host's event time are skipped. A rewind retracts the alerts after the
    rewind point, and reprocessing raises those that still apply.
    """

    _ADVANCES = "newest_ts IS NULL OR ts > newest_ts"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        streak_length: int = 5,
        clear_idle_threshold: int = 20,
    ):
        super().__init__(spark, path)
        schema = "host_id BIGINT, raised_ts TIMESTAMP, cleared_ts TIMESTAMP, min_idle INT, step BIGINT, stands BOOLEAN"
        self._alerts = Table(spark, f"{path}/alerts", schema, _get_latest_alerts)
        self._samples = _create_sample_table(spark, f"{path}/samples", "cpu_idle INT")
        self._streak = streak_length
        self._calm_from_idle = clear_idle_threshold

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_messages(stream.filter("host_id IS NOT NULL")).select(
            "host_id", "ts", *ARRIVAL_ORDER, "cpu_idle"
        )

    def read(self) -> DataFrame:
        return self._alerts.read().filter("stands").drop("step", "stands")

    def _stored_samples(self, label: str, since: int) -> DataFrame:
        return _read_arrived_since(self._samples, label, since)

    def _answer(
        self, scanned: DataFrame, state: DataFrame, rewind: _Rewind | None, label: str
    ) -> DataFrame:
        self._samples.add(label, self._samples.in_few_files(scanned))
        state = state.select("host_id", "ts", "cpu_idle", "kind")
        if rewind:
            previous_alerts = self._alerts.read(
                _get_parts_before(self._alerts, label)
            ).filter("stands")
            affected_alerts = pin(
                previous_alerts.join(rewind.hosts, "host_id").filter(
                    "NOT coalesce(cleared_ts <= ts, false)"
                )
            )
            state = state.union(
                self._memory_at(
                    rewind, affected_alerts.filter("raised_ts <= ts"), label
                )
            )
        series = scanned.filter(self._ADVANCES).selectExpr(
            "host_id", "ts", "cpu_idle", "NULL AS kind"
        )
        series = series.union(state.filter(f"kind = '{_SAMPLE}'"))
        alerts = pin(self._find_alerts(series, state.filter(f"kind = '{_ALERT}'")))

        step = F.lit(self._memory.n_writes())
        versions = alerts.withColumns({"step": step, "stands": F.lit(True)})
        if rewind:
            retractions = affected_alerts.drop("ts").withColumns(
                {"step": step, "stands": F.lit(False)}
            )
            versions = _get_latest_alerts(versions.unionByName(retractions))
        self._alerts.add(label, versions)
        open_alerts = alerts.filter("cleared_ts IS NULL").select(
            "host_id", "raised_ts", "min_idle", F.lit(_ALERT)
        )
        return self._last_samples(series).union(open_alerts)

    def _last_samples(self, series: DataFrame) -> DataFrame:
        latest = top_n_per_group(series, _HOST_KEY, [F.desc("ts")], self._streak)
        return latest.select("host_id", "ts", "cpu_idle", F.lit(_SAMPLE).alias("kind"))

    def _memory_at(
        self, rewind: _Rewind, open_alerts: DataFrame, label: str
    ) -> DataFrame:
        """Rebuild each rewound host's state as of its rewind point.

        This needs the host's last ``streak_length`` samples and those of its open alert. They usually fall in
        the preceding minute, so the lookback starts there and grows only for hosts with missing samples.
        """
        alert_starts = open_alerts.select("host_id", "raised_ts")
        pending_hosts = (
            rewind.hosts.filter("ts IS NOT NULL")
            .withColumnRenamed("ts", "until")
            .join(alert_starts, "host_id", "left")
        )
        has_enough_history = f"any(newest_ts IS NULL) OR count(*) >= {self._streak} AND coalesce(any(ts <= raised_ts), true)"
        history, lookback_seconds = None, MINUTE
        while history is None or not pending_hosts.isEmpty():
            versions = (
                self._stored_samples(label, rewind.since - lookback_seconds)
                .join(pending_hosts, "host_id")
                .filter("ts <= until")
            )
            prior_samples = pin(_get_latest_versions(versions).filter(self._ADVANCES))
            resolved_hosts = pin(
                prior_samples.groupBy("host_id")
                .agg(F.expr(f"{has_enough_history} AS is_done"))
                .filter("is_done")
            )
            resolved_samples = prior_samples.join(
                resolved_hosts, "host_id", "left_semi"
            )
            history = (
                resolved_samples if history is None else history.union(resolved_samples)
            )
            pending_hosts = pending_hosts.join(resolved_hosts, "host_id", "left_anti")
            lookback_seconds = 32 * lookback_seconds
        alert_state = (
            history.filter("ts >= raised_ts")
            .groupBy("host_id", "raised_ts")
            .agg(F.min("cpu_idle"), F.lit(_ALERT))
        )
        return pin(self._last_samples(history).union(alert_state))

    def _find_alerts(self, series: DataFrame, open_alerts: DataFrame) -> DataFrame:
        """Return the alerts open at any point during the non-state samples of ``series`` (null ``kind``).

        A host is alerting whenever its latest complete streak was saturated, so no state machine
        is needed: an alert's samples are grouped by the healthy streak that precedes them.
        """

        def build_streak_flags(window: WindowSpec) -> dict[str, Column]:
            trailing_window = window.rowsBetween(1 - self._streak, Window.currentRow)
            n_saturated = F.expr(
                f"count_if(cpu_idle < {SATURATION_IDLE_THRESHOLD})"
            ).over(trailing_window)
            n_healthy = F.expr(f"count_if(cpu_idle >= {self._calm_from_idle})").over(
                trailing_window
            )
            return {
                "raises": n_saturated == self._streak,
                "clears": n_healthy == self._streak,
            }

        flagged = with_trailing_row_window(
            series, _HOST_KEY, slot("ts", DAY), "ts", self._streak, build_streak_flags
        ).filter("kind IS NULL")
        resumed_alerts = open_alerts.selectExpr(
            "host_id", "ts", "cpu_idle", "true AS raises", "false AS clears"
        )
        scanned = with_running_aggregates(
            pin(flagged.drop("kind").unionByName(resumed_alerts)),
            _HOST_KEY,
            slot("ts", DAY),
            ["ts"],
            maxima={
                "last_raise": F.expr("if(raises, ts, NULL)"),
                "last_clear": F.expr("if(clears, ts, NULL)"),
            },
        )
        return (
            scanned.filter(
                "raises OR last_raise > last_clear OR (last_raise IS NOT NULL AND last_clear IS NULL)"
            )
            .groupBy("host_id", "last_clear")
            .agg(
                F.expr("min(ts) AS raised_ts"),
                F.expr("max(ts) FILTER (WHERE clears) AS cleared_ts"),
                F.expr("min(cpu_idle) AS min_idle"),
            )
            .drop("last_clear")
        )


def _create_sample_table(
    spark: SparkSession, path: str, extra_columns_ddl: str
) -> DayPartitionedTable:
    day_expr = f"floor(unix_seconds(arrival_ts) / {DAY})"
    return DayPartitionedTable(
        spark,
        path,
        f"{_SAMPLE_DDL}, {extra_columns_ddl}",
        _get_latest_versions,
        day_expr,
        "arrival_ts",
    )


def _read_arrived_since(
    table: DayPartitionedTable, label: str, since: int
) -> DataFrame:
    stored = table.read_unfolded(
        _get_parts_before(table, label), days=range(since // DAY, 2**31)
    )
    return stored.filter(f"arrival_ts >= timestamp_seconds({since})")


def _get_parts_before(table: Table, label: str) -> Sequence[Part]:
    """Return all parts except ``label``, so a retried micro-batch does not read its own earlier output."""
    return [part for part in table.parts() if part.label != label]


def _lag_seconds(newest_ts_col: str) -> Column:
    return F.expr(f"unix_seconds(greatest({newest_ts_col}, ts)) - unix_seconds(ts)")


def _get_latest_versions(samples: DataFrame) -> DataFrame:
    """Return each sample's latest version. Late data can only increase ``newest_ts``, so it orders the versions."""
    return last_row_per_group(samples, POSITION_COLUMNS, ["newest_ts"])


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    return last_row_per_group(alerts, ["host_id", "raised_ts"], ["step", "stands"])


def _get_latest_state(rows: DataFrame) -> DataFrame:
    recency_rank = F.rank().over(Window.partitionBy("host_id").orderBy(F.desc("step")))
    return rows.withColumn("_age", recency_rank).filter("_age = 1")
