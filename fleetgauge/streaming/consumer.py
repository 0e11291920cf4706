"""Streaming consumer that parses the topic, selects samples, and writes the keyed table and then the index.

A "batch" (``batch_id``) is a two-second arrival-time window, not a Spark micro-batch.
``step`` holds the statistics of the current micro-batch.
"""

from contextlib import nullcontext
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.cells import row_key
from fleetgauge.functions.clock import DAY
from fleetgauge.operators.batching import LINE_COUNT_EXPRS, assign_batches
from fleetgauge.operators.dialects import recover_rejected_lines
from fleetgauge.operators.local_times import resolve_by_arrival
from fleetgauge.operators.parsing import (
    IS_MALFORMED,
    NOISE,
    VALID,
    classify_lines,
    get_rejected_lines,
    require_well_formed,
    to_lines,
    get_valid_samples,
)
from fleetgauge.plans.scratch import cached, observed
from fleetgauge.plans.shaping import (
    ROWS_WORTH_A_FILE,
    broadcast_if_small,
    coalesce_by_row_count,
)
from fleetgauge.schema import LINE_ORDER, METRICS_TOPIC, POSITION_COLUMNS
from fleetgauge.stores.document_index import DocumentIndex
from fleetgauge.stores.keyed_table import KeyedTable, prepare_large_upsert
from fleetgauge.stores.overlap import overlapping_writes, published_last
from fleetgauge.stores.quarantine import Quarantine
from fleetgauge.stores.remote import ElasticsearchIndex, HBaseTable
from fleetgauge.streaming.job import StreamJob, tune_for_small_step
from fleetgauge.streaming.ledger import BATCH_DAY_EXPR, BATCHES_PER_DAY, BatchLedger

_LINES_PER_TASK = 250_000
_STEP_STATS_EXPRS = (
    *LINE_COUNT_EXPRS,
    f"min(if({IS_MALFORMED}, batch_id, NULL)) AS first_bad_batch",
    "min(batch_id) AS first_batch",
    "max(batch_id) AS last_batch",
)
_CHANGE_STATS_EXPRS = (
    "count(*) AS n_changes",
    f"count_if(outcome = '{VALID}') AS n_samples",
    "count(displaces) AS n_displaced",
    "min(nvl2(displaces, batch_id, NULL)) AS first_batch",
    "max(nvl2(displaces, batch_id, NULL)) AS last_batch",
    f"collect_set(nvl2(displaces, {BATCH_DAY_EXPR}, NULL)) AS batch_days",
    "min(unix_seconds(displaces.ts)) AS first_second",
    "max(unix_seconds(displaces.ts)) AS last_second",
    f"collect_set(floor(unix_seconds(displaces.ts) / {DAY})) AS sample_days",
)


@dataclass(frozen=True)
class ConsumerPolicy:
    """Parsing, sampling and error-handling options for a consumer. The defaults are lossless.

    keep: whether to store all samples or only the first in each two-second arrival-time window.
    per_host: whether row keys and batches are scoped per host or shared across the fleet.
    on_error: whether a malformed line is only quarantined, also fails its batch, or also stops the job.
    lenient: whether to accept rolled-over dates, times with suffixes and non-ASCII digits.
    revise: whether a late-arriving line replaces the stored one if it sorts earlier in its batch.
        This makes the output independent of micro-batch boundaries, but requires file-backed stores.
    zone: time zone of the collectors' timestamps. The stores use UTC, so a repeated DST hour overwrites nothing.
    """

    keep: Literal["all", "first"] = "all"
    per_host: bool = True
    on_error: Literal["quarantine", "fail_batch", "stop"] = "quarantine"
    lenient: bool = False
    revise: bool = True
    zone: str = "UTC"

    def __post_init__(self) -> None:
        for name, allowed in {
            "keep": ("all", "first"),
            "on_error": ("quarantine", "fail_batch", "stop"),
        }.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )
        if self.on_error == "fail_batch" and self.keep != "first":
            raise ValueError("on_error='fail_batch' needs keep='first'")

    def read_lines(self, messages: DataFrame) -> DataFrame:
        """Parse each message into a classified line with a ``batch_id``."""
        lines = classify_lines(to_lines(assign_batches(messages)))
        return resolve_by_arrival(
            recover_rejected_lines(lines) if self.lenient else lines, self.zone
        )


# For single-host topics: keep one sample per batch, parse leniently, and stop on any line that is still malformed.
SINGLE_HOST_POLICY = ConsumerPolicy(
    keep="first", per_host=False, on_error="stop", lenient=True
)


@dataclass(frozen=True)
class Stores:
    table: KeyedTable | HBaseTable
    index: DocumentIndex | ElasticsearchIndex
    quarantine: Quarantine

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        path: str,
        topic: str = METRICS_TOPIC,
        table_name: str | None = None,
        index_folder: str | None = None,
    ) -> "Stores":
        """Create the file-backed table, index and quarantine under ``path``.

        For external tools, ``table_name`` sets the table's catalog name and ``index_folder`` relocates the index.
        The index is uncompressed in ``index_folder``, so any tool can read it, and gzipped under ``path``.
        """
        return cls(
            KeyedTable(spark, f"{path}/table", table_name),
            DocumentIndex(
                spark, index_folder or f"{path}/index", topic, gzipped=not index_folder
            ),
            Quarantine(spark, f"{path}/quarantine"),
        )

    @property
    def can_withdraw(self) -> bool:
        return isinstance(self.table, KeyedTable) and isinstance(
            self.index, DocumentIndex
        )

    def write(
        self,
        label: str,
        samples: DataFrame,
        per_host: bool = True,
        step: Row | None = None,
    ) -> None:
        """Upsert into the table, then append to the index. If ``per_host`` is false, all hosts share row keys."""
        keyed_df = _apply_host_keying(samples, per_host)
        is_large = step is not None and step.n_samples > _LINES_PER_TASK
        self.table.upsert(
            label, prepare_large_upsert(keyed_df, per_host) if is_large else keyed_df
        )
        self.index.append(
            label,
            (
                _repartition_for_daily_write(samples, step)
                if isinstance(self.index, DocumentIndex)
                else samples
            ),
        )


def _apply_host_keying(samples: DataFrame, per_host: bool) -> DataFrame:
    return (
        samples if per_host else samples.withColumn("host_id", F.lit(None).cast("long"))
    )


def _batches(stats: Row) -> range:
    return (
        range(0)
        if stats.first_batch is None
        else range(stats.first_batch, stats.last_batch + 1)
    )


def _repartition_for_daily_write(lines: DataFrame, step: Row | None) -> DataFrame:
    """Repartition stored or cached lines for a write that creates one file per task and day.

    A micro-batch only needs a shuffle if it is large and spans multiple days. Range partitioning by
    batch keeps tasks balanced even when the data is skewed towards one day.
    """
    if step is None:
        return lines.repartitionByRange("batch_id", *POSITION_COLUMNS)
    if step.n_messages < ROWS_WORTH_A_FILE or len(_batches(step)) <= BATCHES_PER_DAY:
        return lines
    num_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism,
        step.n_messages // _LINES_PER_TASK,
    )
    return lines.repartitionByRange(num_partitions, "batch_id", *POSITION_COLUMNS)


class Consumer(StreamJob):
    """Consumes topic messages and writes each micro-batch immediately. Those without samples write no sample data.

    Message, noise, malformed-line and sample counts are reported in the query progress as the observed metric ``lines``.
    """

    def __init__(
        self,
        spark: SparkSession,
        stores: Stores,
        checkpoint: str,
        policy: ConsumerPolicy = ConsumerPolicy(),
    ):
        super().__init__(checkpoint)
        if policy.keep == "first" and policy.revise and not stores.can_withdraw:
            raise ValueError(
                "a remote store cannot take a sample back, so keep='first' needs revise=False"
            )
        self.stores = stores
        self.policy = policy
        self._hosts = ["host_id"] if policy.per_host else []
        self._ledger = BatchLedger(
            spark, f"{checkpoint}/choices", ["batch_id", *self._hosts]
        )
        self._stops = Quarantine(spark, f"{checkpoint}/stops")
        # Remote writes are visible immediately, so they must run sequentially to preserve ordering.
        self._overlapping = overlapping_writes if stores.can_withdraw else nullcontext
        stores.table.create_if_absent()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self.policy.read_lines(stream).observe(
            "lines", *map(F.expr, LINE_COUNT_EXPRS)
        )

    def write_step(self, micro_batch_df: DataFrame, label: str) -> None:
        with cached(
            micro_batch_df.withColumn("line", F.expr(f"if({IS_MALFORMED}, line, NULL)"))
        ) as lines:
            step = observed(lines, *_STEP_STATS_EXPRS)
            with (
                tune_for_small_step(lines)
                if step.n_messages < ROWS_WORTH_A_FILE
                else nullcontext()
            ):
                self.write_lines(
                    coalesce_by_row_count(lines, step.n_messages), label, step
                )

    def finish_merges(self) -> None:
        super().finish_merges()
        self.stores.table.publish()

    def batch_report(self) -> DataFrame:
        """Return the status of each batch: written, failed (with its first malformed line) or empty.

        Batches without a sample are included only when ``on_error='fail_batch'``.
        """
        if self.policy.keep != "first":
            raise ValueError("batches are recorded only for keep='first'")
        return self._ledger.read().select(
            "batch_id",
            *self._hosts,
            F.expr(
                f"CASE outcome WHEN '{VALID}' THEN 'written' WHEN '{NOISE}' THEN 'empty' ELSE 'failed' END status"
            ),
            *(
                F.expr(f"if(outcome = '{NOISE}', NULL, {column}) AS {column}")
                for column in POSITION_COLUMNS
            ),
            F.when(F.col("outcome") == VALID, row_key("ts")).alias("row_key"),
            F.expr(f"if({IS_MALFORMED}, outcome, NULL) AS reason"),
        )

    def write_lines(self, lines: DataFrame, label: str, step: Row) -> None:
        micro_batch_df = lines
        if step.first_bad_batch is not None and (
            self.policy.on_error == "stop" or self._stops.has(label)
        ):
            # Commit the batches before the first malformed line under a separate label, so a consumer
            # restarted with a different policy resumes from that line without writing duplicates.
            before_stop_df = lines.filter(f"batch_id < {step.first_bad_batch}")
            self._store(
                before_stop_df,
                f"{label}-before-stop",
                observed(before_stop_df, *_STEP_STATS_EXPRS),
            )
            lines = lines.filter(f"coalesce(batch_id >= {step.first_bad_batch}, true)")
            self._stops.add(
                label,
                get_rejected_lines(lines).orderBy("batch_id", *LINE_ORDER).limit(1),
            )
            step = observed(lines, *_STEP_STATS_EXPRS)
        if step.n_malformed and self.policy.on_error == "stop":
            require_well_formed(lines, "batch_id", *LINE_ORDER)
        with self._overlapping():
            if step.n_malformed:
                self.stores.quarantine.add(label, get_rejected_lines(lines))
            self._store(lines, label, step)
            self.record(micro_batch_df, label)
        if (
            step.n_samples
            and _batches(step)
            and isinstance(self.stores.index, DocumentIndex)
        ):
            days = {
                step.first_batch // BATCHES_PER_DAY,
                step.last_batch // BATCHES_PER_DAY,
            }
            self.stores.index.merge_small_files(f"{label}-merge", days)

    def record(self, lines: DataFrame, label: str) -> None:
        """Hook for appending to a micro-batch metadata table, written alongside the stores but committed after them."""

    def _store(self, lines: DataFrame, label: str, step: Row) -> None:
        if self.policy.keep == "all":
            if step.n_samples:
                self.stores.write(
                    label, get_valid_samples(lines), self.policy.per_host, step
                )
        elif _batches(step) and not self._ledger.has(label):
            candidate_filter = "batch_id IS NOT NULL"
            if self.policy.on_error != "fail_batch":
                candidate_filter += f" AND outcome = '{VALID}'"
            lines = lines.filter(candidate_filter).drop("line")
            with cached(
                self._ledger.changes(
                    lines, step.n_messages, _batches(step), self.policy.revise
                )
            ) as changes:
                self._store_changes(changes, label, step)

    def _store_changes(self, changes: DataFrame, label: str, step: Row) -> None:
        """Write ``changes``, committing the ledger last so that a retry before that commit computes the same changes."""
        change_stats = observed(changes, *_CHANGE_STATS_EXPRS)
        changes = coalesce_by_row_count(changes, change_stats.n_changes)
        samples = get_valid_samples(changes.drop("displaces"))
        with self._overlapping():
            if change_stats.n_displaced:
                self._store_revision(changes, samples, label, step, change_stats)
                return
            if change_stats.n_samples:
                self.stores.write(label, samples, self.policy.per_host, step)
            if change_stats.n_changes:
                self._ledger.add(
                    label, _repartition_for_daily_write(changes, step), _batches(step)
                )

    def _store_revision(
        self,
        changes: DataFrame,
        samples: DataFrame,
        label: str,
        step: Row,
        change_stats: Row,
    ) -> None:
        """Write ``changes``, retracting superseded samples from both stores and restoring the rows they overwrote."""
        retracted_df = broadcast_if_small(
            changes.filter("displaces IS NOT NULL").select("displaces.*"),
            change_stats.n_displaced,
        )
        # These writes run concurrently with the ledger lookup, but still commit after the table write.
        with published_last():
            self.stores.index.withdraw(
                f"{label}-withdrawal",
                retracted_df,
                change_stats.batch_days,
                _batches(change_stats),
            )
            if change_stats.n_samples:
                self.stores.index.append(
                    label, _repartition_for_daily_write(samples, step)
                )
            self._ledger.add(
                label, _repartition_for_daily_write(changes, step), _batches(step)
            )
        epoch_seconds = range(change_stats.first_second, change_stats.last_second + 1)
        if (
            restored_df := self._ledger.samples_under(
                retracted_df, change_stats.sample_days, epoch_seconds
            )
        ) is not None:
            samples = samples.unionByName(restored_df, allowMissingColumns=True)
        self.stores.table.upsert(
            label,
            *(
                _apply_host_keying(df, self.policy.per_host)
                for df in (samples, retracted_df)
            ),
        )
