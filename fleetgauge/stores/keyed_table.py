"""The keyed table: one row key per second and 17 binary cells per sample, with last-write-wins semantics."""

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.operators import cells
from fleetgauge.operators.series import deduplicate_skewed_days
from fleetgauge.plans.picks import last_row_per_group
from fleetgauge.plans.scratch import cached
from fleetgauge.plans.shaping import count_if_large, repartition_by_row_count
from fleetgauge.schema import LINE_ORDER, POSITION_COLUMNS
from fleetgauge.stores.change_log import ChangeLog
from fleetgauge.stores.snapshot import ROW_SCHEMA, Snapshot, build_join_key
from fleetgauge.stores.table import Part, Table, conform_to_schema

# Columns that order writes. They are null for rows from the initial load.
WRITE_ORDER = ("batch_id", *LINE_ORDER)

_CELL_SCHEMA = (
    "host_id BIGINT, row_key STRING, family STRING, qualifier STRING, cell_value BINARY"
)
# Upserts between compactions. With two-second micro-batches, a catalog table is compacted about once a minute.
_MERGE_NAMED_EVERY = 32
_MERGE_UNNAMED_EVERY = 1024


def get_latest_writes(samples: DataFrame) -> DataFrame:
    """Return the latest sample for each host and row key."""
    return last_row_per_group(samples, ["host_id", "ts"], WRITE_ORDER)


def prepare_large_upsert(samples: DataFrame, per_host: bool = True) -> DataFrame:
    """Repartition stored or cached ``samples`` so ``get_latest_writes`` gives the same result with bounded task sizes.

    Without this, each task sorts its entire input, and a fixed number of tasks then sort everything again.
    """
    # Spark drops a constant host from the window's partition keys, so including it here would add a shuffle.
    partition_keys = ["host_id", "ts"] if per_host else ["ts"]
    return repartition_by_row_count(
        *deduplicate_skewed_days(samples, WRITE_ORDER), *partition_keys
    )


class MergeOnReadTable:
    """One row of cells per host and row key, stored as a ``Snapshot`` plus a log of unmerged changes.

    Reads shuffle only the changes. Compaction is idempotent and rewrites only the affected
    snapshot files.
    """

    def __init__(
        self, spark: SparkSession, path: str, table_name: str | None, merge_every: int
    ):
        self.snapshot = Snapshot(spark, f"{path}/snapshot", table_name)
        self._log = ChangeLog(spark, f"{path}/rows")
        self._merge_every = merge_every
        self.schema = StructType.fromDDL(ROW_SCHEMA)
        self.folder = self._log.folder

    def add(self, label: str, changes: DataFrame) -> None:
        """Append ``changes`` to the log: at most one new row per key, plus any withdrawals of earlier rows."""
        should_compact = (self._log.n_writes() + 1) % self._merge_every == 0
        self._log.add(label, changes)
        if should_compact:
            self.compact()

    def is_untouched(self) -> bool:
        return not self._log.n_writes() and self.snapshot.is_untouched()

    def read(self) -> DataFrame:
        """Return the current rows, including unmerged changes."""
        parts = self._log.parts()
        if self.snapshot.exists():
            df = self.read_with_earlier() if parts else self.snapshot.read()
        elif self._log.n_writes() > 1:
            df = _compute_net_changes(self._log, parts).filter("is_live")
        else:
            df = self._log.read(parts).filter("NOT is_withdrawal")
        return df.select(*self.schema.names)

    def count_if_large(self) -> int | None:
        """Return an upper bound on the row count of ``read`` without merging changes, or None for a small table."""
        parts = self._log.parts()
        n_log_rows = count_if_large(
            self._log.read(parts), self._log.counts(parts).n_rows
        )
        n_snapshot_rows = (
            count_if_large(self.snapshot.read()) if self.snapshot.exists() else None
        )
        return (n_log_rows or 0) + (n_snapshot_rows or 0) or None

    def read_with_earlier(self) -> DataFrame:
        """Return the current rows, each with its matching snapshot row as ``stored`` and an ``is_new`` flag."""
        # Read the log first: if a compaction finishes in between, its changes are reapplied rather than missed.
        changes = _compute_net_changes(self._log, self._log.parts())
        return self._apply(self.snapshot.read(), changes)

    def compact(self) -> None:
        """Merge the change log into the snapshot, either immediately or after the current micro-batch."""
        self._log.hand_over(self._merge)

    def superseded(self) -> list[str]:
        """Return the paths that the table no longer uses."""
        return [*self._log.superseded(), *self.snapshot.superseded()]

    def _merge(self, parts: Sequence[Part]) -> None:
        changes = _compute_net_changes(self._log, parts)
        # An empty snapshot needs no key lookup, so the changes are read only once and need no caching.
        with nullcontext() if self.snapshot.is_empty() else cached(changes):
            files = self.snapshot.files_to_rewrite(changes)
            snapshot_df = self.snapshot.read(files)
            if files:
                merged_df = self._apply(snapshot_df, changes).drop("stored", "is_new")
            else:
                # There are no rows to join with. The union only carries over externally added columns.
                merged_df = (
                    changes.filter("is_live")
                    .select(*self.schema.names)
                    .unionByName(snapshot_df, allowMissingColumns=True)
                )
            self.snapshot.replace(files, merged_df)

    def _apply(self, snapshot_df: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply ``changes`` to the snapshot rows, preserving the values of externally added columns."""

        def build_struct_sql(alias: str, columns: tuple[str, ...]) -> str:
            return f"struct({', '.join(f'{alias}.{column} AS {column}' for column in columns)})"

        join_sides = snapshot_df.selectExpr(
            "key", "struct(*) AS stored"
        ), changes.selectExpr("key", "struct(*) AS change")
        stored_is_live = f"stored IS NOT NULL AND array_contains(change.withdrawn, {build_struct_sql('stored', POSITION_COLUMNS)}) IS NOT TRUE"
        change_is_latest = f"{build_struct_sql('change', WRITE_ORDER)} >= {build_struct_sql('stored', WRITE_ORDER)}"
        return (
            join_sides[0]
            .join(self.snapshot.align(join_sides[1]), "key", "full")
            .selectExpr(
                "*",
                f"{stored_is_live} AS stands",
                f"change.is_live <=> true AND (NOT stands OR {change_is_latest}) AS is_new",
            )
            .filter("stands OR is_new")
            .selectExpr(
                *(
                    f"if(is_new, change.{name}, stored.{name}) AS {name}"
                    for name in self.schema.names
                ),
                *(
                    f"stored.`{name}`"
                    for name in snapshot_df.columns
                    if name not in ("key", *self.schema.names)
                ),
                "stored",
                "is_new",
            )
        )


def _compute_net_changes(log: ChangeLog, parts: Sequence[Part]) -> DataFrame:
    """Return one row per ``key`` with its ``withdrawn`` positions, preferring the latest row where ``is_live``."""
    log_df = log.read(parts)
    counts = log.counts(parts)
    keyed_df = repartition_by_row_count(
        log_df.select("*", build_join_key()),
        count_if_large(log_df, counts.n_rows),
        "key",
    )
    if counts.n_withdrawals == 0:
        return last_row_per_group(keyed_df, ["key"], WRITE_ORDER).selectExpr(
            "*", "array() AS withdrawn", "true AS is_live"
        )
    position_sql = f"struct({', '.join(POSITION_COLUMNS)})"
    withdrawn_positions = F.expr(
        f"collect_set(if(is_withdrawal, {position_sql}, NULL))"
    ).over(Window.partitionBy("key"))
    with_withdrawn_df = keyed_df.withColumn("withdrawn", withdrawn_positions)
    flagged_df = with_withdrawn_df.selectExpr(
        "*", f"NOT array_contains(withdrawn, {position_sql}) AS is_live"
    )
    return last_row_per_group(flagged_df, ["key"], ["is_live", *WRITE_ORDER])


class KeyedTable:
    """A table of cells keyed by host, row key, column family and qualifier.

    Each sample writes all 17 metric cells for its key, so they are stored together in ``rows``. Cells with
    other families or qualifiers, which an imported table may contain, are stored in ``other_cells``.

    The cost of an upsert depends only on the rows it writes. Versions are ordered by topic position
    rather than write time, so retries and late micro-batches cannot revert a cell to an older value.

    If ``table_name`` is given, the rows are exposed under that name in the Spark catalog. The catalog
    table is updated by ``publish`` and after every ``merge_every`` upserts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_name: str | None = None,
        merge_every: int | None = None,
    ):
        self._is_named = table_name is not None
        merge_every = merge_every or (
            _MERGE_NAMED_EVERY if self._is_named else _MERGE_UNNAMED_EVERY
        )
        self.rows = MergeOnReadTable(spark, path, table_name, merge_every)
        self.other_cells = Table(spark, f"{path}/other_cells", _CELL_SCHEMA)

    def create_if_absent(self, history: DataFrame | None = None) -> None:
        """Create the table, either empty or from a ``history`` of cell versions. An existing table is left unchanged."""
        if self._is_named or self.rows.snapshot.exists():
            self.rows.snapshot.open_for_writing()
        if history is not None and self.rows.is_untouched():
            self.other_cells.add(
                "initial",
                cells.get_latest_cell_versions(history.filter(~cells.is_metric_cell())),
            )
            self.rows.snapshot.load(
                conform_to_schema(cells.get_latest_rows(history), self.rows.schema)
            )
        self.rows.folder.make_folder()

    def upsert(
        self, label: str, samples: DataFrame, withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert each sample's cells, keyed by ``host_id`` and the row key derived from ``ts``.

        The same write deletes the cells of the ``withdrawn`` samples. Any samples that those had
        overwritten must be included in ``samples`` again.
        """
        changes = get_latest_writes(samples).withColumn("is_withdrawal", F.lit(False))
        if withdrawn is not None:
            changes = changes.unionByName(
                withdrawn.withColumn("is_withdrawal", F.lit(True)),
                allowMissingColumns=True,
            )
        self.rows.add(
            label,
            cells.encode_rows(changes, ["host_id", *WRITE_ORDER, "is_withdrawal"]),
        )

    def publish(self) -> None:
        """Make all upserts so far visible to readers of the catalog table."""
        if self._is_named:
            self.rows.compact()

    def read(self) -> DataFrame:
        """Return the current version of every cell."""
        return cells.explode_cells(self.rows.read()).unionByName(
            self.other_cells.read(), allowMissingColumns=True
        )

    def read_with_origin(self) -> DataFrame:
        """Return the current cells with their ``origin`` since the last compaction: kept, replaced or inserted."""
        other_cells_df = self.other_cells.read().withColumn("origin", F.lit("kept"))
        return cells.explode_cells_with_origin(
            self.rows.read_with_earlier()
        ).unionByName(other_cells_df)
