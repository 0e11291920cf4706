"""Jobs that load, maintain and read the keyed table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.cells import encode_value, row_key, sortable_row_key
from fleetgauge.jobs._inputs import read_metric_messages, workspace
from fleetgauge.operators import cells
from fleetgauge.operators.batching import assign_batches
from fleetgauge.operators.parsing import parse_messages
from fleetgauge.schema import CELL_KEY, CELLS_DDL, METRIC_COLUMNS, ROW_KEY
from fleetgauge.sources.tables import SCHEMAS, read_table
from fleetgauge.stores.keyed_table import KeyedTable
from fleetgauge.stores.table import Table, new_write_label

_VALUE_HEX_EXPR = "hex(cell_value) AS value_hex"


def unpivot_cells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bulk-load the sample archive in the keyed table's layout: 17 binary cells per sample."""
    schema = f"sample_id BIGINT, host_id BIGINT, row_key STRING, {CELLS_DDL}"
    table = Table(spark, f"{workspace(spark, work_dir)}/cells", schema)
    stored_df = table.refresh(
        cells.encode_rows(
            _read_distinct_samples(spark, data_dir), ["sample_id", "host_id"]
        )
    )
    return cells.explode_cells(stored_df).selectExpr(
        "sample_id", "qualifier", *ROW_KEY, "family", _VALUE_HEX_EXPR
    )


def ensure_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Create the keyed table in the catalog from the exported cells if it does not exist, and return its contents."""
    return (
        _restore_table(spark, data_dir, work_dir, name)
        .read()
        .selectExpr(*CELL_KEY, _VALUE_HEX_EXPR)
    )


def upsert_cells(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the topic's samples into an existing table and return each cell with its origin."""
    table = _restore_table(spark, data_dir, work_dir)
    table.rows.compact()
    table.upsert(
        new_write_label(),
        parse_messages(assign_batches(read_metric_messages(spark, data_dir))),
    )
    return table.read_with_origin().selectExpr(*CELL_KEY, _VALUE_HEX_EXPR, "origin")


def compact_keyed_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the table's history into a snapshot with the latest version of each cell."""
    schema = f"{SCHEMAS['stored_cells']}, n_versions BIGINT, n_values BIGINT"
    table = Table(spark, f"{workspace(spark, work_dir)}/snapshot", schema)
    stored_df = table.refresh(
        cells.snapshot(read_table(spark, data_dir, "stored_cells"))
    )
    return stored_df.selectExpr(
        *CELL_KEY, "put_id", "written_ts", _VALUE_HEX_EXPR, "n_versions", "n_values"
    )


def read_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table as typed samples, with one wide row per host and row key."""
    rows = cells.get_latest_rows(read_table(spark, data_dir, "stored_cells"))
    return cells.decode_rows(rows).select(*ROW_KEY, "ts", *METRIC_COLUMNS, "n_metrics")


def scan_keyed_table_by_time(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 9, 1),
    end: date = date(2025, 1, 1),
) -> DataFrame:
    """Aggregate each host's free memory by minute from ``start`` up to ``end``."""
    return cells.aggregate_metric_by_minute(
        read_table(spark, data_dir, "stored_cells"), "mem_free", start, end
    )


def rekey_keyed_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Copy the table to time-sortable row keys that include the host, quarantining cells that cannot be migrated."""
    work = workspace(spark, work_dir)
    migrated_df, rejected_df = cells.migrate_row_keys(
        read_table(spark, data_dir, "stored_cells")
    )
    Table(spark, f"{work}/unmovable", SCHEMAS["stored_cells"]).refresh(rejected_df)
    schema = "new_key STRING, family STRING, qualifier STRING, old_key STRING, written_ts TIMESTAMP, cell_value BINARY"
    stored_df = Table(spark, f"{work}/rekeyed", schema).refresh(migrated_df)
    return stored_df.selectExpr(*stored_df.columns[:-1], _VALUE_HEX_EXPR)


def format_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived sample's row key and the sortable key it would have after migration."""
    samples = (
        read_table(spark, data_dir, "machine_samples")
        .select("sample_id", "host_id", "ts")
        .distinct()
    )
    return samples.withColumns(
        {"row_key": row_key("ts"), "sortable_key": sortable_row_key("host_id", "ts")}
    )


def encode_cell_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each archived sample's metrics as four-byte cell values and return them in hexadecimal."""
    encoded_columns = (
        F.hex(encode_value(column)).alias(column) for column in METRIC_COLUMNS
    )
    return _read_distinct_samples(spark, data_dir).select("sample_id", *encoded_columns)


def _read_distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "machine_samples").drop("arrival_ts").distinct()


def _restore_table(
    spark: SparkSession, data_dir: str, work_dir: str | None, name: str | None = None
) -> KeyedTable:
    table = KeyedTable(spark, f"{workspace(spark, work_dir)}/table", name)
    table.create_if_absent(read_table(spark, data_dir, "stored_cells"))
    return table
