"""Encode and decode the keyed table's rows, and query an exported history of cell versions.

A *row* holds a row key and a sample's 17 cells in wide format, one binary column per qualifier.
Data is stored and shuffled in this format. ``explode_cells`` converts it to one record per cell.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.cells import (
    decode_value,
    encode_value,
    row_key,
    parse_row_key_time,
    sortable_row_key,
)
from fleetgauge.functions.clock import MINUTE, utc_day_start, floor_timestamp
from fleetgauge.plans.picks import last_row_per_group
from fleetgauge.schema import (
    CELL_FAMILY,
    CELL_KEY,
    METRIC_COLUMNS,
    METRICS,
    QUALIFIERS,
    ROW_KEY,
)

# Sort columns that order a cell's versions from oldest to newest in an exported history.
VERSION_ORDER = ("written_ts", "put_id")


def encode_rows(samples: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Encode each sample as a timestamp-based row key and 17 cells, keeping ``passthrough_columns``."""
    cells = (encode_value(metric.column).alias(metric.qualifier) for metric in METRICS)
    return samples.select(*passthrough_columns, row_key("ts").alias("row_key"), *cells)


def decode_rows(rows: DataFrame) -> DataFrame:
    """Decode each row's cells into metrics, and add ``ts`` and ``n_metrics``.

    A metric is null if its cell is missing or not four bytes long. ``ts`` is null if the row key
    cannot be parsed as a timestamp.
    """
    metrics = {metric.column: decode_value(metric.qualifier) for metric in METRICS}
    n_metrics = F.expr(
        " + ".join(f"int(length({qualifier}) <=> 4)" for qualifier in QUALIFIERS)
    )
    return rows.withColumns(
        {**metrics, "ts": parse_row_key_time("row_key"), "n_metrics": n_metrics}
    ).drop(*QUALIFIERS)


def explode_cells(rows: DataFrame) -> DataFrame:
    """Explode rows into one record per non-null cell, with ``family``, ``qualifier`` and ``cell_value``."""
    return _explode_cells_with_position(rows).drop("_place")


def _explode_cells_with_position(rows: DataFrame) -> DataFrame:
    passthrough_columns = [
        column for column in rows.columns if column not in QUALIFIERS
    ]
    cells = rows.select(
        *passthrough_columns,
        F.posexplode(F.array(*QUALIFIERS)).alias("_place", "cell_value"),
    )
    qualifier = F.get(F.lit(list(QUALIFIERS)), "_place").alias("qualifier")
    return cells.filter("cell_value IS NOT NULL").select(
        *passthrough_columns,
        qualifier,
        "cell_value",
        F.lit(CELL_FAMILY).alias("family"),
        "_place",
    )


def explode_cells_with_origin(rows: DataFrame) -> DataFrame:
    """Explode upserted rows into cells and label each cell's ``origin``.

    Rows must include ``stored`` (the existing row for the key) and ``is_new`` (whether a sample wrote the row).
    ``origin`` is 'kept' if no sample wrote the cell, 'replaced' if it was overwritten, and 'inserted' otherwise.
    """
    existed_bitmask_sql = " | ".join(
        f"if(stored.{name} IS NULL, 0, {1 << bit})"
        for bit, name in enumerate(QUALIFIERS)
    )
    cells = _explode_cells_with_position(
        rows.selectExpr(
            *ROW_KEY, *QUALIFIERS, "is_new", f"{existed_bitmask_sql} AS existed"
        )
    )
    origin = F.expr(
        "if(is_new, if(getbit(existed, _place) = 1, 'replaced', 'inserted'), 'kept')"
    )
    return cells.withColumn("origin", origin).drop("is_new", "existed", "_place")


def is_metric_cell(columns: Sequence[str] = METRIC_COLUMNS) -> Column:
    """Return a predicate matching cells that hold one of the metrics in ``columns``."""
    qualifiers = [metric.qualifier for metric in METRICS if metric.column in columns]
    return (F.col("family") == CELL_FAMILY) & F.col("qualifier").isin(qualifiers)


def get_latest_cell_versions(history: DataFrame) -> DataFrame:
    """Return the latest version of each cell."""
    return last_row_per_group(history, CELL_KEY, VERSION_ORDER)


def get_latest_rows(history: DataFrame) -> DataFrame:
    """Pivot the latest version of each metric cell into rows. A row may combine cells from several writes."""
    version_columns_sql = ", ".join(VERSION_ORDER)
    return (
        history.filter(is_metric_cell())
        .groupBy(*ROW_KEY)
        .agg(
            *(
                F.expr(
                    f"max_by(cell_value, struct({version_columns_sql})) FILTER (WHERE qualifier = '{name}') AS {name}"
                )
                for name in QUALIFIERS
            )
        )
    )


def snapshot(history: DataFrame) -> DataFrame:
    """Return the latest version of each cell, with counts of its versions and distinct values."""
    per_value = (
        history.distinct()
        .groupBy(*CELL_KEY, "cell_value")
        .agg(
            F.expr("count(*) AS n_versions"),
            F.max(F.struct(*VERSION_ORDER)).alias("version"),
        )
    )
    return (
        per_value.groupBy(*CELL_KEY)
        .agg(
            F.expr(
                "max(struct(version.written_ts, version.put_id, cell_value)) AS latest"
            ),
            F.expr("sum(n_versions) AS n_versions"),
            F.expr("count(*) AS n_values"),
        )
        .select(*CELL_KEY, "latest.*", "n_versions", "n_values")
    )


def aggregate_metric_by_minute(
    history: DataFrame, column: str, start: date, end: date
) -> DataFrame:
    """Aggregate one metric per host and minute over the UTC date range [``start``, ``end``).

    Row keys do not sort chronologically, but keys in the same month share a prefix. The prefix
    filter is pushed down to the Parquet scan, and the exact range is then checked on the parsed key.
    """
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    prefixes = [f"{month // 12:04d}-{month % 12 + 1}-" for month in months]
    if len(prefixes) > 24:
        prefixes = sorted({prefix[:5] for prefix in prefixes})
    in_range = (
        history.filter(is_metric_cell([column]))
        .filter(
            " OR ".join(f"startswith(row_key, '{prefix}')" for prefix in prefixes)
            or "false"
        )
        .withColumn("ts", parse_row_key_time("row_key"))
        .filter(
            (F.col("ts") >= utc_day_start(start)) & (F.col("ts") < utc_day_start(end))
        )
        .select(
            "host_id", "ts", *VERSION_ORDER, decode_value("cell_value").alias("value")
        )
    )
    return (
        last_row_per_group(in_range, ["host_id", "ts"], VERSION_ORDER)
        .filter("value IS NOT NULL")
        .groupBy("host_id", floor_timestamp("ts", MINUTE).alias("minute_start"))
        .agg(
            F.expr("count(*) AS n_samples"),
            F.expr(f"min(value) AS min_{column}"),
            F.expr(f"avg(value) AS mean_{column}"),
            F.expr(f"max_by(value, ts) AS last_{column}"),
        )
    )


def migrate_row_keys(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Migrate cells to row keys that include the host and sort chronologically.

    Returns the latest cells under ``new_key``, merging keys with padded and unpadded months, and
    the versions whose key cannot be parsed as a timestamp.
    """
    parsed = history.withColumn(
        "ts", parse_row_key_time("row_key", allow_padded_month=True)
    )
    latest = last_row_per_group(
        parsed.filter("ts IS NOT NULL"),
        ["host_id", "ts", "family", "qualifier"],
        VERSION_ORDER,
    )
    migrated = latest.select(
        sortable_row_key("host_id", "ts").alias("new_key"),
        "family",
        "qualifier",
        F.col("row_key").alias("old_key"),
        "written_ts",
        "cell_value",
    )
    return migrated, parsed.filter("ts IS NULL").drop("ts")
