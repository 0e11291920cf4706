"""Helpers for building small test tables and comparing results."""

import io
import itertools
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.schema import METRIC_COLUMNS
from fleetgauge.sources.tables import SCHEMAS, table_path

START = datetime(2024, 9, 30, 23, 59, 0, tzinfo=UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def line(ts: datetime, **metrics: int) -> str:
    """Build a collector line, defaulting unspecified metrics to zero."""
    return " ".join(
        [
            *(str(metrics.get(column, 0)) for column in METRIC_COLUMNS),
            f"{ts:%Y-%m-%d %H:%M:%S}",
        ]
    )


def make_message(
    offset: int,
    arrival_seconds: float,
    payload: str | bytes | None,
    host_id: int | None = 1,
    partition: int = 0,
) -> dict:
    return {
        "topic": "vmstat",
        "src_partition": partition,
        "src_offset": offset,
        "arrival_ts": at(arrival_seconds),
        "timestamp_type": 1,
        "host_id": host_id,
        "msg_value": payload.encode() if isinstance(payload, str) else payload,
    }


def sample(sample_id: int, host_id: int | None, ts: datetime, **overrides) -> dict:
    return {
        "sample_id": sample_id,
        "host_id": host_id,
        "ts": ts,
        "arrival_ts": ts,
        **dict.fromkeys(METRIC_COLUMNS, 0),
        **overrides,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    fields = (column.split() for column in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]),
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_file(
    directory: Path, file_name: str, table_name: str, rows: Iterable[dict]
) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so that a running stream never reads a partial file.
    pq.write_table(make_arrow_table(table_name, rows), directory / "_unfinished")
    (directory / "_unfinished").rename(directory / f"{file_name}.parquet")


def write_tables(data_dir: Path, n_files: int = 1, **tables: Sequence[dict]) -> str:
    """Write every table to ``data_dir``, split round-robin across ``n_files`` files. Omitted tables are empty."""
    for name in SCHEMAS:
        for file_index in range(n_files):
            write_file(
                data_dir / f"{name}.parquet",
                f"part-{file_index}",
                name,
                tables.get(name, [])[file_index::n_files],
            )
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        connection.execute("SET TimeZone = 'UTC'")
        return connection.sql(sql).to_arrow_table()


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts with timestamps in UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(utc_fields)).to_pylist()


def _normalize_rows(data: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Return rows as dicts with timestamps in epoch microseconds, since ``datetime`` cannot go past the year 9999."""
    if isinstance(data, list):
        data = pa.Table.from_pylist(data)
    table = data.toArrow() if isinstance(data, DataFrame) else data
    normalized_fields = [
        field.with_type(pa.int64()) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    return table.cast(pa.schema(normalized_fields)).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual_rows = _normalize_rows(actual)
    expected_rows = _normalize_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    if not actual_rows:
        return
    assert list(actual_rows[0]) == list(expected_rows[0])
    non_float_columns = [
        name
        for name in actual_rows[0]
        if not any(
            isinstance(row[name], float) for row in (*actual_rows, *expected_rows)
        )
    ]

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(
            rows,
            key=lambda row: [
                (row[name] is not None, row[name]) for name in non_float_columns
            ],
        )

    for actual_row, expected_row in zip(
        sort_rows(actual_rows), sort_rows(expected_rows)
    ):
        if actual_row != expected_row:
            assert all(
                _is_close(actual_row[name], expected_row[name]) for name in actual_row
            ), f"got {actual_row}\nwanted {expected_row}"


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
    return a == b


def series_by_host(data_dir: str) -> dict[int, list[dict]]:
    """Return each non-null host's deduplicated readings in time order, computed independently of the code under test."""
    latest_by_key = {}
    for row in sorted(
        collect_records(query_duckdb(data_dir, "FROM machine_samples")),
        key=lambda row: row["sample_id"],
    ):
        latest_by_key[row["host_id"], row["ts"]] = row
    series: dict[int, list[dict]] = {}
    for row in sorted(latest_by_key.values(), key=lambda row: row["ts"]):
        if row["host_id"] is not None:
            series.setdefault(row["host_id"], []).append(row)
    return series


def fail_once(monkeypatch, target, method_name: str, after: int = 0) -> None:
    """Patch a method to succeed ``after`` times, raise once, and then behave normally again."""
    call_counter = itertools.count()
    original_method = getattr(target, method_name)

    def failing_method(*args, **kwargs):
        if next(call_counter) < after:
            return original_method(*args, **kwargs)
        setattr(target, method_name, original_method)
        raise RuntimeError("crash made up by the test")

    monkeypatch.setattr(target, method_name, failing_method)


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid content so that any attempt to read them fails."""
    files = list(files)
    assert files
    for path in files:
        path.write_bytes(b"damaged")


def read_files_recursively(directory: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which lists pushed filters in full."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
