"""Snapshot of the keyed table, stored as a regular table in the Spark catalog.

The table is partitioned by the month of the row key, and bucketed and sorted by ``key``. Joins on that
key therefore shuffle only the other side, and keys are clustered by time within each month.
"""

import hashlib
import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.filesystem import Location
from fleetgauge.schema import CELLS_DDL, LINE_ORDER_DDL
from fleetgauge.stores.open_folder import (
    RELATIVE_PATH_EXPR,
    PartitionedFolder,
    StagedWrite,
)
from fleetgauge.stores.table import FORMAT_OPTIONS, new_write_label

BUCKETS_SETTING = "spark.fleetgauge.tableBuckets"
ROW_SCHEMA = (
    f"host_id BIGINT, row_key STRING, {CELLS_DDL}, batch_id BIGINT, {LINE_ORDER_DDL}"
)

_FOLDER_PREFIX = "buckets-"
_MONTH_EXPR = r"coalesce(regexp_substr(row_key, '^[0-9]{4}-[0-9][0-9]?(?=-)'), 'other')"
# Caps the rows rewritten for a single change. A file at this limit is larger than _FULL_FILE_BYTES.
_ROWS_PER_FILE = 4_000_000
_FULL_FILE_BYTES = 16 << 20


def build_join_key() -> Column:
    """Combine the row key and host into a single non-null join key, as required for a shuffle-free join."""
    return F.expr("concat_ws('|', row_key, coalesce(string(host_id), '')) AS key")


class Snapshot:
    """Catalog table ``name``, stored under ``path`` unless it is already registered at another location.

    The default name is derived from the path. The bucket count is encoded in the directory name,
    so a session with a separate catalog can register the same table.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self._spark = spark
        self._home = Location(spark, path)
        self.name = (
            name
            or f"keyed_rows_{hashlib.sha256(self._home.path.encode()).hexdigest()[:16]}"
        )

    def exists(self) -> bool:
        return bool(self._home.names()) or self._spark.catalog.tableExists(self.name)

    def ensure(self) -> None:
        """Create the table if missing. An existing table keeps its data, schema and location, and is not validated."""
        if not self._spark.catalog.tableExists(self.name):
            num_buckets = self._spark.conf.get(
                BUCKETS_SETTING, str(self._spark.sparkContext.defaultParallelism)
            )
            (folder,) = [
                name
                for name in self._home.names()
                if name[len(_FOLDER_PREFIX) :].isdigit()
            ] or [_FOLDER_PREFIX + num_buckets]
            (self._home / folder).make_folder()
            self._spark.sql(f"""
                CREATE TABLE IF NOT EXISTS {self.name} ({ROW_SCHEMA}, key STRING, month STRING) USING parquet
                PARTITIONED BY (month) CLUSTERED BY (key) SORTED BY (key) INTO {folder[len(_FOLDER_PREFIX) :]} BUCKETS
                LOCATION {_quote_sql_string((self._home / folder).uri())}
            """)
        self._show_files()

    def open_for_writing(self) -> None:
        """Create the table if missing and complete any interrupted write."""
        self.ensure()
        if self._files.recover():
            self._show_files()

    def is_empty(self) -> bool:
        """Return whether the table has no partitions. Runs recovery, so only the writer should call it."""
        self.open_for_writing()
        return not self._files.partitions()

    def is_untouched(self) -> bool:
        """Return whether the table is empty and has never had an initial load."""
        return self.is_empty() and not self._files.has("initial")

    def load(self, df: DataFrame) -> None:
        """Perform the initial load of the table."""
        self._write("initial", df)

    def read(self, files: Sequence[str] | None = None) -> DataFrame:
        """Read the table, including the ``key`` column, optionally restricted to ``files``."""
        self.ensure()
        df = self._spark.table(self.name)
        if files is not None:
            df = df.filter(
                f"{RELATIVE_PATH_EXPR} IN ({', '.join(map(_quote_sql_string, files))})"
                if files
                else "false"
            )
        return df.drop("month")

    def align(self, df: DataFrame) -> DataFrame:
        """Repartition by ``key`` to match the table's buckets. Otherwise Spark may shuffle the table instead."""
        return df.repartition(self._described["num_buckets"], "key")

    def files_to_rewrite(self, changes: DataFrame) -> list[str]:
        """Return the files containing any ``key`` in ``changes``, plus small files worth compacting with them.

        Only the key column is scanned, limited to each month's range of changed keys.
        """
        self.open_for_writing()
        if not (existing_partitions := self._files.partitions()):
            return []
        key_ranges = (
            changes.groupBy(F.expr(_MONTH_EXPR))
            .agg(F.min("key"), F.max("key"))
            .collect()
        )
        if not (
            key_ranges := [
                key_range
                for key_range in key_ranges
                if f"month={key_range[0]}" in existing_partitions
            ]
        ):
            return []
        pruned_df = self._spark.table(self.name).filter(
            F.col("month").isin([month for month, *_ in key_ranges])
        )
        pruned_df = pruned_df.filter(
            " OR ".join(
                f"key BETWEEN {_quote_sql_string(min_key)} AND {_quote_sql_string(max_key)}"
                for _, min_key, max_key in key_ranges
            )
        )
        matched_df = pruned_df.selectExpr("key", f"{RELATIVE_PATH_EXPR} AS file").join(
            self.align(changes.select("key")), "key", "left_semi"
        )
        small_files_df = self._crowded(
            [f"{self._files.location.path}/month={month}" for month, *_ in key_ranges]
        )
        return [
            row.file
            for row in matched_df.select("file")
            .union(small_files_df)
            .distinct()
            .collect()
        ]

    def replace(self, files: Sequence[str], df: DataFrame) -> None:
        """Replace the rows stored in ``files`` with ``df``."""
        self._write(new_write_label(), df, files)

    def superseded(self) -> list[str]:
        if not self.exists():
            return []
        self.ensure()
        return self._files.superseded()

    @cached_property
    def _described(self) -> dict:
        return json.loads(
            self._spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[0]
        )

    @cached_property
    def _files(self) -> PartitionedFolder:
        return PartitionedFolder(self._spark, self._described["location"])

    def _crowded(self, partition_paths: Sequence[str]) -> DataFrame:
        """Select the small files to compact in each bucket.

        Files are taken in ascending size order, up to the last one that is at most twice the combined
        size of those before it. This limits write amplification: a row is rewritten only a logarithmic
        number of times before it ends up in a full-size file.
        """
        listing_df = self._spark.read.load(list(partition_paths), "binaryFile").filter(
            f"length < {_FULL_FILE_BYTES}"
        )
        files_df = listing_df.selectExpr(
            f"{RELATIVE_PATH_EXPR} AS file",
            "regexp_replace(file, '/.*_|[.].*', '/') AS bucket",
            "length",
        )
        bucket_window = Window.partitionBy("bucket")
        preceding_bytes = F.sum("length").over(
            bucket_window.orderBy("length", "file")
        ) - F.col("length")
        size_threshold = F.max(F.expr("if(length <= 2 * smaller, length, NULL)")).over(
            bucket_window
        )
        return (
            files_df.withColumn("smaller", preceding_bytes)
            .withColumn("most", size_threshold)
            .filter("length <= most")
            .select("file")
        )

    def _write(
        self, label: str, df: DataFrame, replaced_files: Sequence[str] = ()
    ) -> None:
        # Spark only supports bucketed writes to tables, so temporarily register the staging directory as one.
        staging_dir = self._files.new_staging()
        staging_table = f"{self.name}_{new_write_label()}"
        bucketed_df = self.align(
            df.withColumns({"key": build_join_key(), "month": F.expr(_MONTH_EXPR)})
        )
        writer = bucketed_df.write.options(
            **FORMAT_OPTIONS["parquet"], maxRecordsPerFile=_ROWS_PER_FILE
        )
        try:
            writer.bucketBy(self._described["num_buckets"], "key").sortBy(
                "key"
            ).saveAsTable(
                staging_table, "parquet", partitionBy="month", path=staging_dir.uri()
            )
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
        self._files.publish(label, StagedWrite(staging_dir, replaces=replaced_files))
        self._show_files()

    def _show_files(self) -> None:
        """Register new partitions in the catalog and refresh this session's cached file listing."""
        months = [
            name.removeprefix("month=")
            for name in self._files.partitions()
            if name.startswith("month=")
        ]
        if months:
            partition_specs = " ".join(
                f"PARTITION (month = {_quote_sql_string(month)})" for month in months
            )
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )
        self._spark.catalog.refreshTable(self.name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
