"""The document index: plain or gzipped JSON Lines files, partitioned by arrival day.

Each file name starts with the minimum and maximum batch ID of its write. Withdrawing a document
rewrites the file that contains it, and these ranges allow skipping the other files in the partition.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from datetime import date, timedelta
from functools import partial
from posixpath import dirname

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.clock import DAY
from fleetgauge.functions.documents import DISPLAY_TIME_FORMAT, document, document_id
from fleetgauge.operators.parsing import parse_messages
from fleetgauge.plans.shaping import (
    ROWS_WORTH_A_FILE,
    repartition_for_write,
    repartition_small_input,
)
from fleetgauge.schema import (
    BATCH_SECONDS,
    METRICS_DDL,
    METRICS_TOPIC,
    POSITION_COLUMNS,
)
from fleetgauge.stores.open_folder import (
    RELATIVE_PATH_EXPR,
    PartitionedFolder,
    StagedWrite,
)
from fleetgauge.stores.overlap import stage_and_publish
from fleetgauge.stores.table import FORMAT_OPTIONS, GZIP_OPTIONS, conform_to_schema

# The document body is stored as a string so that even malformed documents are preserved verbatim.
# The other fields record its lineage, where known.
_SCHEMA = """
    doc_id STRING, host_id BIGINT, doc STRING, ts TIMESTAMP, indexed_ts TIMESTAMP, arrival_ts TIMESTAMP,
    batch_id BIGINT, src_partition INT, src_offset BIGINT, capture_id BIGINT, line_no BIGINT, recovered BOOLEAN
"""
_EPOCH = date(1970, 1, 1)
_MAX_EPOCH_DAY = (date.max - _EPOCH).days
_ARRIVAL_SECONDS_EXPR = f"coalesce(batch_id * {BATCH_SECONDS}, unix_seconds(coalesce(arrival_ts, indexed_ts, ts)))"
_DAY = f"date_from_unix_date(int(least(greatest({_ARRIVAL_SECONDS_EXPR} DIV {DAY}, 0), {_MAX_EPOCH_DAY}))) AS day"
# Number of small files in a day partition that triggers compaction. Each document is compacted at most once.
_SMALL_FILES = 64


class DocumentIndex:
    """An index with one document per sample, created on first use. Identical samples are not deduplicated.

    Writes are idempotent per label. ``gzipped`` controls the compression of new files;
    both plain and gzipped files are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topic: str = METRICS_TOPIC,
        time_format: str = DISPLAY_TIME_FORMAT,
        gzipped: bool = False,
    ):
        self._spark = spark
        self._files = PartitionedFolder(spark, path)
        self._schema = StructType.fromDDL(_SCHEMA)
        self._with_metrics = StructType.fromDDL(f"{_SCHEMA}, {METRICS_DDL}")
        self._write_options = {
            **FORMAT_OPTIONS["json"],
            **(GZIP_OPTIONS if gzipped else {}),
        }
        self._topic = topic
        self._time_format = time_format
        self.folder = self._files.location

    def read(self, label: str | None = None) -> DataFrame:
        """Read all documents, or only those from the write ``label`` whose files have not been rewritten.

        Returns an empty DataFrame if the index does not exist.
        """
        if not self.folder.exists():
            return conform_to_schema(self._spark.range(0), self._schema)
        return self._load(
            [""],
            recursiveFileLookup="true",
            pathGlobFilter=f"*_{label}_*" if label else "*",
        )

    def read_days_of(self, messages: DataFrame) -> DataFrame:
        """Read the partitions for the days on which ``messages`` arrived. Intended for the index's writer only."""
        days = (
            self._with_day(messages).selectExpr("unix_date(day)").distinct().collect()
        )
        return self._load(self._files_of(day for (day,) in days))

    def append(self, label: str, samples: DataFrame) -> None:
        """Append a micro-batch of samples without a shuffle. Each task writes one file per day."""
        self._write(
            label, lambda: self._stage(label, self._rendered(self._filed(samples)))
        )

    def append_unseen(self, label: str, messages: DataFrame) -> None:
        """Append samples from messages that are not yet indexed, reading only the matching day partitions."""
        indexed_ids_df = self.read_days_of(messages).select("doc_id")
        unindexed_df = self._filed(
            parse_messages(repartition_small_input(messages))
        ).join(indexed_ids_df, "doc_id", "left_anti")
        self._write(
            label,
            lambda: self._stage(
                label,
                self._rendered(
                    repartition_for_write(unindexed_df.drop("doc_id"), "day")
                ),
            ),
        )

    def add(self, label: str, documents: DataFrame) -> None:
        """Append already rendered documents, which may span any number of days."""
        self._write(
            label,
            lambda: self._stage(
                label, repartition_for_write(self._with_day(documents), "day")
            ),
        )

    def withdraw(
        self,
        label: str,
        messages: DataFrame,
        epoch_days: Iterable[int],
        batch_range: range,
    ) -> None:
        """Delete the documents for ``messages`` by rewriting the files that contain them.

        All documents must fall within ``batch_range``, with at least one in each of ``epoch_days``.
        A day with a single candidate file is therefore rewritten without scanning for matches first.
        """
        candidate_files = [
            file
            for file in self._files_of(epoch_days)
            if _may_contain_batches(file, batch_range)
        ]
        file_counts_by_day = Counter(map(dirname, candidate_files))

        def stage_rewrite() -> StagedWrite:
            files_to_rewrite = [
                file
                for file in candidate_files
                if file_counts_by_day[dirname(file)] == 1
            ]
            if files_to_scan := [
                file
                for file in candidate_files
                if file_counts_by_day[dirname(file)] > 1
            ]:
                positions_df = self._load(
                    files_to_scan, messages.sparkSession
                ).selectExpr(*POSITION_COLUMNS, f"{RELATIVE_PATH_EXPR} AS file")
                matched_files_df = (
                    positions_df.join(messages, list(POSITION_COLUMNS), "left_semi")
                    .select("file")
                    .distinct()
                )
                files_to_rewrite += [row.file for row in matched_files_df.collect()]
            retained_df = self._load(files_to_rewrite, messages.sparkSession).join(
                messages, list(POSITION_COLUMNS), "left_anti"
            )
            return self._stage(label, self._with_day(retained_df), files_to_rewrite)

        if candidate_files:
            self._write(label, stage_rewrite)

    def merge_small_files(self, label: str, epoch_days: Iterable[int]) -> None:
        """Compact the small files in each of ``epoch_days`` that has at least ``_SMALL_FILES`` of them."""
        for day in epoch_days:
            small_files = [
                file for file in self._files_of([day]) if file.split("_")[2] == "small"
            ]
            if len(small_files) >= _SMALL_FILES:
                compacted_df = self._with_day(self._load(small_files)).hint("rebalance")
                self._write(
                    f"{label}-{day}",
                    partial(self._stage, label, compacted_df, small_files, "merged"),
                )

    def superseded(self) -> list[str]:
        """Return the paths that the index no longer uses."""
        return self._files.superseded()

    def _write(self, label: str, stage_fn: Callable[[], StagedWrite]) -> None:
        if not self._files.has(label):
            stage_and_publish(
                self._spark, stage_fn, partial(self._files.publish, label)
            )

    def _stage(
        self,
        label: str,
        documents: DataFrame,
        replaced_files: Sequence[str] = (),
        file_kind: str | None = None,
    ) -> StagedWrite:
        staging_dir = self._files.new_staging()
        observation = Observation()
        stats_exprs = map(
            F.expr, ("count(*) AS n", "min(batch_id) AS low", "max(batch_id) AS high")
        )
        documents.observe(observation, *stats_exprs).write.options(
            **self._write_options
        ).partitionBy("day").json(staging_dir.path)
        n_documents, min_batch_id, max_batch_id = (
            observation.get.get(name) or 0 for name in ("n", "low", "high")
        )
        file_kind = file_kind or (
            "small" if n_documents < ROWS_WORTH_A_FILE else "large"
        )
        return StagedWrite(
            staging_dir,
            f"{min_batch_id}_{max_batch_id}_{file_kind}_{label}_",
            replaced_files,
        )

    def _files_of(self, epoch_days: Iterable[int]) -> list[str]:
        partitions = {
            f"day={_EPOCH + timedelta(min(max(day, 0), _MAX_EPOCH_DAY))}"
            for day in epoch_days
        }
        self._files.recover()
        return sorted(
            file for partition in partitions for file in self._files.files(partition)
        )

    def _load(
        self, files: Sequence[str], session: SparkSession | None = None, **options: str
    ) -> DataFrame:
        reader = (session or self._spark).read.options(
            **FORMAT_OPTIONS["json"], **options
        )
        return reader.load(
            [f"{self.folder.path}/{file}" for file in files], "json", self._schema
        )

    def _with_day(self, documents: DataFrame) -> DataFrame:
        return conform_to_schema(documents, self._schema).selectExpr("*", _DAY)

    def _filed(self, samples: DataFrame) -> DataFrame:
        """Add ``doc_id`` and ``day``. The large document body is rendered later to keep it out of shuffles and sorts."""
        return (
            conform_to_schema(samples, self._with_metrics)
            .withColumn("doc_id", document_id(self._topic))
            .selectExpr("*", _DAY)
        )

    def _rendered(self, samples: DataFrame) -> DataFrame:
        document_columns = {
            "doc_id": document_id(self._topic),
            "doc": document(self._time_format),
        }
        return (
            samples.sortWithinPartitions("day")
            .withColumns(document_columns)
            .select(*self._schema.names, "day")
        )


def _may_contain_batches(file: str, batch_range: range) -> bool:
    min_batch_id, max_batch_id = map(int, file.partition("/")[2].split("_")[:2])
    return min_batch_id < batch_range.stop and batch_range.start <= max_batch_id
