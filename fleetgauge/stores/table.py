"""Tables of plain Parquet or JSON files with atomic, idempotent writes.

A table is a directory of parts. Each write is staged in a hidden directory and committed as a part
with a single rename, so readers never see partial writes. Each part records the label of its write,
which makes a retry a no-op. Parts are immutable and never deleted: an existing DataFrame stays valid
after later writes, and ``superseded`` lists the paths a retention policy may remove. Small parts are
compacted into a hidden subdirectory, so external readers of the directory do not see duplicate rows.

This requires a single writer per table and a file system with atomic directory renames, as do
Spark's own streaming checkpoints.
"""

import re
import threading
import uuid
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.filesystem import Location
from fleetgauge.plans.picks import last_row_per_group
from fleetgauge.plans.shaping import repartition_for_write
from fleetgauge.stores.listing import get_cached_listing, schedule_compaction
from fleetgauge.stores.overlap import stage_and_publish

# Number of similarly sized parts compacted into one, to limit how many parts a read opens.
_MERGE_EVERY = 16
# Tables without a fold function do not benefit from compaction beyond this size.
_MAX_COMPACTION_BYTES = 1 << 30
_COMPACTED_MARKER = "_merged"
_PART_NAME_PATTERN = re.compile(r"part=(\d+)-(\d+)-(.+)")
# Label of the empty tombstone part that supersedes the parts consumed by Table.hand_over.
_HANDOFF_MARKER = "handed-over"
# The rename already marks a write as complete, so no _SUCCESS file is needed.
_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
FORMAT_OPTIONS = {
    "parquet": _NO_SUCCESS_MARKER,
    "json": {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX",
        **_NO_SUCCESS_MARKER,
    },
}
# JSON repeats field names on every line, so it compresses well. Gzip is not splittable, so keep files small.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "250000",
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, filling missing columns with null."""
    source_columns = {name: name for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({source_columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in schema
        )
    )


def new_write_label() -> str:
    """Generate a unique label for a write that is not a retry."""
    return uuid.uuid4().hex


class Part(NamedTuple):
    """Output of the writes with sequence numbers ``first`` to ``last``; ``label`` identifies the last write."""

    first: int
    last: int
    label: str
    is_merged: bool = False

    @property
    def name(self) -> str:
        return f"{f'{_COMPACTED_MARKER}/' if self.is_merged else ''}part={self.first:010d}-{self.last:010d}-{self.label}"


def _list_parts(folder: Location) -> list[Part]:
    """List all parts, including superseded ones, ordered by sequence number."""
    entries = [(name, False) for name in folder.names()]
    if (_COMPACTED_MARKER, False) in entries:
        entries += [(name, True) for name in (folder / _COMPACTED_MARKER).names()]
    matches = (
        (_PART_NAME_PATTERN.fullmatch(name), is_merged) for name, is_merged in entries
    )
    return sorted(
        Part(int(match[1]), int(match[2]), match[3], is_merged)
        for match, is_merged in matches
        if match
    )


class _Manifest:
    """Tracks a table's active parts. Compaction keeps the list short regardless of the number of writes."""

    def __init__(self, all_parts: Sequence[Part]):
        self.parts = self._current(all_parts)
        self._earlier_labels = {part.label for part in all_parts}
        self._lock = threading.Lock()

    @property
    def next_number(self) -> int:
        return self.parts[-1].last + 1 if self.parts else 0

    def has(self, label: str) -> bool:
        return label in self._earlier_labels or any(
            part.label == label for part in self.parts
        )

    def note(self, part: Part) -> None:
        with self._lock:
            self.parts = self._current([*self.parts, part])

    @staticmethod
    def _current(parts: Iterable[Part]) -> list[Part]:
        active_parts: list[Part] = []
        for part in sorted(
            parts,
            key=lambda p: (
                p.first,
                -p.last,
                not p.is_merged,
                p.label != _HANDOFF_MARKER,
            ),
        ):
            if not active_parts or part.last > active_parts[-1].last:
                active_parts.append(part)
        return active_parts


class _PartFolder:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = StructType.fromDDL(schema)
        self._format = file_format
        self._write_options = {**FORMAT_OPTIONS[file_format], **(write_options or {})}

    def _contents(self) -> _Manifest:
        return get_cached_listing(
            self.folder.path, lambda: _Manifest(_list_parts(self.folder))
        )

    def _path(self, part: Part) -> str:
        return f"{self.folder.path}/{part.name}"

    def _stage(self, df: DataFrame, split_by: Sequence[str] = ()) -> Location:
        staging_dir = self.folder / f"_staging/{new_write_label()}"
        writer = df.write.options(**self._write_options)
        writer.save(staging_dir.path, self._format, partitionBy=split_by or None)
        return staging_dir

    def _publish(self, staging_dir: Location, part: Part, manifest: _Manifest) -> None:
        if not re.fullmatch(r"[\w.-]+", part.label):
            raise ValueError(
                f"a label may hold only letters, digits, '_', '.' and '-': {part.label!r}"
            )
        if part.is_merged:
            (self.folder / _COMPACTED_MARKER).make_folder()
        staging_dir.move_to(self.folder / part.name)
        manifest.note(part)

    def _load(self, paths: Sequence[str], **options: str) -> DataFrame:
        if not paths:
            return conform_to_schema(self.spark.range(0).drop("id"), self.schema)
        reader = self.spark.read.options(**FORMAT_OPTIONS[self._format], **options)
        return reader.load(list(paths), self._format, self.schema).select(
            *self.schema.names
        )


class Table(_PartFolder):
    """A table built from labelled, idempotent writes.

    Without ``fold`` the table is append-only, and external tools can read its directory. With
    ``fold`` it is merge-on-read: different parts may contain rows for the same key, and ``fold``
    combines them, for example by keeping the latest version of a cell or summing counts. ``fold``
    must be associative and must already have been applied to the input of each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        file_format: str = "parquet",
        write_options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, path, schema, file_format, write_options)
        self._fold = fold

    def parts(self) -> list[Part]:
        """Return the active parts, oldest first."""
        return [
            part for part in self._contents().parts if part.label != _HANDOFF_MARKER
        ]

    def n_writes(self) -> int:
        return self._contents().next_number

    def has(self, label: str) -> bool:
        return self._contents().has(label)

    def read(self, parts: Sequence[Part] | None = None) -> DataFrame:
        """Read the current table, or only the given parts. A missing table reads as empty."""
        parts = self.parts() if parts is None else parts
        df = self.read_unfolded(parts)
        return (
            self._fold(df).select(*self.schema.names)
            if self._fold and len(parts) > 1
            else df
        )

    def read_unfolded(self, parts: Sequence[Part]) -> DataFrame:
        """Read the given parts without applying ``fold``."""
        return self._load([self._path(part) for part in parts])

    def add(self, label: str, df: DataFrame) -> None:
        """Append ``df``, creating the table if needed. Does nothing if ``label`` is already committed."""
        if not self.has(label):
            stage_and_publish(
                self.spark,
                partial(self._stage_part, df),
                partial(self._publish_next, label),
            )

    def in_few_files(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` so that writing it produces reasonably sized files."""
        return df.hint("rebalance")

    def replace(self, label: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``. Does nothing if ``label`` is already committed."""
        manifest = self._contents()
        if not manifest.has(label):
            self._write(Part(0, manifest.next_number, label), df, manifest)

    def refresh(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and read it back."""
        self.replace(new_write_label(), df)
        return self.read()

    def compact(self) -> None:
        """Compact all parts into one so that reads need no shuffle."""
        manifest = self._contents()
        self._merge(manifest.parts, manifest)

    def hand_over(self, consume: Callable[[Sequence[Part]], None]) -> None:
        """Pass all active parts to ``consume``, then drop them from the table.

        Runs immediately or after the current micro-batch. After a crash, the same parts may be passed again.
        """
        manifest = self._contents()

        def consume_and_drop_parts() -> None:
            if parts := [
                part for part in manifest.parts if part.label != _HANDOFF_MARKER
            ]:
                consume(parts)
                (
                    tombstone_dir := self.folder / f"_staging/{new_write_label()}"
                ).make_folder()
                self._publish(
                    tombstone_dir,
                    Part(0, parts[-1].last, _HANDOFF_MARKER, is_merged=True),
                    manifest,
                )

        schedule_compaction(consume_and_drop_parts)

    def superseded(self) -> list[str]:
        """Return the paths that the table no longer references."""
        all_parts = _list_parts(self.folder)
        active_parts = set(_Manifest(all_parts).parts)
        return [self._path(part) for part in all_parts if part not in active_parts]

    def _stage_part(self, df: DataFrame) -> Location:
        return self._stage(conform_to_schema(df, self.schema))

    def _write(self, part: Part, df: DataFrame, manifest: _Manifest) -> None:
        self._publish(self._stage_part(df), part, manifest)

    def _publish_next(self, label: str, staging_dir: Location) -> None:
        manifest = self._contents()
        sequence_number = manifest.next_number
        self._publish(
            staging_dir, Part(sequence_number, sequence_number, label), manifest
        )
        compaction_span = 1
        while (sequence_number + 1) % (compaction_span * _MERGE_EVERY) == 0:
            compaction_span *= _MERGE_EVERY
        if compaction_span > 1:
            schedule_compaction(
                partial(
                    self._merge_if_useful,
                    sequence_number - compaction_span + 1,
                    sequence_number,
                    manifest,
                )
            )

    def _merge_if_useful(self, first: int, last: int, manifest: _Manifest) -> None:
        parts = [
            part for part in manifest.parts if first <= part.first and part.last <= last
        ]
        cumulative_sizes = accumulate(
            (self.folder / part.name).size() for part in parts
        )
        if self._fold or all(
            size <= _MAX_COMPACTION_BYTES for size in cumulative_sizes
        ):
            self._merge(parts, manifest)

    def _merge(self, parts: Sequence[Part], manifest: _Manifest) -> None:
        if len(parts) > 1:
            compacted_part = Part(
                parts[0].first, parts[-1].last, parts[-1].label, is_merged=True
            )
            self._write(compacted_part, self.in_few_files(self.read(parts)), manifest)


class DayPartitionedTable(Table):
    """A table whose parts are partitioned by day, so reads can prune the days they do not need.

    ``day`` is a SQL expression for days since the epoch, and files are sorted by ``order``. Each write
    task creates one file per day, so pass data spanning many days through ``in_few_files`` first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
        day: str = "unix_date(sample_date)",
        *order: str,
    ):
        super().__init__(spark, path, schema, fold)
        self._day = F.expr(day)
        self._order = order

    def folders(self, parts: Sequence[Part], days: Container[int]) -> list[str]:
        def list_days(part: Part) -> list[int]:
            return [
                int(name[4:])
                for name in (self.folder / part.name).names()
                if name.startswith("day=")
            ]

        days_by_part = (
            (part, get_cached_listing(self._path(part), partial(list_days, part)))
            for part in parts
        )
        return [
            f"{self._path(part)}/day={day}"
            for part, part_days in days_by_part
            for day in part_days
            if day in days
        ]

    def read_unfolded(
        self, parts: Sequence[Part], days: Container[int] | None = None
    ) -> DataFrame:
        paths = (
            list(map(self._path, parts)) if days is None else self.folders(parts, days)
        )
        return self._load(paths, recursiveFileLookup="true")

    def in_few_files(self, df: DataFrame) -> DataFrame:
        return repartition_for_write(df.withColumn("day", self._day), "day")

    def _stage_part(self, df: DataFrame) -> Location:
        with_day_df = conform_to_schema(df, self.schema).withColumn("day", self._day)
        return self._stage(
            with_day_df.sortWithinPartitions("day", *self._order), ["day"]
        )


class DayOverwriteTable(_PartFolder):
    """A table partitioned by ``sample_date`` whose partitions are overwritten atomically."""

    _DAY = "sample_date="
    _REMOVED = "_removed."

    def _history(self) -> Iterable[tuple[date, str | None]]:
        """Yield ``(day, path)`` for every partition version, oldest first. The path is None for a deletion."""
        for part in _list_parts(self.folder):
            for name in (self.folder / part.name).names():
                if name.startswith(self._DAY):
                    yield date.fromisoformat(
                        name.removeprefix(self._DAY)
                    ), f"{self._path(part)}/{name}"
                elif name.startswith(self._REMOVED):
                    yield date.fromisoformat(name.removeprefix(self._REMOVED)), None

    def day_folders(self) -> dict[date, str]:
        """Return the current partition path for each stored day."""
        return {day: path for day, path in dict(self._history()).items() if path}

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current table, or only the given days. A missing table reads as empty."""
        partition_paths = self.day_folders()
        selected_days = (
            partition_paths.keys()
            if days is None
            else partition_paths.keys() & set(days)
        )
        return self._load(
            [partition_paths[day] for day in sorted(selected_days)],
            basePath=self.folder.path,
        )

    def replace_days(self, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Overwrite the partition for each day present in ``df``, sorting files by ``order``."""
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rebalanced_df = conform_to_schema(df, self.schema).hint(
            "rebalance", F.col("sample_date")
        )
        self._commit(
            self._stage(
                rebalanced_df.sortWithinPartitions("sample_date", *order),
                ["sample_date"],
            ),
            "replace",
        )

    def update_days(
        self,
        days: Iterable[date],
        df: DataFrame,
        key: Sequence[str],
        precedence: Sequence[str],
    ) -> None:
        """Upsert ``df`` into the ``days`` partitions, keeping the row with the highest ``precedence`` per ``key``.

        A single range shuffle on day and key both co-locates duplicates and determines the file layout.
        """
        dedup_keys = ["sample_date", *key]
        combined_df = (
            self.read(days)
            .unionByName(conform_to_schema(df, self.schema))
            .repartitionByRange(*dedup_keys)
        )
        self._commit(
            self._stage(
                last_row_per_group(combined_df, dedup_keys, precedence), ["sample_date"]
            ),
            "replace",
        )

    def remove_days(self, days: Iterable[date]) -> None:
        staging_dir = self.folder / f"_staging/{new_write_label()}"
        staging_dir.make_folder()
        for day in days:
            (staging_dir / f"{self._REMOVED}{day.isoformat()}").make_folder()
        self._commit(staging_dir, "remove")

    def superseded(self) -> list[str]:
        """Return the paths that the table no longer references."""
        active_paths = set(self.day_folders().values())
        return [
            path for _, path in self._history() if path and path not in active_paths
        ]

    def _commit(self, staging_dir: Location, label: str) -> None:
        manifest = self._contents()
        self._publish(
            staging_dir,
            Part(manifest.next_number, manifest.next_number, label),
            manifest,
        )
