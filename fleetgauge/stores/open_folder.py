"""A partitioned folder whose files contain exactly its current rows, so any tool can read it directly.

Spark's built-in partition overwrite would rewrite a whole partition to change one row, delete the replaced
files, and duplicate an append after a crash. Instead, Spark writes to a staging area in ``<path>.writes``
and the files are then moved into place. Replaced files are moved to ``<path>.writes`` and retained. The
moves are recorded in a manifest first, so the next write can complete any that a crash interrupted.
"""

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import SparkSession

from fleetgauge.filesystem import Location
from fleetgauge.stores.listing import get_cached_listing
from fleetgauge.stores.table import new_write_label

# The path of a scanned row's source file, relative to the folder.
RELATIVE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -2)"
# Writes that touch more partitions than this move their files in parallel.
_MAX_MOVE_THREADS = 8


class StagedWrite(NamedTuple):
    """The location of staged partition folders, the ``prefix`` for their file names, and the files they replace."""

    location: Location
    prefix: str = ""
    replaces: Sequence[str] = ()


class PartitionedFolder:
    """A single-writer folder of ``partition/name`` files. Reads that overlap a commit may need to be retried."""

    def __init__(self, spark: SparkSession, path: str):
        self.location = Location(spark, path)
        self._writes = Location(spark, f"{self.location.path}.writes")
        self._pending = self._writes / "pending"

    def partitions(self) -> list[str]:
        return _list_visible_names(self.location)

    def files(self, partition: str) -> set[str]:
        folder = self.location / partition
        return get_cached_listing(
            folder.path,
            lambda: {f"{partition}/{name}" for name in _list_visible_names(folder)},
        )

    def recover(self) -> bool:
        """Complete any interrupted write and return whether there was one. The writer must call this first."""
        if was_interrupted := self._pending.exists():
            self._complete(**json.loads((self._pending / "_moves").read_text()))
        return was_interrupted

    def has(self, label: str) -> bool:
        self.recover()
        return (self._writes / f"done-{label}").exists()

    def new_staging(self) -> Location:
        return self._writes / f"staging-{new_write_label()}"

    def publish(self, label: str, staged: StagedWrite) -> None:
        added = {
            partition: _list_visible_names(staged.location / partition)
            for partition in _list_visible_names(staged.location)
        }
        manifest = {
            "label": label,
            "prefix": staged.prefix,
            "added": added,
            "replaced": list(staged.replaces),
        }
        (staged.location / "_moves").write_text(json.dumps(manifest))
        staged.location.move_to(self._pending)
        self._complete(**manifest)

    def superseded(self) -> list[str]:
        """Return the folders that contain replaced files."""
        return [
            f"{self._writes.path}/{name}"
            for name in self._writes.names()
            if name.startswith("replaced-")
        ]

    def _complete(
        self, label: str, prefix: str, added: dict[str, list[str]], replaced: list[str]
    ) -> None:
        files_by_partition = {
            partition: self.files(partition)
            for partition in {*added, *map(dirname, replaced)}
        }

        def move_staged_files(partition: str) -> None:
            (self.location / partition).make_folder()
            for name in added[partition]:
                if (file := f"{partition}/{prefix}{name}") not in files_by_partition[
                    partition
                ]:
                    (self._pending / f"{partition}/{name}").move_to(
                        self.location / file
                    )
                    files_by_partition[partition].add(file)

        with ThreadPoolExecutor(_MAX_MOVE_THREADS) as executor:
            list(
                (executor.map if len(added) > _MAX_MOVE_THREADS else map)(
                    move_staged_files, added
                )
            )
        for file in replaced:
            if file in files_by_partition[dirname(file)]:
                (self._writes / f"replaced-{label}/{dirname(file)}").make_folder()
                (self.location / file).move_to(
                    self._writes / f"replaced-{label}/{file}"
                )
                files_by_partition[dirname(file)].remove(file)
        self._pending.move_to(self._writes / f"done-{label}")


def _list_visible_names(folder: Location) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]
