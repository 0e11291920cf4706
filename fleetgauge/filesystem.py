"""File and directory operations on any Hadoop-compatible file system configured in Spark."""

import copy
from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = self._class("org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        child._hadoop_path = self._hadoop_path.suffix(f"/{name}")
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._hadoop_path)
        )
        # Fetch the listing in a single Py4J call: one call per entry takes seconds in a large directory.
        listing = self._class("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        return sorted(f",{listing}".split(f",{self.uri()}/")[1:])

    def read_text(self) -> str:
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._fs.create(self._hadoop_path, False)) as stream:
            stream.write(text.encode())

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self.path}")

    def move_to(self, target: "Location") -> None:
        """Move this file or directory with a single rename. The target must not exist."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _class(self, name: str):
        """Look up a Java class in one Py4J call; chained attribute access costs one call per package."""
        return getattr(self.spark._jvm, name)
