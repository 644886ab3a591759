"""Directory listings and marker files on any file system configured in Spark: local, HDFS or object storage."""

from __future__ import annotations

import re
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"

# Spark's encoding of partition values in directory names: the empty-value placeholder and the escaped characters.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""")


def extract_partition_value(file_url: Column, table: str, column: str) -> Column:
    """Extract the value of the ``column=value`` directory directly under ``table`` in a file URL; null if absent."""
    pattern = f"/{re.escape(table)}/{re.escape(column)}=([^/]*)/"
    value = F.regexp_extract(file_url, pattern, 1)
    # Decode twice: the value is escaped in the directory name and again in the URL. Neither encodes a space as "+".
    for _ in range(2):
        value = F.coalesce(
            F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))), value
        )
    return F.when(
        file_url.rlike(pattern), F.replace(value, F.lit(_HIVE_DEFAULT_PARTITION))
    )


class Folder:
    """A directory on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str, parent: Folder | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._within = parent

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def _hadoop(self) -> tuple:
        if self._within:
            return self._within._hadoop
        path_class = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")
        return (
            path_class(f"{self.path}/").getFileSystem(
                self.spark._jsc.hadoopConfiguration()
            ),
            path_class,
        )

    def _locate(self, name: str = ""):
        fs, path_class = self._hadoop
        return fs, path_class(f"{self.path}/{name}")

    def qualified_path(self) -> str:
        """Return the fully qualified path. Spark's catalog would resolve a relative path against its own directory."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether this directory, or the named file in it, exists."""
        fs, path = self._locate(name)
        return fs.exists(path)

    def create(self) -> None:
        fs, path = self._locate()
        fs.mkdirs(path)

    def partition(self, column: str, value: str) -> Folder:
        """Return the partition directory that Spark uses for the given column and value."""
        return (
            self
            / f"{column}={_ESCAPED_CHARS_PATTERN.sub(lambda match: f'%{ord(match[0]):02X}', value) or _HIVE_DEFAULT_PARTITION}"
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted partition values of the immediate ``column=value`` subdirectories."""
        values = (
            name.removeprefix(f"{column}=")
            for name in self.names()
            if name.startswith(f"{column}=")
        )
        return sorted(
            "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
            for value in values
        )

    def names(self) -> list[str]:
        """List file and subdirectory names, non-recursively."""
        fs, path = self._locate()
        return (
            [status.getPath().getName() for status in fs.listStatus(path)]
            if fs.exists(path)
            else []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        fs, path = self._locate()
        return fs.getContentSummary(path).getLength()

    def move(self, name: str, destination: Folder) -> None:
        """Move a file or subdirectory into ``destination``, which must exist and not already contain ``name``."""
        fs, path = self._locate(name)
        if not fs.rename(path, destination._locate(name)[1]):
            raise OSError(f"cannot move {self.path}/{name} into {destination.path}")

    def remove(self) -> None:
        """Delete recursively. Use only on a randomly named temporary directory that the caller just created."""
        fs, path = self._locate()
        fs.delete(path, True)

    def read_text(self, name: str) -> str:
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        fs, path = self._locate(name)
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def mark(self, marker: str = SUCCESS_MARKER) -> None:
        self.write_text(marker, "")

    def ensure_marked(self) -> None:
        """Write the success marker if it is missing, for clusters whose output committer is configured to skip it."""
        if self.marked_at() is None:
            self.mark()

    def marked_at(self, marker: str = SUCCESS_MARKER) -> int | None:
        """Return the marker's modification time in epoch ms, or None if absent. Spark writes ``_SUCCESS`` on commit."""
        fs, path = self._locate(marker)
        return fs.getFileStatus(path).getModificationTime() if fs.exists(path) else None
