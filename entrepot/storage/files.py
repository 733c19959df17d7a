"""File listing and small-file I/O through Spark's configured Hadoop file systems."""

import re
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    """Metadata for one file in a directory listing."""

    name: str
    path: str
    size_bytes: int
    modified_ms: int


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class SharedPath:
    """A path on any Hadoop-compatible file system.

    Intended for metadata only: listings, header lines and commit records. Use Spark for row data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None for any other storage."""
        scheme, _, path = self.uri().partition(":")
        return path if scheme == "file" else None

    def holds_any(self, files: Iterable[FileInfo]) -> bool:
        """Return whether any of the files is at or under this path."""
        prefix = f"{self.uri()}/"
        return any(f"{file.path}/".startswith(prefix) for file in files)

    def files(self) -> list[FileInfo]:
        """List files non-recursively, sorted by name. A file path lists only that file."""
        listing = []
        for status in self._statuses():
            if status.isFile():
                path = status.getPath().toString()
                name = path.rpartition("/")[2]
                listing.append(
                    FileInfo(name, path, status.getLen(), status.getModificationTime())
                )
        return sorted(listing, key=lambda file: file.name)

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        return sorted(
            s.getPath().getName() for s in self._statuses() if s.isDirectory()
        )

    def _statuses(self):
        if not self.exists():
            raise FileNotFoundError(f"No such file or folder: {self._text}")
        return self._fs.listStatus(self._path)

    def _open(self):
        # The local file system fails if the checksum file's name contains a colon.
        skip_checksum = ":" in self._text.rpartition("/")[2] and self.mounted_path()
        return (self._fs.getRawFileSystem() if skip_checksum else self._fs).open(
            self._path
        )

    def first_line(self) -> str:
        """Read the first line, without its line terminator or a byte order mark."""
        reader = self._java("org.apache.hadoop.util.LineReader")(self._open())
        line = self._java("org.apache.hadoop.io.Text")()
        try:
            reader.readLine(line)
        finally:
            reader.close()
        return line.toString().removeprefix("\N{BYTE ORDER MARK}")

    def read_bytes(self, limit: int | None = None) -> bytes:
        """Read the whole file, or only its first ``limit`` bytes."""
        stream = self._open()
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite this file."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, content: bytes) -> None:
        """Create this file atomically. It must not already exist."""
        parent_dir = self._text.rpartition("/")[0]
        temp_file = SharedPath(self._spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        temp_file.write_bytes(content)
        temp_file.rename(self._text)

    def rename(self, target: str) -> None:
        """Rename this file to ``target``, which must not already exist."""
        destination = SharedPath(self._spark, target)
        if destination.exists():
            raise FileExistsError(f"{target} exists already")
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"Could not rename {self._text} to {target}")
