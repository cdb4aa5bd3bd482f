"""Path utilities for any Hadoop file system that the session is configured for."""

import re
import uuid
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession


def encode_folder_name(value: object) -> str:
    """Percent-encode a data value as a single path segment, preventing path traversal and hidden folder names."""
    escaped = quote(str(value), safe="")
    return re.sub(r"^[._]", lambda match: f"%{ord(match.group()):02X}", escaped) or "%"


def decode_folder_name(name: str) -> str:
    """Decode a path segment produced by ``encode_folder_name``."""
    return "" if name == "%" else unquote(name)


class Location:
    """A file or folder on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark, self.path = spark, str(path)

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so that Spark's readers do not treat it as a pattern."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.path)

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the scheme, which resolves identically in every process."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def size_and_time(self) -> tuple[int, int]:
        status = self._fs.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def required(self, description: str) -> "Location":
        """Return this location if it exists; otherwise raise ``FileNotFoundError`` with the description and path."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found at {self}")
        return self

    def folders(self) -> list["Location"]:
        """List the non-hidden subfolders, sorted by name. Returns an empty list if this folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path)
            if status.isDirectory()
        )
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def has_files(self) -> bool:
        """Return whether this folder exists and contains any non-hidden entries."""
        return bool(
            self._fs.globStatus(Location(self.spark, f"{self.literal}/[^._]*")._path)
        )

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``. The target must not exist, but its parent folder must."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing to a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class TemporaryFolder(Location):
    """A folder with a unique random name. This is the only kind of path that the library ever deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self.make_folder()
        self._fs.deleteOnExit(self._path)
