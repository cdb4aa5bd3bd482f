"""Direct file I/O from Spark tasks, in a folder shared by all executors.

Each task attempt writes to a unique file name, and a file becomes visible only once a table committed by Spark lists
it. A failed, retried or speculative attempt can therefore leave an orphaned file but never an incorrect result.
"""

import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def new_file_name(suffix: str) -> str:
    return f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:16]}{suffix}"


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a file in a qualified Hadoop folder. Local files are memory-mapped."""
    if folder.startswith("file:"):
        return (
            fs.LocalFileSystem(use_mmap=True),
            f"{re.sub('^file:/+', '/', folder)}/{name}",
        )
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
    return filesystem, f"{path}/{name}"


def create_file(folder: str, name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(folder, name)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_path(folder, name)
    return filesystem.open_input_file(path)
