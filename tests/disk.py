"""Helpers for inspecting the files that jobs write to disk."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from textkin.sources.scratch import create_scratch_folder, scratch_scope


@contextmanager
def own_scratch(spark: SparkSession) -> Iterator[Path]:
    """Yield the directory containing all scratch tables created inside the ``with`` block."""
    with scratch_scope(spark):
        yield Path(urlparse(create_scratch_folder(spark).path).path).parent


def count_stored_rows(directory: Path, column: str) -> int:
    """Count the rows of all Parquet files under ``directory`` whose schema includes ``column``."""
    files = map(pq.ParquetFile, directory.rglob("*.parquet"))
    return sum(
        file.metadata.num_rows for file in files if column in file.schema_arrow.names
    )
