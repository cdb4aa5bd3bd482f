"""Helpers for creating small DataFrames from job parameters."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Keys missing from a mapping become null.

    The rows are passed through Arrow, so Spark knows their size and needs no Python task to read them.
    """
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_thresholds_df(spark: SparkSession, thresholds: Iterable[float]) -> DataFrame:
    """Create a DataFrame with one row per ``threshold``, so reports can include thresholds with no matches."""
    return create_literal_df(
        spark, [(threshold,) for threshold in thresholds], "threshold double"
    )
