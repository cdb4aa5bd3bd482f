"""Readers for line-oriented dataset files: ``<dataset>/corpus.jsonl``, ``queries.jsonl`` and ``qrels/<split>.tsv``."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textkin.operators.joins import lookup
from textkin.operators.ranking import add_cumulative_sums
from textkin.sources.files import Location
from textkin.sources.scratch import materialize

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxStringLen": str(2**31 - 1),
}


def parse_json_object(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse top-level ``fields`` of ``line`` into a ``record`` struct; null unless it is exactly one valid JSON object.

    Non-string values are returned as compact JSON text. Spark's parser ignores anything after the first value, so the
    line is wrapped in an array between two sentinel objects. These hold the line's own hash, which it cannot contain.
    """
    line_hash = F.xxhash64("line").cast("string")
    sentinel = F.concat(F.lit(f'{{"{fields[0]}":"'), line_hash, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items":['), F.concat_ws(",", sentinel, "line", sentinel), F.lit("]}")
    )
    item_schema = ", ".join(f"`{name}` string" for name in fields)
    schema = f"items array<struct<{item_schema}>>, corrupt string"
    parsed = df.withColumn("frame", F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS))

    first, record, last = (F.get("frame.items", index) for index in range(3))
    is_valid = (
        F.col("frame.corrupt").isNull()
        & (first[fields[0]] == line_hash)
        & (last[fields[0]] == line_hash)
    )
    return parsed.withColumn(
        "record", F.when(is_valid & F.col("line").rlike(r"^[ \t\r\n]*\{"), record)
    ).drop("frame")


def read_numbered_lines(file: Location) -> DataFrame:
    """Read a text file in parallel as ``line`` and a 1-based ``line_id`` derived from each input split's line count."""
    lines = file.spark.read.text(file.literal).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("read_id"),
    )
    # Materialize, because a second scan may split the file differently after executors are added or removed.
    lines = materialize(lines)
    split_stats = lines.groupBy("split").agg(
        F.count("*").alias("n_lines"), F.max("read_id").alias("last_id")
    )
    end_offsets = materialize(add_cumulative_sums(split_stats, ["split"], ["n_lines"]))
    line_id = F.col("n_lines") - (F.col("last_id") - F.col("read_id"))
    return lookup(lines, end_offsets, ["split"]).select(
        line_id.alias("line_id"), "line"
    )


def get_corpus_file(root: Location, dataset: str) -> Location:
    """Return the location of a dataset's corpus file, or raise ``FileNotFoundError`` if it is missing."""
    return (root / dataset / "corpus.jsonl").required(
        f"corpus file of dataset {dataset}"
    )


def list_datasets(root: Location) -> list[str]:
    """List the subfolders of ``root`` that contain a corpus file, or raise ``FileNotFoundError`` if there are none."""
    names = [
        folder.name for folder in root.folders() if (folder / "corpus.jsonl").exists()
    ]
    if not names:
        raise FileNotFoundError(
            f"no <dataset>/corpus.jsonl file and no table of corpus lines at {root}"
        )
    return names


def read_corpus_lines(root: Location, datasets: Sequence[str]) -> DataFrame:
    """Read the datasets' corpus files into the schema of the ``corpus_lines`` table."""
    files = {dataset: get_corpus_file(root, dataset) for dataset in datasets}
    dataset_dfs = [
        read_numbered_lines(file).select(
            "line_id", F.lit(dataset).alias("dataset_name"), "line"
        )
        for dataset, file in files.items()
    ]
    return reduce(DataFrame.union, dataset_dfs)


def read_query_lines(dataset: Location) -> DataFrame:
    """Read ``queries.jsonl`` as ``line_id``, ``query_id`` and ``text``. Malformed lines have a null ``query_id``."""
    lines = parse_json_object(
        read_numbered_lines((dataset / "queries.jsonl").required("query file")),
        ["_id", "text"],
    )
    return lines.select("line_id", record_id().alias("query_id"), "record.text")


def read_qrels(dataset: Location, split: str) -> DataFrame:
    """Read a split's TSV relevance judgments into the schema of the ``qrels`` table. Unparsable fields are null."""
    lines = read_numbered_lines(
        (dataset / "qrels" / f"{split}.tsv").required(f"judgments of split {split}")
    )
    fields = F.from_csv(
        "line",
        "query_id string, doc_id string, score int",
        {"sep": "\t", "escape": '"'},
    )
    data_rows = lines.filter(F.col("line_id") > 1).withColumn("fields", fields)
    return data_rows.select("line_id", F.lit(split).alias("split_name"), "fields.*")


def record_id() -> Column:
    """Return the ``_id`` of a parsed line, or null if it is missing or empty."""
    return F.nullif(F.col("record._id"), F.lit(""))
