"""Schemas and readers for the input tables."""

import hashlib
import json
from collections.abc import Mapping

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkin.sources.files import Location
from textkin.sources.literals import create_literal_df

_RUN_SETTING_SCHEMA = "run_id bigint, experiment_id bigint, sample_name string, sample_size int, heuristic boolean, threshold double"

SCHEMAS = {
    "corpus": "doc_id string, title string, text string, source string, published_at timestamp_ntz",
    "corpus_lines": "line_id bigint, dataset_name string, line string",
    "corpus_updates": (
        "update_id bigint, doc_id string, changed_at timestamp_ntz, deleted boolean, "
        "title string, text string, source string"
    ),
    "documents": "doc_id bigint, text string",
    "search_queries": "query_id string, text string",
    "qrels": "line_id bigint, split_name string, query_id string, doc_id string, score int",
    "stopwords": "term string, lang string",
    "lemmas": "term string, lemma string",
    "exact_runs": (
        f"{_RUN_SETTING_SCHEMA}, pairs_count bigint, "
        "tfidf_time double, cosine_time double, find_time double, total_time double, finished_at timestamp_ntz"
    ),
    "parallel_runs": (
        f"{_RUN_SETTING_SCHEMA}, n_executors int, n_slices int, pairs_count bigint, "
        "tfidf_time double, exec_time double, total_time double, finished_at timestamp_ntz"
    ),
}

WORD_LISTS = ("stopwords", "lemmas")

# Either a folder containing ``<table>.parquet`` for each table, or a mapping from table name to path.
InputPaths = str | Mapping[str, str]


def fingerprint(*parts: object) -> str:
    """Hash a stage's inputs and parameters into a short digest."""
    return hashlib.sha256(json.dumps(parts, default=str).encode()).hexdigest()[:32]


def fingerprint_files(location: Location) -> str:
    """Hash the path, size and modification time of a file, or of all files under a folder. Contents are not read."""
    if not location.is_folder():
        return fingerprint(location.path, *location.size_and_time())
    files = (
        location.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location.literal)
    )
    return fingerprint(
        *files.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def get_input_paths(folder: str) -> dict[str, str]:
    """Return the paths of the tables, raw datasets and run log in an input folder."""
    return {name: f"{folder}/{name}.parquet" for name in SCHEMAS} | {
        "datasets": folder,
        "run_log": f"{folder}/run_log",
    }


class Tables:
    """Catalog of the Parquet tables in ``SCHEMAS``, plus the locations of the raw ``datasets`` and the ``run_log``.

    When paths are given as a mapping, the word lists are optional: they default to Spark's English stop words and an
    empty lemma table.
    """

    def __init__(self, spark: SparkSession, data: InputPaths):
        self.spark = spark
        self._paths = data if isinstance(data, Mapping) else get_input_paths(data)

    def has(self, name: str) -> bool:
        return name in self._paths and Location(self.spark, self._paths[name]).exists()

    def location(self, name: str) -> Location:
        if name not in self._paths:
            raise FileNotFoundError(f"no path was given for table {name}")
        return Location(self.spark, self._paths[name]).required(f"table {name}")

    def __getitem__(self, name: str) -> DataFrame:
        if name == "stopwords" and name not in self._paths:
            stopwords = StopWordsRemover.loadDefaultStopWords("english")
            return create_literal_df(
                self.spark, [(word, "english") for word in stopwords], SCHEMAS[name]
            )
        if name == "lemmas" and name not in self._paths:
            return create_literal_df(self.spark, [], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            self.location(name).literal
        )

    def content_digest(self, *names: str) -> str:
        """Hash the distinct rows of small tables. Unlike ``fingerprint``, this is stable when the files are copied."""
        return fingerprint(
            [
                self[name].select(F.expr("bit_xor(DISTINCT xxhash64(*))")).first()[0]
                for name in names
            ]
        )

    def fingerprint(self, *names: str) -> str:
        """Hash the file metadata of the named tables to detect changes to any of them."""
        return fingerprint(
            [
                fingerprint_files(self.location(name))
                for name in names
                if name in self._paths
            ]
        )
