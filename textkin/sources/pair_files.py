"""Read and write pair results as headerless CSV, with each run's settings encoded in the path.

    seq_result/<sample>/<threshold>/results[_h]                          exhaustive search
    mr_result/<sample>/<threshold>/<n>_workers_<n>_slices[_h]            pruned search

The ``_h`` suffix marks runs that use the length filter. Each result is a stored table; reading its files in name order
yields the pairs sorted by descending similarity.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textkin.operators.joins import repartition_sorted
from textkin.sources.files import Location, encode_folder_name, decode_folder_name
from textkin.sources.store import MultiTableWriter, StoredTable, Version

EXHAUSTIVE_TREE = "seq_result"
PRUNED_TREE = "mr_result"

_RESULT_NAME_PATTERN = r"(?:results|(\d+)_workers_(\d+)_slices)(_h)?"
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class RunSetting:
    """Parameters of one run on one sample. ``n_executors`` and ``n_slices`` are None for the exhaustive search."""

    sample_name: str
    threshold: float
    heuristic: bool
    n_executors: int | None = None
    n_slices: int | None = None

    def table(self, study_folder: Location) -> StoredTable:
        """Return the table that stores this run's pairs."""
        root_name, name = EXHAUSTIVE_TREE, "results"
        if self.n_executors is not None:
            root_name = PRUNED_TREE
            name = f"{self.n_executors}_workers_{self.n_slices}_slices"
        name += "_h" if self.heuristic else ""
        return StoredTable(
            study_folder
            / root_name
            / encode_folder_name(self.sample_name)
            / str(self.threshold)
            / name
        )


def write_results(pairs: DataFrame, writer: MultiTableWriter) -> None:
    """Write the pairs of multiple results in one partitioned write, with each result sorted across its files."""
    sorted_pairs = repartition_sorted(
        pairs, writer.PART, F.desc("similarity"), "doc_id_a", "doc_id_b"
    )
    sorted_pairs.write.options(**_CSV_OPTIONS).partitionBy(writer.PART).csv(
        writer.draft.path
    )


def find_results(root: Location) -> dict[RunSetting, Version]:
    """Find the committed results under a ``seq_result`` or ``mr_result`` folder, including empty ones."""
    results = {}
    for sample in root.required("result folder").folders():
        for threshold in sample.folders():
            for folder in threshold.folders():
                match = re.fullmatch(_RESULT_NAME_PATTERN, folder.name)
                version = next(StoredTable(folder).versions(), None)
                if match and version:
                    counts = [int(count) for count in match.group(1, 2) if count]
                    setting = RunSetting(
                        decode_folder_name(sample.name),
                        float(threshold.name),
                        bool(match[3]),
                        *counts,
                    )
                    results[setting] = version
    if not results:
        raise FileNotFoundError(f"no complete result at {root}")
    return results


def read_results(spark: SparkSession, versions: Iterable[Version]) -> DataFrame:
    """Read results of the same search type in a single scan, adding the run settings parsed from the file paths."""
    versions = list(versions)
    schema = StructType.fromJson(versions[0].facts["schema"])
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    pattern = rf"/([^/]+)/([^/]+)/{_RESULT_NAME_PATTERN}/v\d+/[^/]+$"
    sample, threshold, n_executors, n_slices, suffix = (
        F.regexp_extract("_metadata.file_path", pattern, group) for group in range(1, 6)
    )
    # The path is a URL, so the folder name is double-encoded. CSV reads '' as null, but no stored string is null.
    return (
        reader.csv([version.folder.literal for version in versions])
        .select(
            F.coalesce(F.try_url_decode(F.url_decode(sample)), F.lit("")).alias(
                "sample_name"
            ),
            threshold.cast("double").alias("threshold"),
            (suffix == "_h").alias("heuristic"),
            n_executors.try_cast("int").alias("n_executors"),
            n_slices.try_cast("int").alias("n_slices"),
            *schema.names,
        )
        .fillna("")
    )
