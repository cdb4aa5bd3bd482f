"""Persistent log of search runs: settings, pair counts and timings."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textkin.sources.files import Location
from textkin.sources.literals import create_literal_df
from textkin.sources.store import MergeOnReadTable
from textkin.sources.tables import Tables, fingerprint

RUN_KINDS = ("exact", "parallel")
SCHEMA = (
    "run_kind string, run_id bigint, experiment_id bigint, sample_name string, sample_size int, heuristic boolean, "
    "threshold double, n_executors int, n_slices int, pairs_count bigint, tfidf_time double, cosine_time double, "
    "find_time double, exec_time double, total_time double, finished_at timestamp_ntz"
)


def stable_id(*parts: object) -> int:
    """Return a deterministic ID for a run or experiment, so that recording it is idempotent."""
    return int(fingerprint(*parts)[:15], 16)


def _total_time(run: Mapping) -> float | None:
    """Sum the run's ``*_time`` fields, or return None if any of them is None."""
    durations = [seconds for name, seconds in run.items() if name.endswith("_time")]
    return None if None in durations else sum(durations)


class RunLog:
    """A table of runs, deduplicated on ``run_kind`` and ``run_id``."""

    def __init__(self, folder: Location):
        self._spark = folder.spark
        self._table = MergeOnReadTable(
            folder, lambda df: df.dropDuplicates(["run_kind", "run_id"])
        )

    def exists(self) -> bool:
        return self._table.exists()

    def merge(self, records: DataFrame, batch_id: str) -> None:
        """Merge records into the log, skipping a recently committed ``batch_id``.

        Records must have ``run_kind``. Any other missing columns are filled with nulls.
        """
        columns = [
            (F.col(field.name) if field.name in records.columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(SCHEMA)
        ]
        self._table.merge(
            batch_id, lambda: records.select(columns), partition_by=["sample_name"]
        )

    def record(self, runs: Sequence[Mapping]) -> None:
        """Log runs from this application, deriving ``total_time``. ``finished_at`` must be in epoch seconds."""
        records = [
            {
                **run,
                "total_time": _total_time(run),
                "finished_at": datetime.fromtimestamp(run["finished_at"], UTC).replace(
                    tzinfo=None
                ),
            }
            for run in runs
        ]
        batch_id = fingerprint(sorted(run["run_id"] for run in runs))
        self.merge(
            create_literal_df(self._spark, records, SCHEMA).coalesce(1), batch_id
        )

    def read(self, **filters: object) -> DataFrame:
        """Read the log with optional equality filters. Filtering on ``sample_name`` prunes partitions."""
        return self._table.read(**filters)


def read_runs(tables: Tables, kind: str) -> DataFrame:
    """Read runs of the given kind from the ``<kind>_runs`` table, falling back to the run log."""
    if tables.has("run_log") and not tables.has(f"{kind}_runs"):
        return RunLog(tables.location("run_log")).read(run_kind=kind)
    return tables[f"{kind}_runs"]


def read_distinct_runs(tables: Tables, kind: str, *columns: str) -> DataFrame:
    """Read ``run_id`` and the given columns for one kind of run, dropping duplicate rows."""
    return read_runs(tables, kind).select("run_id", *columns).distinct()
