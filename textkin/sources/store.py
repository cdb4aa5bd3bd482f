"""Crash-safe, versioned Parquet tables.

Versions are immutable. Each write goes to a new folder (``v00001``, ``v00002``, ...) and is committed by writing its
manifest, so readers see the latest committed version even if the writer fails. Concurrent writers are not supported.
"""

import json
import logging
import re
import time
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textkin.sources.files import Location, TemporaryFolder

log = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
_FILE_SYSTEM_THREADS = 8


@dataclass(frozen=True)
class Version:
    """A committed table version. ``facts`` holds the metadata from its manifest."""

    folder: Location
    facts: dict

    @classmethod
    def load(cls, folder: Location) -> "Version":
        return cls(folder, json.loads((folder / _MANIFEST).read_text()))

    def read(self, **filters: object) -> DataFrame:
        """Read this version, optionally filtering columns by a value or set of values, with partition pruning."""
        schema = StructType.fromJson(self.facts["schema"])
        columns = schema.fieldNames()
        partition_columns = self.facts.get("partition_by", [])
        for name in partition_columns:
            schema.add(f"by_{name}", "string")
        df = self.folder.spark.read.schema(schema).parquet(self.folder.literal)
        for name, allowed in filters.items():
            values = [
                F.lit(value)
                for value in (allowed if isinstance(allowed, set) else [allowed])
            ]
            df = df.filter(_null_safe_isin(name, values))
            if name in partition_columns:
                df = df.filter(
                    _null_safe_isin(
                        f"by_{name}",
                        [_encode_partition_value(value) for value in values],
                    )
                )
        return df.select(columns)


def _null_safe_isin(name: str, values: list[Column]) -> Column:
    """Build an ``isin`` predicate. It is null-safe only when given a single value."""
    return (
        F.col(name).eqNullSafe(values[0])
        if len(values) == 1
        else F.col(name).isin(values)
    )


def _encode_partition_value(value: Column) -> Column:
    """Encode a value for use in a partition path.

    Partition paths cannot distinguish null from an empty string, so tables are partitioned by an encoded copy and
    keep the original column.
    """
    return F.nullif(F.substring(F.url_encode(value.cast("string")), 1, 64), F.lit(""))


class StoredTable:
    """A versioned table with one subfolder per version."""

    def __init__(self, folder: Location):
        self.folder = folder

    def _numbered_folders(self) -> list[tuple[int, Location]]:
        folders = {
            int(child.name[1:]): child
            for child in self.folder.folders()
            if re.fullmatch(r"v\d+", child.name)
        }
        return sorted(folders.items(), reverse=True)

    def versions(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for _, folder in self._numbered_folders():
            if (folder / _MANIFEST).exists():
                yield Version.load(folder)

    def exists(self) -> bool:
        return any(self.versions())

    def current(self, fingerprint: str) -> Version | None:
        """Return the latest committed version if it matches the fingerprint of the inputs and parameters."""
        latest = next(self.versions(), None)
        return (
            latest
            if latest and latest.facts.get("fingerprint") == fingerprint
            else None
        )

    def latest(self) -> Version:
        latest = next(self.versions(), None)
        if latest is None:
            raise FileNotFoundError(f"no complete table at {self.folder}")
        return latest

    def read(self, **filters: object) -> DataFrame:
        return self.latest().read(**filters)

    def next_folder(self) -> Location:
        """Return the folder for the next version. Numbers of uncommitted versions are not reused."""
        last_version = max(
            (number for number, _ in self._numbered_folders()), default=0
        )
        return self.folder / f"v{last_version + 1:05d}"

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), **metadata: object
    ) -> Version:
        """Write and commit the DataFrame as a new version."""
        return self._write(lambda: df, partition_by, metadata)

    def stage(
        self,
        fingerprint: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        **metadata: object,
    ) -> Version:
        """Return the latest version if its fingerprint matches, otherwise build and commit a new one."""
        return self.current(fingerprint) or self._write(
            build, partition_by, {"fingerprint": fingerprint, **metadata}
        )

    def _write(
        self,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str],
        metadata: dict,
    ) -> Version:
        start_time = time.time()
        df, folder = build(), self.next_folder()
        partition_exprs = {
            f"by_{name}": _encode_partition_value(F.col(name)) for name in partition_by
        }
        df.withColumns(partition_exprs).write.partitionBy(*partition_exprs).parquet(
            folder.path
        )
        return _commit(
            folder,
            df,
            partition_by=list(partition_by),
            seconds=time.time() - start_time,
            **metadata,
        )


def _commit(folder: Location, df: DataFrame, **metadata: object) -> Version:
    metadata = {"finished_at": time.time(), **metadata, "schema": df.schema.jsonValue()}
    (folder / _MANIFEST).write_text(json.dumps(metadata))
    log.info("stored %s", folder)
    return Version(folder, metadata)


class MultiTableWriter:
    """Writes multiple tables in a single pass instead of one Spark job per table.

    Write the rows to the ``draft`` staging folder, partitioned by ``PART`` (the target table's index in ``tables``),
    then call ``commit``.
    """

    PART = "table_number"

    def __init__(self, tables: Sequence[StoredTable]):
        self.tables = tables
        self.draft = TemporaryFolder(tables[0].folder, "_draft")

    def commit(self, df: DataFrame, metadata: Sequence[dict]) -> list[Version]:
        """Commit each staged partition, even if empty, as a new version of its table with that table's metadata."""

        def commit_table(index: int) -> Version:
            partition = self.draft / f"{self.PART}={index}"
            folder = self.tables[index].next_folder()
            partition.make_folder()
            self.tables[index].folder.make_folder()
            partition.move_to(folder)
            return _commit(folder, df, **metadata[index])

        with ThreadPoolExecutor(_FILE_SYSTEM_THREADS) as pool:
            versions = list(pool.map(commit_table, range(len(self.tables))))
        self.draft.remove()
        return versions


def stage_tables_by_key(
    tables: Mapping[Hashable, StoredTable],
    key_column: str,
    fingerprints: Mapping[Hashable, str],
    build: Callable[[list], DataFrame],
    partition_by: Sequence[str] = (),
) -> dict[Hashable, Version]:
    """Stage one table per value of ``key_column``, as ``StoredTable.stage`` does for a single table.

    ``build`` receives the keys whose tables are missing or stale and returns one DataFrame covering all of them.
    """
    versions = {key: table.current(fingerprints[key]) for key, table in tables.items()}
    stale_keys = [key for key, version in versions.items() if version is None]
    if stale_keys:
        start_time = time.time()
        df = build(stale_keys).filter(F.col(key_column).isin(stale_keys))
        writer = MultiTableWriter([tables[key] for key in stale_keys])
        partition_exprs = {
            MultiTableWriter.PART: F.array_position(
                F.lit(stale_keys), F.col(key_column)
            )
            - 1
        }
        partition_exprs |= {
            f"by_{name}": _encode_partition_value(F.col(name)) for name in partition_by
        }
        df.withColumns(partition_exprs).hint(
            "rebalance", *partition_exprs
        ).write.partitionBy(*partition_exprs).parquet(writer.draft.path)
        shared_metadata = {
            "partition_by": list(partition_by),
            "seconds": time.time() - start_time,
        }
        metadata = [
            {"fingerprint": fingerprints[key], **shared_metadata} for key in stale_keys
        ]
        versions.update(zip(stale_keys, writer.commit(df, metadata), strict=True))
    return versions


def read_all(versions: Sequence[Version], **filters: object) -> DataFrame:
    """Read the given versions and union them by column name."""
    return reduce(
        DataFrame.unionByName, [version.read(**filters) for version in versions]
    )


class MergeOnReadTable:
    """A merge-on-read table whose write cost scales with the batch size rather than the table size.

    Each batch is written as its own version, and ``combine`` (latest record per key, sums, ...) is applied at read
    time. It must preserve the columns and give the same result regardless of batch boundaries. Once ``FAN_IN``
    versions cover the same number of batches they are compacted into one, so both read and write amplification grow
    only logarithmically with the number of batches.
    """

    FAN_IN = 16

    def __init__(
        self,
        folder: Location,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._table = StoredTable(folder)
        self._combine = combine

    def _parts(self) -> list[Version]:
        """Return the active versions: the latest one and the earlier ones that its manifest references."""
        latest = self._table.latest()
        return [
            latest,
            *(
                Version.load(self._table.folder / name)
                for name in latest.facts["adds_to"]
            ),
        ]

    def exists(self) -> bool:
        return self._table.exists()

    def merge(
        self,
        batch_id: int | str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> None:
        """Commit a batch unless a recent one has the same ID, as when a stream replays its last micro-batch."""
        versions = self._parts() if self.exists() else []
        if any(version.facts["batch"] == batch_id for version in versions):
            return
        n_batches = 1
        while (
            sum(version.facts["n_batches"] == n_batches for version in versions) + 1
            >= self.FAN_IN
        ):
            n_batches *= self.FAN_IN
        to_compact = [
            version for version in versions if version.facts["n_batches"] < n_batches
        ]
        df = (
            self._combine(read_all(to_compact).unionByName(build()))
            if to_compact
            else build()
        )
        retained_names = [
            version.folder.name for version in versions if version not in to_compact
        ]
        self._table.write(
            df,
            partition_by,
            batch=batch_id,
            n_batches=n_batches,
            adds_to=retained_names,
        )

    def read(self, **filters: object) -> DataFrame:
        """Read the merged rows. ``filters`` may only reference columns that ``combine`` groups by."""
        return self._combine(read_all(self._parts(), **filters))
