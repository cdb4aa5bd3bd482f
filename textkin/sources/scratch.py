"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from textkin.session import with_settings
from textkin.sources.files import Location, TemporaryFolder

_application_folders: dict[str, str] = {}
_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may use the machine's own instead."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` exits, or else on application exit."""
    if scope := _scope.get():
        return TemporaryFolder(Location(spark, scope), "scratch")
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        root = TemporaryFolder(Location(spark, get_checkpoint_folder(spark)), "textkin")
        root.remove_on_exit()
        _application_folders[app_id] = root.path
    return TemporaryFolder(Location(spark, _application_folders[app_id]), "scratch")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the ``with`` block on exit. They must not be read afterwards."""
    folder = create_scratch_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def resolve_output_folder(spark: SparkSession, output: str | None) -> Location:
    """Return a job's output location: ``output`` if given, otherwise a new scratch folder."""
    return Location(spark, output or create_scratch_folder(spark))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Within the block, delete shuffle files as each write finishes instead of waiting for garbage collection."""
    return with_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(rows: DataFrame, folder: TemporaryFolder | None = None) -> DataFrame:
    """Write the rows to Parquet and read them back, truncating lineage and giving the optimizer their actual size."""
    folder = folder or create_scratch_folder(rows.sparkSession)
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.literal)


class IterationCheckpointer:
    """Checkpoints each iteration's state, retaining only the latest ``keep`` checkpoints and no shuffle files."""

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._folders: list[TemporaryFolder] = []

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state, which may depend on the latest checkpoint but not on earlier ones."""
        self._remove_all_but(max(self._keep - 1, 1))
        self._folders.append(create_scratch_folder(rows.sparkSession))
        with eager_shuffle_cleanup(rows.sparkSession):
            state = materialize(rows, self._folders[-1])
        self._remove_all_but(self._keep)
        return state

    def _remove_all_but(self, n_latest: int) -> None:
        while len(self._folders) > n_latest:
            self._folders.pop(0).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
