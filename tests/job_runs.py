"""Helpers for running multiple jobs concurrently on the same input tables."""

import inspect
import shutil
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from textkin.cli import discover_jobs
from textkin.sources.scratch import materialize

JOBS = discover_jobs()
# Reference SQL by job name, for the jobs that define it.
REFERENCE_SQL = {
    name: sql
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (sql := vars(import_module(f"{job.__module__}_sql")).get(name.upper()))
}


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, data_dir: str, output_dir: Path
) -> dict[str, Future]:
    """Run the job given by the ``name`` parameter of each selected test that uses the calling fixture.

    Small jobs spend most of their time waiting, so they run concurrently, each with its own copy of the shared stages.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_job(name: str) -> DataFrame:
        if "output" not in inspect.signature(JOBS[name]).parameters:
            return materialize(JOBS[name](spark, data_dir))
        return materialize(
            JOBS[name](
                spark,
                data_dir,
                str(shutil.copytree(output_dir / "stages", output_dir / name)),
            )
        )

    with ThreadPoolExecutor(6) as executor:
        upstream_jobs = [JOBS["tfidf_vectors"], JOBS["vectorize_samples"]]
        list(
            executor.map(
                lambda job: job(spark, data_dir, f"{output_dir}/stages"), upstream_jobs
            )
        )
        return {name: executor.submit(run_job, name) for name in names}
