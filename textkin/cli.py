"""Command-line interface: ``python -m textkin <job> --data FOLDER --output FOLDER [options]``.

Each public function in the job modules that takes a ``spark`` session is a subcommand, with its parameters as options.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType

from pyspark.sql import DataFrame, SparkSession

from textkin.plans import (
    estimates,
    families,
    ingest,
    lineage,
    pair_reports,
    pairs,
    predictions,
    pruning,
    retrieval,
    run_reports,
    samples,
    subjects,
    texts,
    timing,
    updates,
    weights,
)
from textkin.session import build_session
from textkin.sources.files import Location
from textkin.sources.store import StoredTable
from textkin.sources.tables import SCHEMAS, WORD_LISTS, get_input_paths
from textkin.streaming import similarity, tables

_MODULES = (
    *(
        ingest,
        texts,
        weights,
        samples,
        pairs,
        pruning,
        pair_reports,
        retrieval,
        updates,
        lineage,
    ),
    *(
        families,
        estimates,
        subjects,
        predictions,
        run_reports,
        timing,
        tables,
        similarity,
    ),
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
        if "spark" in inspect.signature(function).parameters
    }


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    required = parameter.default is parameter.empty
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    is_sequence = typing.get_origin(param_type) is Sequence
    subparser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        type=typing.get_args(param_type)[0] if is_sequence else param_type,
        nargs="+" if is_sequence else None,
        required=required,
        default=argparse.SUPPRESS,
        help=None if required else f"default: {parameter.default}",
    )


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="textkin", description="TF-IDF document similarity on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs(modules).items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__.split("\n")[0].replace("%", "%%"),
            description=job.__doc__,
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="store the job's rows instead of showing the first",
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.name != "data":
                _add_option(subparser, parameter)
                continue
            input_group = subparser.add_argument_group(
                "inputs", "a folder of tables or datasets, single tables, or both"
            )
            input_group.add_argument("--data", metavar="FOLDER")
            for table in SCHEMAS:
                input_group.add_argument(
                    f"--{table.replace('_', '-')}",
                    metavar="PATH",
                    default=argparse.SUPPRESS,
                )
    return parser


def _resolve_input_paths(
    spark: SparkSession, folder: str | None, overrides: dict[str, str]
) -> dict[str, str]:
    """Merge the folder's table paths with per-table overrides. Missing word lists are omitted so defaults apply."""
    paths = get_input_paths(folder) if folder else {}
    missing = [
        name
        for name in WORD_LISTS
        if paths and not Location(spark, paths[name]).exists()
    ]
    return {
        name: path for name, path in paths.items() if name not in missing
    } | overrides


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    parser = build_parser(modules)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("textkin").setLevel(logging.INFO)
    spark = build_session(f"textkin {job_name}")
    if "data" in options:
        overrides = {table: options.pop(table) for table in SCHEMAS if table in options}
        options["data"] = _resolve_input_paths(spark, options["data"], overrides)
    try:
        result_df = discover_jobs(modules)[job_name](spark, **options)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"textkin {job_name}: {error}\n")
    if save_path:
        StoredTable(Location(spark, save_path)).write(result_df)
    else:
        result_df.show(truncate=60)
