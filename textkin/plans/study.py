"""Persisted stages of the study: samples, their tokens and vectors, and the pairs found by each search.

Each dataset's stages are stored in its ``samples_<size>`` folder. A stage is rebuilt only if it is missing, incomplete
or was built from different inputs or parameters. All datasets that need a stage are processed in the same Spark jobs.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace
from functools import cached_property
from itertools import product

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from textkin.functions.scores import validate_thresholds
from textkin.functions.tiles import TileSearch, SearchVariant
from textkin.operators.cleaning import clean_documents
from textkin.operators.copies import CopyGroups
from textkin.operators.joins import lookup, repartition_if_small
from textkin.operators.pairs import PAIR_COLUMNS, to_document_pairs
from textkin.operators.sampling import SAMPLE_NAMES, draw_samples
from textkin.operators.search import benchmark_searches
from textkin.operators.tfidf import (
    build_vocabulary,
    compute_document_frequencies,
    count_terms_in_blocks,
    decode_term_ids,
    compute_tfidf_vectors,
)
from textkin.plans.corpus_fit import TfidfFit, load_or_fit_tfidf, load_lexicon
from textkin.sources.files import Location
from textkin.sources.literals import create_literal_df
from textkin.sources.pair_files import RunSetting, write_results
from textkin.sources.run_log import RunLog, stable_id
from textkin.sources.scratch import materialize, resolve_output_folder
from textkin.sources.store import (
    MultiTableWriter,
    StoredTable,
    Version,
    read_all,
    stage_tables_by_key,
)
from textkin.sources.tables import WORD_LISTS, InputPaths, Tables, fingerprint

SAMPLE_KEY = ["dataset_name", "sample_name"]

# A dataset name and the setting of a search run on that dataset.
Run = tuple[str, RunSetting]


def require_positive(name: str, value: int) -> int:
    """Return ``value``, or raise ``ValueError`` if it is less than 1."""
    if value < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")
    return value


def build_settings_grid(
    thresholds: Sequence[float],
    n_executors: int | None = None,
    n_slices: Sequence[int] = (),
) -> list[RunSetting]:
    """Build settings for all samples, with and without the length filter; exhaustive unless ``n_executors`` is set."""
    splits = [(None, None)]
    if n_executors is not None:
        splits = [
            (
                require_positive("n_executors", n_executors),
                require_positive("n_slices", n),
            )
            for n in n_slices
        ]
    grid = product(
        SAMPLE_NAMES,
        validate_thresholds(thresholds),
        (False, True),
        dict.fromkeys(splits),
    )
    return [RunSetting(*params, *split) for *params, split in grid]


def variant_of(setting: RunSetting) -> SearchVariant:
    return SearchVariant(setting.threshold, setting.heuristic, setting.n_slices or 1)


def build_search(settings: Sequence[RunSetting]) -> TileSearch:
    """Build a search that covers the given settings, which must come from the same grid."""
    return TileSearch(
        tuple(dict.fromkeys(map(variant_of, settings))),
        prune=settings[0].n_executors is not None,
    )


def run_id(setting: RunSetting, experiment_id: int) -> int:
    return stable_id(experiment_id, asdict(setting))


def build_run_record(
    setting: RunSetting, experiment_id: int, sample_size: int, tally: Row | None
) -> dict:
    """Build the run log record for one search run.

    The exhaustive search models a single process, so its task times are summed; the pruned search reports its slowest
    task. ``tally`` is None for a sample without vectors, because nothing was searched.
    """
    run_kind = "parallel"
    time_column = "exec_time"
    time_metric = "longest_seconds"
    if setting.n_executors is None:
        run_kind = "exact"
        time_column = "cosine_time"
        time_metric = "task_seconds"
    return asdict(setting) | {
        "run_kind": run_kind,
        "run_id": run_id(setting, experiment_id),
        "experiment_id": experiment_id,
        "sample_size": sample_size,
        "pairs_count": tally.n_pairs if tally else 0,
        time_column: tally[time_metric] if tally else 0.0,
        "finished_at": time.time(),
    }


class Study:
    """Similarity search benchmark over one or more datasets.

    ``documents`` has the columns ``dataset_name``, ``doc_id``, ``title`` and ``text``. ``folders`` maps each dataset to
    the folder for its stages, and ``input_fingerprints`` maps it to the fingerprint of its documents. Runs are recorded
    in the run log under ``output``.
    """

    def __init__(
        self,
        tables: Tables,
        documents: DataFrame,
        input_fingerprints: Mapping[str, str],
        folders: Mapping[str, Location],
        output: Location,
        size: int,
        seed: int,
    ):
        self._tables = tables
        self._documents = documents
        self._log = RunLog(output / "run_log")
        self._size = require_positive("sample size", size)
        self._seed = seed
        self._drawn_from = {
            name: fingerprint(input_fp, size, seed)
            for name, input_fp in input_fingerprints.items()
        }
        self.folders = {
            name: folder / f"samples_{size}" for name, folder in folders.items()
        }
        self._groups: dict[tuple[str, ...], CopyGroups] = {}

    @classmethod
    def of_corpus(
        cls,
        spark: SparkSession,
        data: InputPaths,
        output: str | None,
        size: int,
        seed: int,
    ) -> "Study":
        """Create a study of the ``corpus`` table, stored directly in the output folder."""
        tables = Tables(spark, data)
        folder = resolve_output_folder(spark, output)
        documents = tables["corpus"].select(
            F.lit("corpus").alias("dataset_name"), "doc_id", "title", "text"
        )
        return cls(
            tables,
            documents,
            {"corpus": tables.fingerprint("corpus")},
            {"corpus": folder},
            folder,
            size,
            seed,
        )

    @cached_property
    def _cleaned_from(self) -> dict[str, str]:
        word_lists_fp = self._tables.fingerprint(*WORD_LISTS)
        return {
            name: fingerprint(sample_fp, word_lists_fp)
            for name, sample_fp in self._drawn_from.items()
        }

    def _stage(
        self,
        name: str,
        fingerprints: Mapping[str, str],
        build: Callable[[list], DataFrame],
    ) -> dict[str, Version]:
        tables = {
            dataset: StoredTable(folder / name)
            for dataset, folder in self.folders.items()
        }
        return stage_tables_by_key(
            tables, "dataset_name", fingerprints, build, partition_by=["sample_name"]
        )

    @cached_property
    def samples(self) -> dict[str, Version]:
        """The persisted samples, including titles and texts."""

        def build(datasets: list[str]) -> DataFrame:
            documents = self._documents.filter(F.col("dataset_name").isin(datasets))
            return draw_samples(documents, self._size, self._seed, ["dataset_name"])

        return self._stage("samples", self._drawn_from, build)

    @cached_property
    def tokens(self) -> dict[str, Version]:
        """The cleaned terms of the sampled documents."""

        def build(datasets: list[str]) -> DataFrame:
            return clean_documents(
                read_stage(self.samples, datasets).drop("n_chars"),
                load_lexicon(self._tables),
            )

        return self._stage("tokens", self._cleaned_from, build)

    def _counts(self, datasets: list[str]) -> DataFrame:
        return count_terms_in_blocks(
            repartition_if_small(
                read_stage(self.tokens, datasets), *SAMPLE_KEY, "doc_id"
            ),
            SAMPLE_KEY,
        )

    @cached_property
    def vocabulary(self) -> dict[str, Version]:
        """The vocabulary of each sample."""
        tokens = self.tokens

        def build(datasets: list[str]) -> DataFrame:
            return build_vocabulary(
                compute_document_frequencies(self._counts(datasets), SAMPLE_KEY),
                SAMPLE_KEY,
            )

        return self._stage("tfidf/vocabulary", _get_stage_fingerprints(tokens), build)

    @cached_property
    def vectors(self) -> dict[str, Version]:
        """The TF-IDF vectors of the sampled documents, based on each sample's vocabulary."""
        vocabulary = self.vocabulary

        def build(datasets: list[str]) -> DataFrame:
            return compute_tfidf_vectors(
                materialize(self._counts(datasets)),
                read_stage(vocabulary, datasets),
                SAMPLE_KEY,
            )

        return self._stage("tfidf/vectors", _get_stage_fingerprints(vocabulary), build)

    def own_fit(self, dataset: str, sample_name: str) -> TfidfFit:
        """Load or fit TF-IDF for a single sample, so it is timed separately. ``vectors`` fits all samples at once."""
        tokens = self.tokens[dataset]
        folder = self.folders[dataset] / "tfidf_by_sample" / sample_name
        return load_or_fit_tfidf(
            folder,
            self._cleaned_from[dataset],
            lambda: tokens.read(sample_name=sample_name),
        )

    def exhaustive_search(self, thresholds: Sequence[float]) -> dict[Run, Version]:
        """Run, time and store the search that scores every pair with a shared term, for each threshold and variant."""
        return self._record(self._search(build_settings_grid(thresholds)))

    def pruned_search(
        self,
        thresholds: Sequence[float],
        n_executors: Sequence[int],
        n_slices: Sequence[int],
    ) -> dict[Run, Version]:
        """Run, time and store the pruned search for each threshold, variant, task count and slice count per task."""
        grids = [
            build_settings_grid(thresholds, executors, n_slices)
            for executors in n_executors
        ]
        return self._record(
            {
                run: version
                for grid in grids
                for run, version in self._search(grid).items()
            }
        )

    def _search(self, settings: list[RunSetting]) -> dict[Run, Version]:
        runs = list(product(self.folders, settings))
        tables = {
            (dataset, setting): setting.table(self.folders[dataset])
            for dataset, setting in runs
        }
        results = {
            run: table.current(self._cleaned_from[run[0]])
            for run, table in tables.items()
        }
        if missing := [run for run in runs if results[run] is None]:
            results.update(
                zip(
                    missing,
                    self._run(
                        missing, MultiTableWriter([tables[run] for run in missing])
                    ),
                )
            )
        return results

    def _run(self, runs: list[Run], writer: MultiTableWriter) -> list[Version]:
        """Execute runs with the same ``n_executors``, partitioning the vectors once and timing each run in the tasks."""
        datasets = tuple(sorted({dataset for dataset, _ in runs}))
        groups = self._groups.setdefault(
            datasets, CopyGroups(read_stage(self.vectors, datasets), SAMPLE_KEY)
        )
        settings = [setting for _, setting in runs]
        n_tasks = runs[0][1].n_executors
        search = replace(build_search(settings), shared_terms=bool(n_tasks))
        inter_group, metrics = benchmark_searches(
            groups.originals, search, SAMPLE_KEY, n_tasks
        )
        keys = [
            (name, setting.sample_name, search.variants.index(variant_of(setting)))
            for name, setting in runs
        ]

        intra_group = groups.inner_pairs().withColumn(
            "variant", F.explode(F.lit(list(range(len(search.variants)))))
        )
        pairs = inter_group.union(intra_group.select(inter_group.columns)).select(
            "*", *[f"a.{name}" for name in SAMPLE_KEY]
        )
        pairs = to_document_pairs(pairs, groups)
        columns = list(PAIR_COLUMNS)
        if search.shared_terms:
            vocabulary = read_stage(self.vocabulary, datasets)
            pairs = decode_term_ids(
                pairs, vocabulary, "last_term_id", "max_common_term", ["dataset_name"]
            )
            columns.append("max_common_term")

        schema = (
            f"dataset_name string, sample_name string, variant long, {writer.PART} int"
        )
        partition_ids = create_literal_df(
            pairs.sparkSession,
            [(*key, index) for index, key in enumerate(keys)],
            schema,
        )
        run_pairs = lookup(pairs, partition_ids, [*SAMPLE_KEY, "variant"]).select(
            writer.PART, *columns
        )
        write_results(materialize(run_pairs), writer)
        metrics = {row[:3]: row for row in metrics.collect()}
        metadata = [
            self._facts(run, metrics.get(key))
            for run, key in zip(runs, keys, strict=True)
        ]
        return writer.commit(run_pairs.select(columns), metadata)

    def _facts(self, run: Run, tally: Row | None) -> dict:
        """Build a run's commit metadata. Samples are fitted together, so there is no per-sample ``tfidf_time``."""
        dataset, setting = run
        input_fingerprint = self._cleaned_from[dataset]
        record = build_run_record(
            setting, stable_id(dataset, input_fingerprint), self._size, tally
        )
        return {"fingerprint": input_fingerprint, "run": record}

    def _record(self, results: dict[Run, Version]) -> dict[Run, Version]:
        self._log.record([version.facts["run"] for version in results.values()])
        return results


def read_stage(
    stage: Mapping[str, Version], datasets: Sequence[str] | None = None
) -> DataFrame:
    """Read a stage's rows for the given datasets, or for all datasets by default."""
    return read_all([stage[dataset] for dataset in datasets or stage])


def _get_stage_fingerprints(stage: Mapping[str, Version]) -> dict[str, str]:
    """Return fingerprints that pin the next stage to these versions: term ids depend on the datasets fitted together."""
    return {dataset: fingerprint(version.facts) for dataset, version in stage.items()}
