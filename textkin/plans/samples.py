"""Jobs for the three study samples, from sampling to writing and comparing pair files."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkin.functions.scores import (
    THRESHOLDS,
    validate_thresholds,
    meets_threshold,
    round_score,
)
from textkin.functions.text import has_min_words
from textkin.operators.cleaning import cleaned_text_columns
from textkin.operators.joins import lookup
from textkin.operators.pairs import (
    PAIR_COLUMNS,
    ordered_id_columns,
    score_pairs,
    find_similar_documents,
)
from textkin.operators.sampling import SAMPLE_SIZE, SEED
from textkin.operators.tfidf import (
    count_terms_in_blocks,
    postings,
    compute_tfidf_vectors,
)
from textkin.plans.corpus_fit import fit_vocabulary
from textkin.plans.ingest import RawDatasets, load_datasets
from textkin.plans.study import SAMPLE_KEY, Run, Study, require_positive, read_stage
from textkin.sources.files import Location, encode_folder_name
from textkin.sources.literals import create_literal_df
from textkin.sources.pair_files import (
    EXHAUSTIVE_TREE,
    RunSetting,
    find_results,
    read_results,
)
from textkin.sources.scratch import materialize, resolve_output_folder
from textkin.sources.store import StoredTable, Version
from textkin.sources.tables import InputPaths, Tables

N_EXECUTORS = N_SLICES = (4,)
RUN_KEY = ["sample_name", "threshold", "heuristic"]
_RUN_SCHEMA = "sample_name string, threshold double, heuristic boolean"
_PAIR_KEY = ["doc_id_a", "doc_id_b"]

# Maximum absolute difference in a pair's similarity for two searches to count as matching.
TOLERANCE = 1e-5


def build_samples(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Select and persist three samples of eligible documents: longest, shortest and random."""
    study = Study.of_corpus(spark, data, output, sample_size, seed)
    return read_stage(study.samples).select("sample_name", "doc_id", "n_chars")


def tokenize_samples(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Clean and tokenize the sampled documents, and persist them for later runs."""
    study = Study.of_corpus(spark, data, output, sample_size, seed)
    return read_stage(study.tokens).select(
        "sample_name", "doc_id", *cleaned_text_columns()
    )


def vectorize_samples(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Fit TF-IDF on each sample independently, and persist the vectors, vocabulary and elapsed time."""
    study = Study.of_corpus(spark, data, output, sample_size, seed)
    term_ranks = read_stage(study.vocabulary).select("term_id", "term", "term_rank")
    weights = lookup(
        postings(read_stage(study.vectors), "sample_name", "doc_id"),
        term_ranks,
        ["term_id"],
    )
    return weights.select("sample_name", "doc_id", "term", "term_rank", "weight")


def exact_sweep(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    thresholds: Sequence[float] = THRESHOLDS,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Search each sample exhaustively and write its pairs for each threshold, with and without the length filter."""
    results = Study.of_corpus(spark, data, output, sample_size, seed).exhaustive_search(
        thresholds
    )
    return read_results(spark, results.values()).select(*RUN_KEY, *PAIR_COLUMNS)


def prefix_sweep(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    thresholds: Sequence[float] = THRESHOLDS,
    n_executors: Sequence[int] = N_EXECUTORS,
    n_slices: Sequence[int] = N_SLICES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Benchmark the pruned search on the samples for each threshold and parallelism configuration, and write its pairs.

    All configurations find the same pairs, so only those of the first are returned, each with its rarest shared term.
    """
    study = Study.of_corpus(spark, data, output, sample_size, seed)
    results = study.pruned_search(thresholds, n_executors, n_slices)
    first_config_results = [
        v
        for (_, run), v in results.items()
        if (run.n_executors, run.n_slices) == (n_executors[0], n_slices[0])
    ]
    return read_results(spark, first_config_results).select(
        *RUN_KEY, *PAIR_COLUMNS, "max_common_term"
    )


def similarity_experiment(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    datasets: Sequence[str] | None = None,
    thresholds: Sequence[float] = THRESHOLDS,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
    n_executors: Sequence[int] = (),
    n_slices: Sequence[int] = N_SLICES,
) -> DataFrame:
    """Run the study end to end on raw datasets: ingest, sample, tokenize, vectorize, write pair files and log runs.

    Resumes from the last completed stage. If ``n_executors`` is given, the pruned search is also benchmarked. Returns
    the size of each sample and the pair count of each exhaustive run.
    """
    thresholds = validate_thresholds(thresholds)
    sample_size = require_positive("sample size", sample_size)
    raw_datasets = RawDatasets(spark, data, datasets)
    folder = resolve_output_folder(spark, output)
    documents = load_datasets(raw_datasets, folder).documents.drop("line_id")
    dataset_names = sorted(
        name
        for (name,) in documents.filter(has_min_words())
        .select("dataset_name")
        .distinct()
        .collect()
    )
    schema = f"dataset_name string, {_RUN_SCHEMA}, n_docs bigint, n_terms bigint, pairs_count bigint"
    if not dataset_names:
        return create_literal_df(spark, [], schema)

    dataset_folders = {
        name: folder / encode_folder_name(name) for name in dataset_names
    }
    study = Study(
        Tables(spark, data),
        documents,
        raw_datasets.fingerprints,
        dataset_folders,
        folder,
        sample_size,
        seed,
    )
    results = study.exhaustive_search(thresholds)
    if n_executors:
        study.pruned_search(thresholds, n_executors, n_slices)

    runs = create_literal_df(
        spark,
        [{"dataset_name": name, **v.facts["run"]} for (name, _), v in results.items()],
        schema,
    )
    doc_counts = (
        read_stage(study.samples).groupBy(SAMPLE_KEY).agg(F.count("*").alias("n_docs"))
    )
    term_counts = (
        read_stage(study.vocabulary)
        .groupBy(SAMPLE_KEY)
        .agg(F.count("*").alias("n_terms"))
    )
    runs_with_counts = (
        runs.drop("n_docs", "n_terms")
        .join(doc_counts, SAMPLE_KEY)
        .join(term_counts, SAMPLE_KEY, "left")
    )
    return runs_with_counts.fillna(0, ["n_terms"]).select(runs.columns)


def _fill_missing_runs(
    spark: SparkSession, settings: Iterable[RunSetting], summary: DataFrame
) -> DataFrame:
    """Add rows with zero counts to a per-run summary for runs that produced no pairs."""
    runs = create_literal_df(
        spark,
        {(s.sample_name, s.threshold, s.heuristic) for s in settings},
        _RUN_SCHEMA,
    )
    return runs.join(summary, RUN_KEY, "left").fillna(
        0, [name for name, dtype in summary.dtypes if dtype == "bigint"]
    )


def _find_stored_runs(spark: SparkSession, tree: str) -> dict[RunSetting, Version]:
    """Find the results in a folder, deduplicating parallelism configurations by keeping the one with fewest tasks."""
    results = find_results(Location(spark, tree))
    runs_by_tasks_desc = sorted(
        results,
        key=lambda run: (run.n_executors or 0) * (run.n_slices or 0),
        reverse=True,
    )
    return {
        replace(run, n_executors=None, n_slices=None): results[run]
        for run in runs_by_tasks_desc
    }


def summarize_results(spark: SparkSession, results: str) -> DataFrame:
    """Summarize each result in a ``seq_result`` or ``mr_result`` folder using only the stored files."""
    return _summarize_runs(spark, _find_stored_runs(spark, results))


def _index_by_setting(results: Mapping[Run, Version]) -> dict[RunSetting, Version]:
    return {setting: version for (_, setting), version in results.items()}


def _summarize_runs(
    spark: SparkSession, found: Mapping[RunSetting, Version]
) -> DataFrame:
    exploded_pairs = read_results(spark, found.values()).withColumn(
        "doc_id", F.explode(F.array(*_PAIR_KEY))
    )
    summary = exploded_pairs.groupBy(RUN_KEY).agg(
        F.shiftright(F.count("*"), 1).alias("pairs_count"),
        F.count_distinct("doc_id").alias("n_docs"),
        F.min("similarity").alias("min_similarity"),
        F.max("similarity").alias("max_similarity"),
    )
    return _fill_missing_runs(spark, found, summary)


def pair_files_reload(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Write the pair files of the exhaustive search, then read them back and summarize each result."""
    study = Study.of_corpus(spark, data, output, sample_size, seed)
    written_results = _index_by_setting(study.exhaustive_search(THRESHOLDS))
    # The directory may also contain results for other thresholds, possibly computed from different input.
    stored_results = find_results(study.folders["corpus"] / EXHAUSTIVE_TREE)
    return _summarize_runs(
        spark, {setting: stored_results[setting] for setting in written_results}
    )


def first_pair_with_text(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    thresholds: Sequence[float] = THRESHOLDS,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return each run's first pair, ordered by descending vector length, with the cleaned text of both documents."""
    study = Study.of_corpus(spark, data, output, sample_size, seed)
    results = study.exhaustive_search(thresholds)
    pairs = read_results(spark, results.values())
    vectors = read_stage(study.vectors)

    doc_sort_key = F.struct(
        (-round_score("vector_length")).alias("shortness"), "doc_id"
    )
    for side in _PAIR_KEY:
        sort_keys_df = vectors.select(
            "sample_name",
            F.col("doc_id").alias(side),
            doc_sort_key.alias(f"{side}_place"),
        )
        pairs = lookup(pairs, sort_keys_df, ["sample_name", side])
    sort_columns = [f"{side}_place" for side in _PAIR_KEY]
    ordered_pair = F.struct(
        F.least(*sort_columns).alias("first"),
        F.greatest(*sort_columns).alias("second"),
        "similarity",
    )
    first_pairs = pairs.groupBy(RUN_KEY).agg(
        F.count("*").alias("pairs_count"), F.min(ordered_pair).alias("pair")
    )

    id_columns = [
        F.col(f"pair.{side}.doc_id").alias(f"{side}_doc_id")
        for side in ("first", "second")
    ]
    report = first_pairs.select(*RUN_KEY, "pairs_count", *id_columns, "pair.similarity")
    tokens = read_stage(study.tokens).select(
        "sample_name", "doc_id", F.array_join("cleaned", " ")
    )
    for side in ("first", "second"):
        texts = tokens.toDF("sample_name", f"{side}_doc_id", f"{side}_tokens")
        report = lookup(report, texts, ["sample_name", f"{side}_doc_id"])
    return _fill_missing_runs(spark, (setting for _, setting in results), report)


def compare_results(
    spark: SparkSession, exact: str, pruned: str, output: str | None = None
) -> DataFrame:
    """Compare two stored result folders pair by pair and write the mismatches to ``differing_pairs``."""
    return _compare_runs(
        spark, _find_stored_runs(spark, exact), _find_stored_runs(spark, pruned), output
    )


def _compare_runs(
    spark: SparkSession,
    exact: Mapping[RunSetting, Version],
    pruned: Mapping[RunSetting, Version],
    output: str | None,
) -> DataFrame:
    pair_dfs, settings = [], []
    for name, results in (("exact", exact), ("pruned", pruned)):
        pairs = read_results(spark, results.values()).withColumns(ordered_id_columns())
        pair_dfs.append(
            pairs.select(*RUN_KEY, *_PAIR_KEY, F.col("similarity").alias(name))
        )
        settings += results

    diff_type = (
        F.when(F.col("pruned").isNull(), "missing")
        .when(F.col("exact").isNull(), "extra")
        .when(F.abs(F.col("exact") - F.col("pruned")) > TOLERANCE, "changed")
    )
    comparison = materialize(
        pair_dfs[0]
        .join(pair_dfs[1], RUN_KEY + _PAIR_KEY, "full")
        .withColumn("difference", diff_type)
    )
    StoredTable(resolve_output_folder(spark, output) / "differing_pairs").write(
        comparison.filter(F.col("difference").isNotNull())
    )

    diff_counts = [
        F.count_if(F.col("difference") == kind).alias(f"n_{kind}")
        for kind in ("missing", "extra", "changed")
    ]
    pair_counts = [F.count(side).alias(f"n_{side}") for side in ("exact", "pruned")]
    summary = comparison.groupBy(RUN_KEY).agg(*pair_counts, *diff_counts)
    is_match = F.col("n_missing") + F.col("n_extra") + F.col("n_changed") == 0
    return _fill_missing_runs(spark, settings, summary).withColumn("agree", is_match)


def path_agreement(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    thresholds: Sequence[float] = THRESHOLDS,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Run the exhaustive and pruned searches on the samples and check that they find the same pairs."""
    study = Study.of_corpus(spark, data, output, sample_size, seed)
    exact = study.exhaustive_search(thresholds)
    pruned = study.pruned_search(thresholds, N_EXECUTORS, N_SLICES)
    return _compare_runs(
        spark,
        _index_by_setting(exact),
        _index_by_setting(pruned),
        study.folders["corpus"].path,
    )


def sample_fit_drift(
    spark: SparkSession,
    data: InputPaths,
    threshold: float = 0.5,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """List each sample's pairs that meet the threshold under TF-IDF fitted on the sample, the full corpus, or both."""
    study = Study.of_corpus(spark, data, None, sample_size, seed)
    term_counts = materialize(count_terms_in_blocks(read_stage(study.tokens)))
    vectors_by_fit = {
        "sample": read_stage(study.vectors),
        "corpus": materialize(
            compute_tfidf_vectors(term_counts, fit_vocabulary(spark, data))
        ),
    }
    pair_dfs = [
        find_similar_documents(vectors, threshold, ["sample_name"])
        for vectors in vectors_by_fit.values()
    ]
    pairs = (
        pair_dfs[0]
        .unionByName(pair_dfs[1])
        .select("sample_name", *_PAIR_KEY)
        .distinct()
    )

    join_keys_a, join_keys_b = (
        {"sample_name": "sample_name", "doc_id": side} for side in _PAIR_KEY
    )
    for name, vectors in vectors_by_fit.items():
        scored_pairs = score_pairs(pairs, vectors, join_keys_a, vectors, join_keys_b)
        pairs = scored_pairs.withColumnRenamed("similarity", f"{name}_similarity").drop(
            "n_shared"
        )
    is_sample_match = meets_threshold("sample_similarity", threshold)
    is_corpus_match = meets_threshold("corpus_similarity", threshold)
    found_by = (
        F.when(is_sample_match & is_corpus_match, "both")
        .when(is_sample_match, "sample_only")
        .otherwise("corpus_only")
    )
    return pairs.withColumn("found_by", found_by)
