"""Reports on the logged runs of the exhaustive and parallel searches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textkin.operators.joins import lookup
from textkin.operators.ranking import top_k
from textkin.sources.run_log import RUN_KINDS, RunLog, read_distinct_runs, read_runs
from textkin.sources.scratch import resolve_output_folder
from textkin.sources.store import StoredTable
from textkin.sources.tables import InputPaths, Tables

SETTING = ["experiment_id", "sample_name", "heuristic", "threshold"]


def _series_label(suffix: str) -> Column:
    return F.concat(
        "sample_name", F.when(F.col("heuristic"), suffix).otherwise("")
    ).alias("series")


def exact_time_report(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Write the chart data of total time by threshold for the exhaustive search."""
    runs = read_distinct_runs(Tables(spark, data), "exact", *SETTING, "total_time")
    report = runs.select(
        "run_id",
        "experiment_id",
        _series_label(" (heuristic)"),
        "threshold",
        "total_time",
    )
    return (
        StoredTable(resolve_output_folder(spark, output) / "exact_time_report")
        .write(report)
        .read()
    )


def report_thresholds(spark: SparkSession, data: InputPaths) -> DataFrame:
    """List each experiment's thresholds and flag whether its plain and heuristic parallel runs use the same set."""
    experiment_window = Window.partitionBy("experiment_id")
    return (
        read_runs(Tables(spark, data), "parallel")
        .groupBy("experiment_id", "threshold")
        .agg(
            F.bool_or(~F.col("heuristic")).alias("in_plain"),
            F.bool_or("heuristic").alias("in_heuristic"),
        )
        .select(
            "experiment_id",
            "threshold",
            F.row_number()
            .over(experiment_window.orderBy("threshold"))
            .alias("threshold_rank"),
            "in_plain",
            "in_heuristic",
            F.bool_and(F.col("in_plain") & F.col("in_heuristic"))
            .over(experiment_window)
            .alias("consistent"),
        )
    )


def parallel_time_report(
    spark: SparkSession, data: InputPaths, output: str | None = None
) -> DataFrame:
    """Write the mean total time of the parallel search by executor count.

    Experiments whose plain and heuristic runs used different thresholds cannot be charted, so they are excluded and
    written to ``refused_experiments``.
    """
    folder = resolve_output_folder(spark, output)
    inconsistent_ids = (
        report_thresholds(spark, data)
        .filter(~F.col("consistent"))
        .select("experiment_id")
        .distinct()
    )
    rejected_ids = (
        StoredTable(folder / "refused_experiments").write(inconsistent_ids).read()
    )
    runs = read_distinct_runs(
        Tables(spark, data), "parallel", *SETTING, "n_executors", "total_time"
    )
    report = (
        lookup(runs, rejected_ids, ["experiment_id"], "anti")
        .groupBy(*SETTING, "n_executors", _series_label("_h"))
        .agg(
            F.count("total_time").alias("n_runs"),
            F.avg("total_time").alias("total_time"),
        )
    )
    return StoredTable(folder / "parallel_time_report").write(report).read()


def run_log_merge(
    spark: SparkSession,
    data: InputPaths,
    output: str | None = None,
    sample_name: str | None = None,
) -> DataFrame:
    """Merge the exact and parallel run tables into the stored run log and return it, optionally filtered by sample."""
    tables = Tables(spark, data)
    run_log = RunLog(resolve_output_folder(spark, output) / "run_log")
    for kind in RUN_KINDS:
        run_log.merge(
            tables[f"{kind}_runs"].withColumn("run_kind", F.lit(kind)),
            tables.fingerprint(f"{kind}_runs"),
        )
    return (
        run_log.read() if sample_name is None else run_log.read(sample_name=sample_name)
    )


def _compute_mean_times(
    spark: SparkSession, data: InputPaths, kind: str, name: str, *by: str
) -> DataFrame:
    runs = read_distinct_runs(
        Tables(spark, data), kind, *SETTING, *by, "total_time"
    ).filter(F.col("total_time") > 0)
    return runs.groupBy(*SETTING, *by).agg(F.avg("total_time").alias(name))


def executor_speedup(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compute speedup and efficiency by executor count, using each setting's lowest count as the baseline."""
    mean_times = _compute_mean_times(
        spark, data, "parallel", "mean_time", "n_executors"
    ).filter(F.col("n_executors") > 0)
    setting_window = Window.partitionBy(SETTING).orderBy("n_executors")
    return (
        mean_times.withColumn(
            "base_executors", F.first("n_executors").over(setting_window)
        )
        .withColumn(
            "speedup", F.first("mean_time").over(setting_window) / F.col("mean_time")
        )
        .withColumn(
            "efficiency",
            F.col("speedup") * F.col("base_executors") / F.col("n_executors"),
        )
    )


def best_run_configuration(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Find the fastest executor and slice counts per setting and compute the speedup over the exhaustive search."""
    mean_times = _compute_mean_times(
        spark, data, "parallel", "parallel_time", "n_executors", "n_slices"
    )
    fastest = top_k(
        mean_times, SETTING, [F.round("parallel_time", 9), "n_executors", "n_slices"], 1
    ).drop("rank")
    comparison = fastest.join(
        _compute_mean_times(spark, data, "exact", "exact_time"), SETTING, "left"
    )
    return comparison.withColumn(
        "speedup", F.col("exact_time") / F.col("parallel_time")
    )


def heuristic_time_saving(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Compare run time and pair count with and without the length filter, across otherwise identical runs."""
    metrics = {"time_ratio": "total_time", "pairs_ratio": "pairs_count"}
    variant_conditions = {"plain": ~F.col("heuristic"), "filtered": F.col("heuristic")}
    mean_columns = [
        F.avg(F.when(condition, F.col(metric))).alias(f"{variant}_{metric}")
        for variant, condition in variant_conditions.items()
        for metric in metrics.values()
    ]

    def compute_variant_means(kind: str, *extra_keys: str) -> DataFrame:
        runs = read_distinct_runs(
            Tables(spark, data), kind, *SETTING, *extra_keys, *metrics.values()
        )
        runs = runs.dropna(subset=list(metrics.values()))
        paired_means = (
            runs.groupBy("experiment_id", "sample_name", "threshold", *extra_keys)
            .agg(*mean_columns)
            .drop(*extra_keys)
            .dropna()
        )
        return paired_means.withColumn("run_kind", F.lit(kind))

    ratios = [
        F.try_divide(F.sum(f"filtered_{m}"), F.sum(f"plain_{m}")).alias(name)
        for name, m in metrics.items()
    ]
    variant_means = compute_variant_means("exact").union(
        compute_variant_means("parallel", "n_executors", "n_slices")
    )
    return variant_means.groupBy("run_kind", "sample_name", "threshold").agg(
        F.count("*").alias("n_cells"), *ratios
    )


def run_count_reconciliation(spark: SparkSession, data: InputPaths) -> DataFrame:
    """Check that all exact and parallel runs of each setting reported the same pair count."""
    tables = Tables(spark, data)
    exact, parallel = (
        read_runs(tables, kind).select(*SETTING, F.col("pairs_count").alias(kind))
        for kind in RUN_KINDS
    )
    min_max_aggs = {
        f"{kind}_{agg_fn.__name__}": agg_fn(kind)
        for kind in RUN_KINDS
        for agg_fn in (F.min, F.max)
    }
    exact_missing = F.col("exact_min").isNull()
    parallel_missing = F.col("parallel_min").isNull()
    status = (
        F.when(exact_missing & parallel_missing, "no_counts")
        .when(parallel_missing, "exact_only")
        .when(exact_missing, "parallel_only")
        .when(F.least(*min_max_aggs) == F.greatest(*min_max_aggs), "agree")
        .otherwise("differ")
    )
    grouped_counts = exact.unionByName(parallel, allowMissingColumns=True).groupBy(
        SETTING
    )
    return grouped_counts.agg(
        *[expr.alias(name) for name, expr in min_max_aggs.items()]
    ).withColumn("status", status)
