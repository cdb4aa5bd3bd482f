"""Draw the three study samples: longest, shortest and random documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textkin.functions.text import char_count, has_min_words
from textkin.operators.joins import lookup
from textkin.operators.ranking import top_k
from textkin.sources.scratch import materialize

SAMPLE_NAMES = ("longest_docs", "shortest_docs", "random_docs")
SAMPLE_SIZE = 1000
SEED = 42

_NUM_SAMPLING_BUCKETS = 1000


def draw_samples(
    documents: DataFrame,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the longest, shortest and random samples of up to ``size`` eligible documents per collection.

    Adds ``sample_name`` and ``n_chars``. The first two samples are the head and tail of one ordering, by descending
    length and then id. The random sample is ordered by a hash of seed and id, so it is independent of row order and
    partitioning. Only ids and lengths are ranked; the text is joined back for the selected rows. Top-k runs in two
    stages, first per bucket of partitions and then across buckets, so no task has to read from every other task.
    """
    is_longest, is_shortest, is_random = (
        F.col("sample_name") == name for name in SAMPLE_NAMES
    )
    order = [
        F.when(is_longest, -F.col("n_chars")).when(is_shortest, F.col("n_chars")),
        F.when(is_random, F.md5(F.concat(F.lit(f"{seed}:"), "doc_id"))),
        F.when(is_shortest, F.col("doc_id")).desc(),
        "doc_id",
    ]
    lengths = documents.filter(has_min_words()).select(
        *by, "doc_id", char_count().alias("n_chars")
    )
    candidates = lengths.withColumn("sample_name", F.explode(F.lit(list(SAMPLE_NAMES))))
    candidates = candidates.withColumn(
        "heat", F.spark_partition_id() % _NUM_SAMPLING_BUCKETS
    )
    bucket_top_k = top_k(candidates, [*by, "sample_name", "heat"], order, size).drop(
        "heat", "rank"
    )
    sampled = top_k(bucket_top_k, [*by, "sample_name"], order, size).drop("rank")
    return lookup(documents, materialize(sampled), [*by, "doc_id"])
