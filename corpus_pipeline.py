"""Pipeline from raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema, including extra columns. Handling of nulls, long texts, ties and duplicate rows is defined
by each stage's operator. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textkin.llm import bpe
from textkin.llm.exact_dedup import drop_exact_duplicates
from textkin.llm.frames import compact_write_conf
from textkin.llm.line_quality import clean_documents
from textkin.llm.mixing import sample_documents
from textkin.llm.near_dedup import drop_near_duplicates
from textkin.sources.files import Location
from textkin.sources.scratch import IterationCheckpointer


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines, recompute ``n_chars`` and drop null, short, repetitive or boilerplate-heavy texts."""
    cleaned = clean_documents(docs)
    return (
        cleaned.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else cleaned
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, weighting sources, languages and topics by the square root of their size."""
    return sample_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and the BPE ``ids`` for each row. A null text produces no tokens."""
    return bpe.encode(docs, bpe.BpeCodec())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs = spark.read.parquet((Location(spark, sf_dir) / "documents.parquet").literal)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with compact_write_conf(spark):
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
