"""Jobs that run each operator on a folder containing ``documents.parquet`` (``pages.parquet`` for the web archive).

Each job returns one row per input row, with digests in place of texts and token ids, for auditing and comparison.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textkin.llm import bpe, language_model
from textkin.llm.exact_dedup import find_exact_duplicates
from textkin.llm.line_quality import evaluate_document_quality
from textkin.llm.minhash import MinHash
from textkin.llm.mixing import MixConfig, draw_sample
from textkin.llm.near_dedup import find_near_duplicates
from textkin.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from textkin.llm.suffix_dedup import remove_repeated_strings
from textkin.llm.suffixes import SuffixWindows
from textkin.llm.token_files import SequenceLayout, TokenFiles
from textkin.llm.warc import WebArchive
from textkin.sources.files import Location
from textkin.sources.scratch import resolve_output_folder

N_FOLDS, HELD_OUT_FOLD = 7, 2


def _table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(
        (Location(spark, folder) / f"{name}.parquet").required(f"table {name}").literal
    )


def near_duplicates(
    spark: SparkSession, folder: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Group documents with similar word shingle sets and keep the smallest id in each group."""
    groups = find_near_duplicates(
        _table(spark, folder), MinHash(shingle_words, threshold)
    )
    return groups.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "group_size",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    decoded = bpe.round_trip(_table(spark, folder), bpe.BpeCodec(tokenizer))
    return decoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def _is_held_out() -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % N_FOLDS)
        .eqNullSafe(HELD_OUT_FOLD)
        .alias("held_out")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds.

    Folds are assigned by hashing the document id; documents with a null id are always in the training set.
    """
    docs = _table(spark, folder)
    model = language_model.train(docs.filter(~_is_held_out()))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        _is_held_out(),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repeated_strings(
    spark: SparkSession, folder: str, match_bytes: int = 400
) -> DataFrame:
    """Remove long duplicate byte strings, returning each document's removal counts and a digest of what remains."""
    return remove_repeated_strings(
        _table(spark, folder), SuffixWindows(match_bytes)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(remaining) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
    )


def token_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all token ids to Arrow files as fixed-length sequences, then read each document back."""
    files = TokenFiles(resolve_output_folder(spark, output) / "tokens")
    files.write(_table(spark, folder), SequenceLayout(end_id), tokenizer)
    return files.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def repeated_sentences(
    spark: SparkSession, folder: str, n_sentences: int = 3
) -> DataFrame:
    """Remove previously seen sentence spans, returning each document's remaining text and removal counts."""
    return remove_repeated_sentences(_table(spark, folder), SpanRule(n_sentences))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics, detect boilerplate lines per source and flag the documents to keep."""
    return evaluate_document_quality(_table(spark, folder)).drop("row_key", "host")


def source_mix(
    spark: SparkSession, folder: str, token_share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Compute per-document sampling probabilities that balance sources, languages and topics, and draw the sample."""
    sample = draw_sample(
        _table(spark, folder), MixConfig(token_share=token_share, seed=seed)
    )
    return sample.select("doc_id", "strata.*", "n_tokens", "probability", "kept")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that differ only in whitespace and keep the longest in each group."""
    return find_exact_duplicates(_table(spark, folder)).drop("row_key")


def web_archive(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Archive all pages as WARC records, and read them back by looking up every URL in the capture index."""
    pages = _table(spark, folder, "pages")
    archive = WebArchive(resolve_output_folder(spark, output) / "archive")
    archive.write(pages, min_revisit_bytes=min_revisit_bytes)
    return archive.read(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
