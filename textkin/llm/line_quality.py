"""Quality filtering based on cross-document line frequency.

A line shared by many documents from the same host is treated as boilerplate, such as a header, menu or licence notice.
Boilerplate lines are removed, and documents with too little remaining text are rejected.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textkin.llm import arrays
from textkin.llm.arrays import TokenizedWords, segment_sums, hash_integers
from textkin.llm.frames import keyed, map_texts, row_key, store, store_result

REPEAT_WINDOW = 8

_SYMBOL_PATTERN = "[#*$%&|<>]"
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_METRICS_SCHEMA = (
    f"{', '.join(f'{name} long' for name in _COUNT_COLUMNS)}, content long, "
    "lines array<struct<line: long, line_number: int, line_words: int>>"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it occurs in more than ``line_share`` of a host's documents, with that count clamped
    between ``least_line_limit`` and ``greatest_line_limit``. A document must have at least ``min_words`` before and
    after boilerplate removal, have at most ``max_repeat_percent`` of its words in repeated n-grams, and retain at least
    ``min_kept_percent`` of its words.
    """

    line_share: float = 0.005
    least_line_limit: int = 10
    greatest_line_limit: int = 10_000
    min_words: int = 20
    max_repeat_percent: int = 30
    min_kept_percent: int = 50


def evaluate_document_quality(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's text metrics, its boilerplate lines and whether it passes the quality filters.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in an
    8-gram that is repeated within the text); ``base_failed`` flags texts that are too short or too repetitive.
    ``removed_lines`` holds the zero-based indices of the boilerplate lines and ``n_removed_words`` their word count.
    ``depleted`` flags rows with too little text after removal, and ``kept`` is true if neither flag is set.

    Boilerplate matching normalises case, whitespace and digits; blank lines are never removed. Duplicate documents,
    including identical rows, are counted once and get the same result; deduplication is a separate step. Null text has
    no words and fails, null ids are passed through, and a null host forms its own group. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.
    """
    keyed_df = docs.select("doc_id", row_key(), F.xxhash64(host).alias("host"), "text")
    return store_result(
        docs.sparkSession,
        lambda: _apply_quality_thresholds(
            store(map_texts(keyed_df, _compute_text_metrics, _METRICS_SCHEMA)), limits
        ),
    )


def clean_documents(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows kept by ``evaluate_document_quality``, with all columns and boilerplate removed from ``text``."""
    join_key = F.concat_ws(":", "row_key", "host").alias("place")
    passed_df = (
        evaluate_document_quality(docs, host, limits)
        .filter("kept")
        .select(join_key, "removed_lines")
        .distinct()
    )
    joined_df = (
        keyed(docs, F.xxhash64(host).alias("host"))
        .select(join_key, "document")
        .join(store(passed_df), "place")
    )
    lines = F.filter(
        F.split("document.text", "\n"),
        lambda _, index: ~F.array_contains("removed_lines", index),
    )
    cleaned_text = F.when(
        F.size("removed_lines") > 0, F.array_join(lines, "\n")
    ).otherwise(F.col("document.text"))
    return joined_df.select(
        F.col("document").withField("text", cleaned_text).alias("document")
    ).select("document.*")


def _apply_quality_thresholds(
    metrics_df: DataFrame, limits: QualityThresholds
) -> DataFrame:
    lines = metrics_df.select("row_key", "host", "content", F.inline("lines"))
    boilerplate = lines.join(
        _find_boilerplate_lines(metrics_df, lines, limits), ["host", "line"], "semi"
    )
    removals = boilerplate.groupBy("row_key", "host").agg(
        F.collect_set(F.struct("line_number", "line_words")).alias("hits")
    )
    annotated_df = metrics_df.join(removals, ["row_key", "host"], "left").withColumns(
        {
            "removed_lines": F.expr("coalesce(sort_array(hits.line_number), array())"),
            "n_removed_words": F.expr(
                "coalesce(aggregate(hits.line_words, 0L, (total, n) -> total + n), 0)"
            ),
        }
    )

    n_words = F.col("n_words")
    n_remaining = F.col("n_words") - F.col("n_removed_words")
    failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    depleted = (n_remaining < n_words) & (
        (n_remaining < limits.min_words)
        | (100 * n_remaining < limits.min_kept_percent * n_words)
    )
    flag_cols = (
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
    )
    return annotated_df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        *flag_cols,
        "removed_lines",
        "n_removed_words",
        "row_key",
        "host",
    )


def _find_boilerplate_lines(
    metrics_df: DataFrame, lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return the ``host`` and ``line`` pairs whose distinct document count exceeds the host's threshold."""
    host_limits = metrics_df.groupBy("host").agg(
        (F.count_distinct("content") * limits.line_share).alias("limit")
    )
    line_counts = lines.groupBy("host", "line").agg(
        F.count_distinct("content").alias("n_documents")
    )
    candidates = line_counts.filter(
        F.col("n_documents") > limits.least_line_limit
    ).join(store(host_limits), "host")
    exceeds_limit = F.col("n_documents") > F.least(
        "limit", F.lit(limits.greatest_line_limit)
    )
    return store(candidates.filter(exceeds_limit).select("host", "line"))


def _compute_text_metrics(texts: pa.Array) -> dict:
    text_lines = pc.split_pattern(texts, "\n")
    line_offsets = text_lines.offsets.to_numpy()
    words = TokenizedWords(text_lines.values)
    word_offsets = words.offsets[line_offsets]

    nonblank_indices = np.flatnonzero(words.counts)
    doc_indices = np.searchsorted(line_offsets, nonblank_indices, side="right") - 1
    nonblank_offsets = np.searchsorted(nonblank_indices, line_offsets)
    line_codes = text_lines.values.dictionary_encode().indices.to_numpy()[
        nonblank_indices
    ]
    n_distinct_lines = np.bincount(
        arrays.sorted_distinct(doc_indices << 32 | line_codes) >> 32,
        minlength=len(texts),
    )

    normalized_words = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), "[0-9]+", "0"
    )
    line_hashes = _hash_sequences(
        arrays.hash_strings(normalized_words)[words.codes], words.offsets
    )[nonblank_indices]
    line_fields = {
        "line": line_hashes.view(np.int64),
        "line_number": (nonblank_indices - line_offsets[doc_indices]).astype(np.int32),
        "line_words": words.counts[nonblank_indices].astype(np.int32),
    }
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": segment_sums(
            pc.utf8_length(words.distinct).to_numpy()[words.codes], word_offsets
        ),
        "n_symbols": segment_sums(
            pc.count_substring_regex(words.distinct, _SYMBOL_PATTERN).to_numpy()[
                words.codes
            ],
            word_offsets,
        ),
        "n_dup_lines": np.diff(nonblank_offsets) - n_distinct_lines,
        "n_repeat_words": _count_repeat_words(words.codes, word_offsets),
        "content": _hash_sequences(line_hashes, nonblank_offsets).view(np.int64),
        "lines": arrays.to_list_array(
            nonblank_offsets, pa.record_batch(line_fields).to_struct_array()
        ),
    }


def _hash_sequences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Combine each segment of hashes into a single order-sensitive hash."""
    positions = arrays.concat_ranges(0, np.diff(offsets)).view(np.uint64)
    return segment_sums(hash_integers(hashes + positions), offsets)


def _count_repeat_words(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    doc_word_hashes = hash_integers(
        np.repeat(np.arange(len(sizes)) << 32, sizes) | codes
    )
    starts = arrays.concat_ranges(
        offsets[:-1], np.maximum(sizes - REPEAT_WINDOW + 1, 0)
    )
    window_hashes = arrays.hash_windows(doc_word_hashes, REPEAT_WINDOW)[starts]
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = pa.array(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    )
    repeated_starts = starts[
        pc.is_in(window_hashes, duplicate_hashes).to_numpy(zero_copy_only=False)
    ]
    is_repeated = np.zeros(len(codes), bool)
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return segment_sums(is_repeated, offsets)
