"""Passage deduplication using a sliding window of sentences.

Every minimal run of consecutive sentences that meets the length threshold is hashed. The hashes are joined across the
whole corpus, and a sentence is removed if it falls within a span that occurred earlier.

A long passage may contain no such run, because it starts and ends mid-sentence or has no punctuation at all. It is
then represented by a fragment of its words. Selection is content-defined, so every copy yields the same fragment.
"""

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textkin.llm import arrays
from textkin.llm.arrays import Batches
from textkin.llm.frames import (
    BATCH_BYTES,
    id_sort_fields,
    map_texts,
    row_key,
    store,
    store_result,
    text_or_empty,
    schema_with_doc_id,
)

# A sentence ends at a newline, a full-width terminator, or . ! ? followed by optional closing quotes and whitespace.
_SENTENCE_END = re.compile(r"""[.!?\n。！？](?:(?<![.!?])|["')\]’”]*\s)\s*""")
_SPANS_SCHEMA = "spans array<struct<hash: long, check: int, first: int, stop: int>>, echoes array<array<int>>"


def split_sentences(text: str) -> list[str]:
    """Split text into sentences, keeping trailing whitespace so they concatenate to the input. Blank text has none."""
    content_start = len(text) - len(text.lstrip())
    ends = [match.end() for match in _SENTENCE_END.finditer(text, content_start)]
    if content_start < len(text) and ends[-1:] != [len(text)]:
        ends.append(len(text))
    return [text[start:stop] for start, stop in pairwise([0, *ends])]


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for the spans used in deduplication.

    A run of sentences qualifies if it has ``n_sentences`` and ``min_words``, or ``ample_words`` in fewer sentences.
    ``min_words`` prevents a few short, common sentences from matching by chance. Any ``passage_words`` consecutive
    words contain a span: either a qualifying run between their first and last sentence, or a fragment of
    ``ample_words``.
    """

    n_sentences: int = 3
    min_words: int = 20
    ample_words: int = 30
    passage_words: int = 50

    def __post_init__(self):
        if (
            self.n_sentences < 1
            or not 1 <= self.min_words <= self.ample_words <= self.passage_words
        ):
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= ample_words <= passage_words"
            )

    def spans(self, texts: pa.Array) -> dict:
        """Return the hashes of each text's distinct ``spans``, with their start and stop word indices.

        A span that occurred earlier in the same text is a duplicate regardless of the other texts. These are returned
        as ``echoes``, without hashes and with overlaps merged, so a highly repetitive text adds little shuffle data.
        """
        sentences = [split_sentences(text) for text in texts.to_pylist()]
        words = arrays.TokenizedWords(
            pa.array(
                [" ".join(sentence.split()) for doc in sentences for sentence in doc],
                pa.string(),
            )
        )
        offsets = words.offsets[
            arrays.sizes_to_offsets([len(doc) for doc in sentences])
        ]
        hashes = arrays.hash_strings(words.distinct)[words.codes]
        # Runs match only if their sentence boundaries do, so the first word of a sentence gets a different hash.
        boundary_hashes = hashes.copy()
        boundary_hashes[words.offsets[:-1]] += 1

        runs = self._runs(words, offsets)
        fragments = self._fragments(words, offsets, hashes)
        digests = np.concatenate(
            [_hash_spans(boundary_hashes, runs), _hash_spans(hashes, fragments)]
        )
        bounds = np.concatenate([runs, fragments])
        order = np.argsort(bounds[:, 0], kind="stable")
        return _group_spans_by_text(bounds[order], digests[order], offsets)

    def _runs(self, words: arrays.TokenizedWords, offsets: np.ndarray) -> np.ndarray:
        """Return the word bounds of the shortest qualifying runs that start and that end at each sentence.

        These cover every longer run, so a duplicate run of any length is detected in full.
        """
        n_sentences = len(words.counts)
        indices = np.arange(len(words.counts))
        forward = indices << 32 | self._stops(words.counts)
        backward = (n_sentences - self._stops(words.counts[::-1])) << 32 | (
            n_sentences - indices
        )
        runs = np.column_stack(
            np.divmod(
                arrays.sorted_distinct(np.concatenate([forward, backward])), 1 << 32
            )
        )
        runs = words.offsets[runs[(runs[:, 0] >= 0) & (runs[:, 1] <= n_sentences)]]
        return runs[
            runs[:, 1] <= offsets[arrays.find_segment_indices(offsets, runs[:, 0]) + 1]
        ]

    def _fragments(
        self, words: arrays.TokenizedWords, offsets: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """For each passage without a qualifying run, select the fragment whose first word has the minimum hash."""
        passage_starts = arrays.concat_ranges(
            offsets[:-1], np.maximum(np.diff(offsets) - self.passage_words + 1, 0)
        )
        run_stops = np.append(
            words.offsets.take(self._stops(words.counts), mode="clip"), offsets[-1]
        )
        next_run_stops = np.repeat(run_stops[1:], words.counts)
        uncovered = passage_starts[
            next_run_stops[passage_starts] >= passage_starts + self.passage_words
        ]
        starts = arrays.sorted_distinct(
            arrays.window_argmin(hashes, self.passage_words - self.ample_words + 1)[
                uncovered
            ]
        )
        return np.column_stack([starts, starts + self.ample_words])

    def _stops(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the stop index of the shortest qualifying run from each sentence, or one out of range if none exists."""
        word_offsets = arrays.sizes_to_offsets(word_counts)
        min_stops, max_stops = (
            np.searchsorted(word_offsets, word_offsets[:-1] + n)
            for n in (self.min_words, self.ample_words)
        )
        return np.clip(
            np.arange(len(word_counts)) + self.n_sentences, min_stops, max_stops
        )


def _hash_spans(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest, as two 64-bit halves, for each ``(first, stop)`` slice of ``hashes``."""
    data = hashes.tobytes()
    slices = map(slice, *(bounds.T * hashes.itemsize).tolist())
    return np.frombuffer(
        b"".join([xxhash.xxh3_128_digest(data[span]) for span in slices]), np.int64
    ).reshape(-1, 2)


def _group_spans_by_text(
    bounds: np.ndarray, digests: np.ndarray, offsets: np.ndarray
) -> dict:
    """Group spans by text into distinct ``spans`` and in-document duplicates (``echoes``). Input is sorted by start."""
    order = np.argsort(digests[:, 0], kind="stable")
    keys = np.column_stack(
        [digests, arrays.find_segment_indices(offsets, bounds[:, 0])]
    )[order]
    is_first = np.ones(len(order), bool)
    is_first[order[1:]] = (keys[1:] != keys[:-1]).any(axis=1)

    starts = bounds[~is_first, 0]
    max_stops = np.maximum.accumulate(bounds[~is_first, 1])
    is_group_start = starts >= np.append(0, max_stops)[:-1]
    repeats, repeat_offsets = _to_text_relative_bounds(
        np.column_stack(
            [starts[is_group_start], max_stops[np.roll(is_group_start, -1)]]
        ),
        offsets,
    )
    span_bounds, span_offsets = _to_text_relative_bounds(bounds[is_first], offsets)
    spans = pa.record_batch(
        {
            "hash": digests[is_first, 0],
            "check": digests[is_first, 1].astype(np.int32),
            "first": span_bounds[:, 0],
            "stop": span_bounds[:, 1],
        }
    )
    return {
        "spans": arrays.to_list_array(span_offsets, spans.to_struct_array()),
        "echoes": arrays.to_list_array(
            repeat_offsets,
            arrays.to_list_array(np.arange(len(repeats) + 1) * 2, repeats.ravel()),
        ),
    }


def _to_text_relative_bounds(
    bounds: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Make sorted bounds relative to the start of their text, and return them with each text's list offset."""
    text_starts = offsets[arrays.find_segment_indices(offsets, bounds[:, :1])]
    return (bounds - text_starts).astype(np.int32), np.searchsorted(
        bounds[:, 0], offsets
    )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Remove every sentence in a run that meets the thresholds of ``rule`` and also occurs earlier.

    Earlier means in a document with a smaller id, or at an earlier position in the same document. Whitespace is
    normalized for comparison. No later copy of ``rule.passage_words`` words is left intact: if it has too few complete
    sentences, a fragment is removed and the rest of those sentences is kept.

    For each row, returns ``doc_id``, the remaining ``text``, ``n_sentences``, ``n_removed`` (sentences fully or
    partially removed) and the maximal ``removed`` spans (``start`` and ``stop`` in code points). A text without
    duplicates is returned unchanged.

    Null text is treated as empty. Null ids sort last, ties on id are broken by ``row_key``, and duplicate rows count as
    one document and get the same result. Texts are never truncated, other columns are ignored, and an empty input
    returns no rows.
    """
    texts = docs.select("doc_id", row_key(), text_or_empty())
    duplicate_spans = store_result(
        docs.sparkSession, lambda: _find_duplicate_spans(texts, rule)
    )
    columns = "text string, n_sentences long, n_removed long, removed array<struct<start: long, stop: long>>"
    return texts.join(duplicate_spans, "row_key", "left").mapInArrow(
        _remove_spans_from_batches, schema_with_doc_id(texts, columns)
    )


def _find_duplicate_spans(texts: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the ``spans`` that duplicate an earlier occurrence, for each ``row_key`` that has any."""
    hashed = store(
        map_texts(texts, rule.spans, _SPANS_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    # Most spans are unique, so count the hashes alone to find duplicates before shuffling wider rows.
    counts = (
        hashed.select(F.explode("spans.hash").alias("hash")).groupBy("hash").count()
    )
    candidates = hashed.select("row", F.inline("spans")).join(
        store(counts.filter("count > 1")), "hash", "semi"
    )
    sort_key = F.struct(*id_sort_fields(), "row_key", "first").alias("place")
    candidates = store(
        candidates.join(hashed.drop("spans", "echoes"), "row").select(
            "hash", "check", sort_key, "stop"
        )
    )

    earliest = store(
        candidates.groupBy("hash", "check").agg(F.min("place").alias("earliest"))
    )
    duplicates = candidates.join(earliest, ["hash", "check"]).filter(
        "place != earliest"
    )
    duplicates = duplicates.select(
        "place.row_key", F.array("place.first", "stop").alias("span")
    )
    in_doc_duplicates = hashed.select("row_key", F.explode("echoes"))
    return (
        duplicates.union(in_doc_duplicates)
        .groupBy("row_key")
        .agg(F.collect_set("span").alias("spans"))
    )


def _remove_spans_from_batches(batches: Batches) -> Batches:
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_sentences": pa.int64(),
            "n_removed": pa.int64(),
            "removed": arrays.SPAN_LIST_TYPE,
        }
    )
    for batch in arrays.split_batches_by_size(batches, "text", BATCH_BYTES):
        results = pa.array(
            map(
                _remove_sentences, batch["text"].to_pylist(), batch["spans"].to_pylist()
            ),
            result_type,
        )
        yield pa.RecordBatch.from_struct_array(results).add_column(
            0, "doc_id", batch["doc_id"]
        )


def _remove_sentences(text: str, spans: list[list[int]] | None) -> tuple:
    sentences = split_sentences(text)
    if not spans:
        return text, len(sentences), 0, []
    char_offsets = arrays.sizes_to_offsets([len(sentence) for sentence in sentences])
    word_offsets = arrays.sizes_to_offsets(
        [len(sentence.split()) for sentence in sentences]
    )

    def to_char_offset(word_index: int) -> int:
        sentence_index = arrays.find_segment_indices(word_offsets, word_index)
        if n_words_before := word_index - word_offsets[sentence_index]:
            return char_offsets[sentence_index + 1] - len(
                sentences[sentence_index].split(maxsplit=n_words_before)[-1]
            )
        return char_offsets[sentence_index]

    merged = arrays.merge_spans(spans)
    removed = [(to_char_offset(start), to_char_offset(stop)) for start, stop in merged]
    sentence_ranges = arrays.find_segment_indices(
        word_offsets, np.array(merged) - [0, 1]
    )
    affected_sentences = {
        index for first, last in sentence_ranges for index in range(first, last + 1)
    }
    return (
        arrays.without_spans(text, removed),
        len(sentences),
        len(affected_sentences),
        removed,
    )
