"""Minimizer sampling for a sparse suffix array, and comparison of the bytes around the sampled suffixes.

A *window* is a substring of length ``match_bytes``. Each window selects one of its positions, its *minimizer*, based
only on its own bytes. Equal windows therefore select the same offset, and the suffixes that start there share their
first ``key_bytes``. Adjacent windows usually share a minimizer, so an array of just the sampled suffixes can detect
every duplicate window with about one entry per ``match_bytes / 2`` bytes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from textkin.llm.arrays import Batches, hash_integers

# ``start`` is the offset of the first window that selects the suffix, ``lead`` bytes before the suffix itself. If
# ``repeats_to`` is nonzero, all bytes from ``start`` up to that offset are already known to be duplicated.
SUFFIX_FIELDS = "prefix binary, start int, lead int, n_windows int, repeats_to int"
SPAN_COLUMNS = "text_id binary, start long, stop long, window binary"

_SUFFIX = pa.struct(
    {"prefix": pa.binary()}
    | dict.fromkeys(["start", "lead", "n_windows", "repeats_to"], pa.int32())
)
_GRAM_BYTES = 8
_WINDOWS_AT_ONCE = 1 << 16
_PLACE_BITS = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class SuffixWindows:
    """The minimum match length and the length of the prefix used as the suffix sort key, both in bytes."""

    match_bytes: int = 400
    key_bytes: int = 32

    def __post_init__(self):
        if not _GRAM_BYTES <= self.key_bytes <= self.match_bytes:
            raise ValueError(
                f"key_bytes must lie between {_GRAM_BYTES} and match_bytes"
            )

    @property
    def max_lead(self) -> int:
        return self.match_bytes - self.key_bytes

    def suffixes(self, texts: pa.Array) -> dict:
        """Return the sampled suffixes of each text."""
        entries_per_text = [
            self._entries(text) for text in texts.cast(pa.binary()).to_pylist()
        ]
        return {"suffixes": pa.array(entries_per_text, pa.list_(_SUFFIX))}

    def _entries(self, text: bytes) -> list[tuple]:
        """Build a text's index entries, collapsing consecutive suffixes with identical windows (periodic text)."""
        entries, previous_context = [], None
        for position, start, n_windows in self._picks(text):
            context = text[start : start + n_windows + self.match_bytes - 1]
            if context == previous_context:
                entries[-1] = (*entries[-1][:-1], start + len(context))
            else:
                entries.append(
                    (
                        text[position : position + self.key_bytes],
                        start,
                        position - start,
                        n_windows,
                        0,
                    )
                )
            previous_context = context
        return entries

    def _picks(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield each minimizer (the position of the lowest 8-byte hash), its first window and its window count."""
        for chunk_start in range(0, len(text) - self.match_bytes + 1, _WINDOWS_AT_ONCE):
            n_positions = min(
                _WINDOWS_AT_ONCE + self.max_lead,
                len(text) - chunk_start - self.key_bytes + 1,
            )
            grams = np.ndarray(n_positions, "<u8", text, offset=chunk_start, strides=1)
            minima = hash_integers(grams) & ~_PLACE_BITS | np.arange(
                chunk_start, chunk_start + n_positions, dtype=np.uint64
            )
            covered = 0
            while step := min(covered + 1, self.max_lead - covered):
                minima = np.minimum(minima[:-step], minima[step:])
                covered = covered + step
            boundaries = np.concatenate(
                [[0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)]]
            )
            positions = minima[boundaries[:-1]] & _PLACE_BITS
            yield from zip(
                positions.tolist(),
                (chunk_start + boundaries[:-1]).tolist(),
                np.diff(boundaries).tolist(),
            )

    def repeated_spans(self, suffixes: pa.RecordBatch) -> Batches:
        """For each suffix, yield the span covering the windows it shares with another suffix in the batch.

        Each suffix has a ``context``, the bytes of all its windows. Suffixes are sorted both by the following and by
        the preceding bytes; two share a window if, in both orders, all entries between them have a long enough common
        prefix. When a run of suffixes is split across tasks (``is_split``), the digest of each distinct ``window`` is
        also emitted for comparison with the other tasks.
        """
        start, lead, n_windows, repeats_to = (
            suffixes[name].to_numpy().astype(np.int64) for name in _SUFFIX.names[1:]
        )
        contexts = suffixes["context"].to_pylist()
        is_split = suffixes["is_split"].to_numpy(zero_copy_only=False)
        aligned = np.zeros(
            (len(suffixes), 1 + self.max_lead + self.match_bytes), np.uint8
        )
        for row, context, column in zip(aligned, contexts, 1 + self.max_lead - lead):
            row[column : column + len(context)] = np.frombuffer(context, np.uint8)
        before = _SortedStrings(aligned[:, self.max_lead :: -1])
        after = _SortedStrings(aligned[:, self.max_lead + 1 :])

        def build_span_batch(
            rows: np.ndarray, starts: np.ndarray, stops: np.ndarray, digests: list
        ) -> pa.RecordBatch:
            columns = (
                suffixes["text_id"].take(rows),
                starts,
                stops,
                pa.array(digests, pa.binary()),
            )
            return pa.record_batch(
                list(columns), ["text_id", "start", "stop", "window"]
            )

        span_starts = np.where(repeats_to > 0, start, start + n_windows)
        span_stops = repeats_to
        for depth in range(self.max_lead + 1):
            rows = np.flatnonzero((lead >= depth) & (lead - n_windows < depth))
            class_ids = before.classes(depth, rows) << 32 | after.classes(
                self.match_bytes - depth, rows
            )
            _, distinct, inverse, counts = np.unique(
                class_ids, return_index=True, return_inverse=True, return_counts=True
            )
            repeated, starts = rows[counts[inverse] > 1], start + lead - depth
            span_starts[repeated] = np.minimum(span_starts[repeated], starts[repeated])
            span_stops[repeated] = np.maximum(
                span_stops[repeated], starts[repeated] + self.match_bytes
            )

            if len(split_rows := rows[distinct][is_split[rows[distinct]]]):
                windows = (
                    contexts[row][lead[row] - depth :][: self.match_bytes]
                    for row in split_rows
                )
                digests = [
                    hashlib.blake2b(window, digest_size=16).digest()
                    for window in windows
                ]
                yield build_span_batch(
                    split_rows,
                    starts[split_rows],
                    starts[split_rows] + self.match_bytes,
                    digests,
                )
        rows = np.flatnonzero(span_stops)
        yield build_span_batch(
            rows, span_starts[rows], span_stops[rows], [None] * len(rows)
        )


class _SortedStrings:
    """The sort ranks of a byte matrix's rows, with the longest common prefix (LCP) array of the sorted rows."""

    def __init__(self, strings: np.ndarray):
        strings = np.ascontiguousarray(strings)
        order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel())
        mismatches = strings[order] != strings[np.roll(order, 1)]
        self._shared = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1]
        )
        self._ranks = np.argsort(order)

    def classes(self, length: int, rows: np.ndarray) -> np.ndarray:
        """Return an equivalence class id for each row. Rows with the same first ``length`` bytes share an id."""
        return np.cumsum(self._shared < length)[self._ranks[rows]]
