"""Utilities for flat arrays and Arrow batches, for use inside Spark tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a collision-free 64-bit hash of each integer."""
    values = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, factor in _MIX_STEPS:
        values ^= values >> shift
        values *= factor
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.cumulative_sum(np.asarray(sizes), dtype=np.int64, include_initial=True)


def find_segment_indices(
    offsets: np.ndarray, positions: np.ndarray | int
) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size."""
    positions = np.repeat(starts - sizes_to_offsets(sizes)[:-1], sizes)
    positions += np.arange(len(positions))
    return positions


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.add.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), sums.dtype)
    result[is_nonempty] = sums
    return result


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists_by_segment(
    lists: pa.ListArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """For each segment of ``indices``, concatenate the lists at those indices into one list."""
    selected = lists.take(indices)
    return to_list_array(selected.offsets.to_numpy()[offsets], selected.values)


def pack_token_ids(ids: pa.ListArray) -> pa.Array:
    """Pack each list of token ids into bytes, as little-endian unsigned 32-bit integers."""
    offsets = pa.array(sizes_to_offsets(ids.value_lengths()) * 4, pa.int32())
    data = pa.py_buffer(ids.flatten().to_numpy().astype("<u4"))
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, offsets.buffers()[1], data]
    )


def merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ``(start, stop)`` spans."""
    merged = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def without_spans(text: AnyStr, spans: Sequence[tuple[int, int]]) -> AnyStr:
    """Remove spans from a string. The spans must already be sorted and merged."""
    return text[:0].join(
        text[stop:start]
        for (_, stop), (start, _) in pairwise([(0, 0), *spans, (len(text), 0)])
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Batches:
    """Split batches to about ``target_size`` bytes, or list items, of a non-null column. Values are never split."""
    for batch in batches:
        values = batch[column]
        lengths = (
            values.value_lengths()
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        split_points = np.flatnonzero(
            np.diff(sizes_to_offsets(lengths)[:-1] // target_size, prepend=-1)
        )
        yield from (
            batch[start:stop] for start, stop in pairwise([*split_points, len(batch)])
        )


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[Batches]:
    """Group consecutive rows by an integer ``key``, yielding an iterator of batches for each group in turn."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            for start, stop in pairwise(
                [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            ):
                yield keys[start], batch[start:stop]

    return (
        map(itemgetter(1), group) for _, group in groupby(split_by_key(), itemgetter(0))
    )


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Rebatch rows sorted by an integer ``key`` so that all rows with the same key are in one batch."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_key_start = np.searchsorted(batch[key], batch[key][-1].as_py())
        pending = [batch[last_key_start:]]
        if last_key_start:
            yield batch[:last_key_start]
    yield from pending


class TokenizedWords:
    """Texts split on ASCII whitespace into dictionary-encoded words.

    ``codes`` holds each word's index into ``distinct``, which is ordered by first occurrence. Text ``i`` has
    ``counts[i]`` words, starting at ``offsets[i]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.counts = segment_sums(is_word, tokens.offsets.to_numpy())
        self.offsets = sizes_to_offsets(self.counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` hashes starting at each position, zero-padding past the end."""
    result = hashes.copy()
    for step in range(1, width):
        result *= _GOLDEN_GAMMA
        result[:-step] += hashes[step:]
    return result


def window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in the sliding window of ``width`` hashes starting at each position.

    Only the upper 32 bits are compared, and ties resolve to the first index.
    """
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).astype(np.int64)
