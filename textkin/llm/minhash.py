"""Shingling, MinHash signatures, and set similarity search within one block of documents."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from textkin.llm import arrays

_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHash:
    """Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard index of at least ``threshold``.

    Signatures have ``n_hashes`` coordinates. The false negative rate is at most ``miss_rate`` for a pair exactly at the
    threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        if not self.min_matches:
            raise ValueError(
                f"{self.n_hashes} hashes are too few for this threshold and miss rate"
            )

    @cached_property
    def min_matches(self) -> int:
        """The largest number of matching coordinates that can be required without exceeding ``miss_rate``."""
        n, p = self.n_hashes, self.threshold
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(
            miss_prob <= self.miss_rate for miss_prob in accumulate(binomial_pmf)
        )

    @property
    def prefix_length(self) -> int:
        """The prefix filter length.

        Under any common ordering, signatures with ``min_matches`` matching coordinates share one within this prefix.
        """
        return self.n_hashes - self.min_matches + 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text. A text with too few words is one shingle."""
        words = arrays.TokenizedWords(pc.ascii_lower(texts))
        width = self.shingle_words
        starts = arrays.sizes_to_offsets(words.counts + width)
        padded = np.zeros(starts[-1], np.uint64)
        padded[arrays.concat_ranges(starts[:-1], words.counts)] = arrays.hash_strings(
            words.distinct
        )[words.codes]
        hashes = arrays.hash_integers(arrays.hash_windows(padded, width))
        sizes = np.maximum(words.counts - width + 1, words.counts > 0)
        return [
            arrays.sorted_distinct(hashes[start : start + size])
            for start, size in zip(starts, sizes)
        ]

    def sketch(self, texts: pa.Array) -> dict:
        """Compute ``n_shingles``, ``set_digest`` and ``signature`` for each text."""
        shingle_sets = self.shingle_sets(texts)
        multipliers = arrays.hash_integers(np.arange(self.n_hashes))[:, None] | 1
        signatures = np.full(
            (len(shingle_sets), self.n_hashes), np.iinfo(np.uint64).max
        )
        for signature, shingles in zip(signatures, shingle_sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                min_hashes = (
                    multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                ).min(axis=1)
                np.minimum(signature, min_hashes, out=signature)
        return {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "set_digest": pa.array(
                map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
            ),
            "signature": arrays.to_list_array(
                np.arange(len(shingle_sets) + 1) * self.n_hashes,
                signatures.ravel().view(np.int64),
            ),
        }


class DocumentBatch:
    """Documents decoded from a batch with ``component``, ``signature``, ``prefix`` (coordinates) and ``text``."""

    def __init__(self, batch: pa.RecordBatch, minhash: MinHash):
        self.components = batch["component"].to_numpy()
        self.signatures = (
            batch["signature"]
            .flatten()
            .to_numpy()
            .reshape(len(batch), minhash.n_hashes)
        )
        self.sets = minhash.shingle_sets(batch["text"])
        self.postings = [
            list(zip(prefix, signature[prefix].tolist(), strict=True))
            for prefix, signature in zip(
                batch["prefix"].to_pylist(), self.signatures, strict=True
            )
        ]


class MinHashBlockIndex:
    """An inverted index over one block's documents that tracks their connected components as matches are found."""

    def __init__(self, indexed_docs: DocumentBatch, minhash: MinHash):
        self._residents = indexed_docs
        self._min_matches = minhash.min_matches
        self._threshold = Fraction(minhash.threshold).limit_denominator(1_000_000)
        self._labels = indexed_docs.components.copy()

        posting_lists = defaultdict(list)
        for row, postings in enumerate(indexed_docs.postings):
            for posting in postings:
                posting_lists[posting].append(row)
        self._lists = {
            posting: np.array(rows) for posting, rows in posting_lists.items()
        }

        self._sizes = np.array([len(shingles) for shingles in indexed_docs.sets])
        self._shingles, codes = np.unique(
            np.concatenate(indexed_docs.sets), return_inverse=True
        )
        self._coded_sets = [
            codes[start:stop]
            for start, stop in pairwise(arrays.sizes_to_offsets(self._sizes))
        ]

    def links(self, probes: DocumentBatch) -> Iterator[tuple[int, int]]:
        """Yield component edges for probes that match indexed documents, skipping pairs known to be connected."""
        for row, component in enumerate(probes.components):
            candidates = self._candidates(probes.postings[row], probes.signatures[row])
            if probes is self._residents:
                candidates = candidates[candidates < row]
            if len(candidates):
                yield from self._confirmed(component, probes.sets[row], candidates)

    def _candidates(
        self, postings: list[tuple[int, int]], signature: np.ndarray
    ) -> np.ndarray:
        """Return indexed rows with at least ``min_matches`` signature collisions, by descending collision count.

        Only the prefix posting lists are merged. The other, longer lists are skipped because membership in them can be
        checked directly against a document's signature.
        """
        posting_lists = [
            self._lists[posting] for posting in postings if posting in self._lists
        ]
        merged = (
            np.flatnonzero(np.bincount(np.concatenate(posting_lists)))
            if posting_lists
            else np.zeros(0, int)
        )
        collisions = (self._residents.signatures[merged] == signature).sum(axis=1)
        return merged[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= self._min_matches)]
        ]

    def _confirmed(
        self, component: int, shingles: np.ndarray, candidates: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Verify candidates by exact Jaccard index, in growing batches, skipping components that already matched."""
        indices = np.searchsorted(self._shingles, shingles) % len(self._shingles)
        in_probe = np.zeros(len(self._shingles), bool)
        in_probe[indices[self._shingles[indices] == shingles]] = True
        label = next(
            iter(self._labels[self._residents.components == component]), component
        )
        batch_size = 1

        while len(candidates := candidates[self._labels[candidates] != label]):
            rows, candidates, batch_size = (
                candidates[:batch_size],
                candidates[batch_size:],
                batch_size * 8,
            )
            codes = np.concatenate([self._coded_sets[row] for row in rows])
            intersection = arrays.segment_sums(
                in_probe[codes], arrays.sizes_to_offsets(self._sizes[rows])
            )
            union = len(shingles) + self._sizes[rows] - intersection
            for row in rows[
                intersection * self._threshold.denominator
                >= union * self._threshold.numerator
            ]:
                if self._labels[row] != label:
                    yield component, self._residents.components[row]
                    self._labels[self._labels == label] = self._labels[row]
                    label = self._labels[row]
