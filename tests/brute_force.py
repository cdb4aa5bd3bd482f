"""TF-IDF as one dense matrix, in plain Python, to hold the jobs against."""

from collections import Counter
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq
import regex


class DenseReferenceCorpus:
    """``matrix`` has a row for each of the ``ids`` that have terms, and a column for each of the ``terms``."""

    def __init__(self, data: str):
        corpus, stopwords, lemmas = (
            pq.read_table(f"{data}/{name}.parquet").to_pylist()
            for name in ("corpus", "stopwords", "lemmas")
        )
        self._stopwords = {row["term"] for row in stopwords if row["lang"] == "english"}
        longest_first = sorted(
            lemmas, key=lambda row: (len(row["lemma"]), row["lemma"]), reverse=True
        )
        self._lemmas = {row["term"]: row["lemma"] for row in longest_first}

        self.eligible = {
            row["doc_id"]: row
            for row in corpus
            if len((row["text"] or "").split()) >= 50
        }
        self.counts = {
            doc_id: self.count(row["title"], row["text"])
            for doc_id, row in self.eligible.items()
        }
        self.df = Counter(term for counts in self.counts.values() for term in counts)
        self.terms = {term: column for column, term in enumerate(sorted(self.df))}
        self.ids = sorted(doc_id for doc_id, counts in self.counts.items() if counts)
        self.row = {doc_id: row for row, doc_id in enumerate(self.ids)}
        self.matrix = np.array(
            [self.vector(self.counts[doc_id]) for doc_id in self.ids]
        )

    def count(self, title: str | None, text: str) -> Counter:
        tokens = regex.findall(r"[\p{L}\p{N}_]{2,}", f"{title or ''} {text}".lower())
        return Counter(
            self._lemmas.get(token, token)
            for token in tokens
            if token not in self._stopwords
        )

    def vector(self, counts: Counter) -> np.ndarray:
        vector = np.zeros(len(self.terms))
        for term in counts.keys() & self.terms.keys():
            vector[self.terms[term]] = counts[term] * (
                np.log((1 + len(self.eligible)) / (1 + self.df[term])) + 1
            )
        return vector / np.linalg.norm(vector)

    @cached_property
    def similarities(self) -> np.ndarray:
        return self.matrix @ self.matrix.T

    def edges(self, threshold: float) -> np.ndarray:
        """The similarities of different documents that reach the threshold, and 0 elsewhere."""
        kept = (self.similarities.round(9) >= threshold) & ~np.eye(
            len(self.ids), dtype=bool
        )
        return np.where(kept, self.similarities, 0.0)

    def pairs(self, threshold: float) -> dict[tuple[str, str], float]:
        edges = np.triu(self.edges(threshold))
        return {
            (self.ids[a], self.ids[b]): float(edges[a, b])
            for a, b in zip(*edges.nonzero())
        }

    def similar_in_length(self) -> set[tuple[str, str]]:
        """The pairs that pass the length filter, however dissimilar."""
        lengths = self.matrix.sum(axis=1)
        ratios = np.minimum.outer(lengths, lengths) / np.maximum.outer(lengths, lengths)
        return {
            (self.ids[a], self.ids[b])
            for a, b in zip(*np.triu(ratios.round(9) > 0.5, 1).nonzero())
        }


get_dense_corpus = cache(DenseReferenceCorpus)
