"""Compute term counts and TF-IDF weights for one block of documents inside a Spark task.

Each block dictionary-encodes its terms, and its documents refer to them by code. A term is therefore stored, counted
and looked up once per block, regardless of how many documents contain it.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textkin.functions import register_pickle_by_value

register_pickle_by_value(__name__)

_ENTRY_DTYPE = np.dtype([("code", "<i4"), ("tf", "<i4")])


def split_into_blocks(
    batches: Iterator[pa.RecordBatch], tokens_per_block: int
) -> Iterator[pa.Table]:
    """Group whole documents into blocks, ending each block once its ``cleaned`` lists reach ``tokens_per_block``."""
    buffered, remaining = [], tokens_per_block
    for batch in batches:
        while len(batch):
            cumulative_sizes = np.cumsum(_sizes(batch["cleaned"]) + 1)
            n_rows = min(np.searchsorted(cumulative_sizes, remaining) + 1, len(batch))
            buffered.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining = remaining - cumulative_sizes[n_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining = [], tokens_per_block
    if buffered:
        yield pa.Table.from_batches(buffered)


def count_block_terms(
    documents: pa.Table, group_cols: Sequence[str]
) -> tuple[pa.Table, pa.Table]:
    """Return the documents with packed ``entries``, and a table of ``code`` and ``df`` per collection and ``term``.

    A null term is added to every document, so its document frequency equals the number of documents.
    """
    tokens = pc.list_flatten(documents["cleaned"]).dictionary_encode().combine_chunks()
    terms = pa.concat_arrays([tokens.dictionary, pa.nulls(1, tokens.dictionary.type)])
    starts = np.arange(len(documents)) * len(terms)
    cells = np.repeat(starts, _sizes(documents["cleaned"])) + tokens.indices.to_numpy()
    cells, tf = np.unique(np.append(cells, starts + len(terms) - 1), return_counts=True)
    (doc_indices, codes), collections = np.divmod(cells, len(terms)), {}
    if group_cols:
        collection_term_keys = (
            _encode_collections(documents, group_cols)[doc_indices] * len(terms) + codes
        )
        distinct_keys, first_indices, codes = np.unique(
            collection_term_keys, return_index=True, return_inverse=True
        )
        terms = terms.take(distinct_keys % len(terms))
        collections = {
            name: documents[name].take(doc_indices[first_indices])
            for name in group_cols
        }

    entries = np.empty(len(codes), _ENTRY_DTYPE)
    entries["code"], entries["tf"] = codes, tf
    offsets = (
        np.searchsorted(doc_indices, np.arange(len(documents) + 1))
        * _ENTRY_DTYPE.itemsize
    ).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(documents),
        [None, pa.py_buffer(offsets), pa.py_buffer(entries)],
    )
    vocabulary = pa.table(
        {
            **collections,
            "term": terms,
            "code": np.arange(len(terms)),
            "df": np.bincount(codes),
        }
    )
    return (
        documents.drop_columns("cleaned").append_column("entries", packed),
        vocabulary,
    )


def compute_block_tfidf(documents: pa.Table, vocabulary: pa.Table) -> pa.Table:
    """Build TF-IDF vectors for ``count_block_terms`` documents, given ``term_id`` and ``idf`` per ``code`` to keep.

    ``terms`` is sorted ascending, ``raw`` is tf * idf, and ``weights`` is ``raw`` L2-normalized. Sums use term order.
    """
    packed = documents["entries"]
    entries = np.frombuffer(b"".join(packed.to_pylist()), _ENTRY_DTYPE)
    doc_indices = np.repeat(
        np.arange(len(documents)),
        pc.binary_length(packed).to_numpy() // _ENTRY_DTYPE.itemsize,
    )
    vocabulary = vocabulary.sort_by("term_id")
    ranks = np.full(entries["code"].max() + 1, -1, np.int32)
    ranks[vocabulary["code"].to_numpy()] = np.arange(len(vocabulary))
    ranks = ranks[entries["code"]]
    valid_indices = np.flatnonzero(ranks >= 0)
    valid_indices = valid_indices[
        np.argsort(doc_indices[valid_indices] * len(vocabulary) + ranks[valid_indices])
    ]
    doc_indices = doc_indices[valid_indices]
    ranks = ranks[valid_indices]

    tfidf = entries["tf"][valid_indices] * vocabulary["idf"].to_numpy()[ranks]
    norms = np.sqrt(np.bincount(doc_indices, tfidf * tfidf, len(documents)))
    offsets = np.searchsorted(doc_indices, np.arange(len(documents) + 1)).astype(
        np.int32
    )
    list_columns = {
        "terms": vocabulary["term_id"].to_numpy()[ranks],
        "raw": tfidf,
        "weights": tfidf / norms[doc_indices],
    }
    for name, values in list_columns.items():
        documents = documents.append_column(
            name, pa.ListArray.from_arrays(offsets, values)
        )
    lengths = np.bincount(doc_indices, tfidf, len(documents)) / np.where(
        norms > 0, norms, 1
    )
    return documents.append_column("vector_length", pa.array(lengths))


def _sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _encode_collections(documents: pa.Table, group_cols: Sequence[str]) -> np.ndarray:
    collection_ids = np.zeros(len(documents), np.int64)
    for name in group_cols:
        codes = (
            documents[name]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        collection_ids = np.unique(
            collection_ids * len(documents) + codes, return_inverse=True
        )[1]
    return collection_ids
