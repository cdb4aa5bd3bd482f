"""Cache token ids so that each distinct chunk of text is tokenized only once.

Tokenizers split text into words before the vocabulary lookup, and most words in a corpus are repeats.
"""

import os
from collections.abc import Callable, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from textkin.llm.arrays import concat_lists_by_segment

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_CACHED_CHUNKS = 500_000
MAX_CACHED_CHUNK_BYTES = 48
TEXT_BATCH_BYTES = 4 << 20

_CHUNK_BATCH_SIZE = 8192
_VALIDATION_TEXT = "It's  a test, of Words.\n\tÉ e\u0301, 12.5!? x\u00a0  y ; end. "
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.array([byte in b",.!?;:" for byte in range(256)])


def read_tokenizer(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file as a string, defaulting to the word-level tokenizer in ``TOKENIZER_DIR``.

    Truncation and padding are disabled. Raises ``ValueError`` if encoding a sample text chunk by chunk gives different
    ids than encoding it whole.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    sample = (
        _VALIDATION_TEXT
        + _VALIDATION_TEXT.join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        + " end"
    )
    texts = [sample, *split_chunks(pa.array([sample]))[0].to_pylist()]
    expected_ids, *ids_per_chunk = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    )
    if expected_ids != [token for chunk_ids in ids_per_chunk for token in chunk_ids]:
        raise ValueError(
            f"the tokens of {path} depend on more than the word that they are in"
        )
    return tokenizer.to_str()


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning the flattened chunks and their per-text offsets.

    Splits before a space or newline that follows a visible character, and between a letter and a punctuation mark.
    Never splits after a character from the Unicode blocks that contain non-ASCII whitespace.
    """
    texts = texts.cast(pa.large_string())
    text_offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
        text_offsets[0] : text_offsets[-1]
    ]
    text_offsets = text_offsets - text_offsets[0]

    ends_visible_char = data > ord(" ")
    ends_visible_char[1:] &= data[:-1] != 0xC2
    ends_visible_char[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_visible_char[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    candidates = np.flatnonzero((data[1:] > ord(" ")) & (data[1:] <= ord("?"))) + 1
    is_boundary[
        candidates[_IS_PUNCTUATION[data[candidates]] & _IS_LETTER[data[candidates - 1]]]
    ] = True
    is_boundary[text_offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(boundaries, text_offsets)


class ChunkCache:
    """Encodes texts using ``encode_chunks``, caching the token ids of short chunks until the cache is full."""

    def __init__(self, encode_chunks: Callable[[Sequence[str]], pa.ListArray]):
        self._encode_chunks = encode_chunks
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, offsets = split_chunks(texts)
        dict_array = chunks.dictionary_encode()
        cache_indices = (
            pc.index_in(dict_array.dictionary, self._chunks)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        uncached = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(uncached))

        chunk_batches = batched(
            uncached.to_numpy(zero_copy_only=False), _CHUNK_BATCH_SIZE
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_chunks, chunk_batches)])
        if len(self._chunks) < MAX_CACHED_CHUNKS:
            is_short = pc.less_equal(pc.binary_length(uncached), MAX_CACHED_CHUNK_BYTES)
            self._ids = pa.concat_arrays(
                [self._ids, ids[len(self._ids) :].filter(is_short)]
            )
            self._chunks = pa.concat_arrays([self._chunks, uncached.filter(is_short)])
        return concat_lists_by_segment(
            ids, cache_indices[dict_array.indices.to_numpy()], offsets
        )
