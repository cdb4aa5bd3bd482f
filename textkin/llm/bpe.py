"""BPE encoding and decoding, with the same results as the ``tokenizers`` library.

Text is normalised and pre-tokenized as configured in the tokenizer file, then ``MergeTable`` applies the BPE merges.
Encoding and decoding need no shuffle.
"""

import json
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from textkin.llm.arrays import (
    Batches,
    to_list_array,
    split_batches_by_size,
    concat_lists_by_segment,
    pack_token_ids,
)
from textkin.llm.bpe_model import MergeTable
from textkin.llm.chunk_cache import TEXT_BATCH_BYTES, ChunkCache, read_tokenizer
from textkin.llm.frames import text_or_empty, schema_with_doc_id
from textkin.operators.joins import repartition_if_small

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BpeCodec:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file. Unsupported options raise ``ValueError``."""

    def __init__(self, path: str | None = None):
        tokenizer_json = read_tokenizer(path)
        config = json.loads(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        is_byte_level = model["type"] == "BPE" and "ByteLevel" in json.dumps(
            config["pre_tokenizer"]
        )
        if not is_byte_level or not model["vocab"].keys() >= set(ByteLevel.alphabet()):
            raise ValueError("only byte-level BPE is supported")
        if any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS)) or any(
            token[option]
            for token in added_tokens
            for option in _UNSUPPORTED_TOKEN_OPTIONS
        ):
            raise ValueError(
                f"none of these options is supported: {', '.join(_UNSUPPORTED_MODEL_OPTIONS + _UNSUPPORTED_TOKEN_OPTIONS)}"
            )

        self.merges = MergeTable(model)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = tokenizer.decoder
        self._special_ids = pa.array(
            [[token["id"]] for token in added_tokens], pa.list_(pa.int32())
        )
        self._specials = {
            token["content"]: index for index, token in enumerate(added_tokens)
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)),
            pa.string(),
        )

    def encode_chunks(self, chunks: Sequence[str]) -> pa.ListArray:
        """Return the token ids of each chunk. Special token strings in the text are encoded as those tokens."""
        word_to_index, indices, offsets = {}, [], [0]
        for chunk in chunks:
            for segment in self._special_pattern.split(chunk):
                if segment in self._specials:
                    indices.append(self._specials[segment])
                    continue
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer
                    else segment
                )
                for word, _ in self._splitter.pre_tokenize_str(normalized):
                    indices.append(
                        word_to_index.setdefault(
                            word, len(self._specials) + len(word_to_index)
                        )
                    )
            offsets.append(len(indices))
        ids = pa.concat_arrays(
            [self._special_ids, self.merges.encode(list(word_to_index))]
        )
        return concat_lists_by_segment(
            ids, np.array(indices, np.int64), np.array(offsets)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, keeping special tokens and skipping null or unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        null_indices = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
        token_lists = to_list_array(
            offsets - np.searchsorted(null_indices, offsets), tokens.drop_null()
        )
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(
            (self._decoder.decode(token_list.as_py()) for token_list in token_lists),
            pa.string(),
        )


def _encode_batches(batches: Batches, codec: BpeCodec) -> Batches:
    cache = ChunkCache(codec.encode_chunks)
    for batch in split_batches_by_size(batches, "text", TEXT_BATCH_BYTES):
        ids = cache.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": ids.value_lengths().cast("int64"),
                "ids": ids,
            }
        )


def encode(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Tokenize each row's text, returning ``doc_id``, ``n_tokens`` and the token ``ids``.

    Rows are encoded independently, so null ids, duplicate ids and duplicate rows are preserved. A null text has no
    tokens. Texts are never truncated, other columns are ignored, and an empty input returns no rows.
    """
    texts = repartition_if_small(docs).select("doc_id", text_or_empty())
    return texts.mapInArrow(
        lambda batches: _encode_batches(batches, codec),
        schema_with_doc_id(texts, "n_tokens long, ids array<int>"),
    )


def decode(encoded: DataFrame, codec: BpeCodec) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``. A null list decodes to an empty string."""

    def decode_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "ids", TEXT_BATCH_BYTES // 4):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    token_ids = encoded.select("doc_id", F.coalesce("ids", F.array()).alias("ids"))
    return token_ids.mapInArrow(
        decode_batches, schema_with_doc_id(token_ids, "text string")
    )


def round_trip(docs: DataFrame, codec: BpeCodec) -> DataFrame:
    """Encode and decode in one pass, to show each text as a model will see it.

    Returns ``doc_id``, ``n_tokens``, the ``ids`` as little-endian unsigned 32-bit integers, and the decoded ``text``.
    """

    def round_trip_batches(batches: Batches) -> Batches:
        for batch in _encode_batches(batches, codec):
            yield batch.set_column(
                2, "ids", pack_token_ids(batch["ids"])
            ).append_column("text", codec.decode(batch["ids"]))

    texts = repartition_if_small(docs).select("doc_id", text_or_empty())
    return texts.mapInArrow(
        round_trip_batches,
        schema_with_doc_id(texts, "n_tokens long, ids binary, text string"),
    )
