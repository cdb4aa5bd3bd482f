import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from tests.llm.brute_force import token_ids, tokenizer, tokenizer_path
from tests.llm.documents import assert_rows, frame, odd_documents, generate_text
from textkin.llm import bpe
from textkin.llm.chunk_cache import ChunkCache

# Synthetic fragments that exercise chunk boundaries when concatenated.
TEXT_FRAGMENTS = [
    *" \n\t  　\x85\x1c,.!'",
    "  ",
    "'s",
    "'LL",
    "aaa",
    "The",
    "é",
    "́",
    "Σ",
    "İ",
    "12",
    "語",
    "😀",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>", "<|ENDOFTEXT|>"])
    | st.text(max_size=4)
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def name(request, vocabularies):
    return request.param


@pytest.fixture(scope="module")
def codec(name):
    return bpe.BpeCodec(tokenizer_path(name))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(codec, name, texts):
    cache = ChunkCache(codec.encode_chunks)
    expected = [token_ids(text, name) for text in texts]
    for _ in range(2):
        ids = cache.encode(pa.array(["sliced off", *texts])[1:])
        assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == tokenizer(name).decode_batch(
        expected, skip_special_tokens=False
    )


def test_long_chunks_are_encoded_but_not_cached(codec, name):
    cache_misses, text = [], "short " + "語" * 100
    cache = ChunkCache(
        lambda chunks: cache_misses.extend(chunks) or codec.encode_chunks(chunks)
    )
    for _ in range(2):
        assert cache.encode(pa.array([text])).to_pylist() == [token_ids(text, name)]
    assert cache_misses == ["short", text[5:], text[5:]]


def test_verify_accepts_proposals_iff_they_match_exact_merge(codec):
    rng = random.Random(1)
    words = generate_text("words", 3000).split() + [
        "".join(rng.choices("aah!", k=rng.randint(1, 30))) for _ in range(3000)
    ]
    symbols, offsets = codec.merges.symbols(words)
    tokens, token_offsets = codec.merges.propose(symbols, offsets)
    expected = [
        codec.merges.merge(word.tolist()) for word in np.split(symbols, offsets[1:-1])
    ]
    is_correct = [
        proposal.tolist() == ids
        for proposal, ids in zip(np.split(tokens, token_offsets[1:-1]), expected)
    ]
    assert codec.merges.verify(tokens, token_offsets).tolist() == is_correct
    assert 0.1 < np.mean(is_correct) < 0.9


def test_verified_words_skip_merge_fallback(codec, monkeypatch):
    monkeypatch.setattr(
        codec.merges, "merge", lambda _: pytest.fail("a plain word was merged")
    )
    assert codec.merges.encode(["the", "and", "a"]).value_lengths().to_pylist() == [
        1,
        1,
        1,
    ]


def test_byte_level_round_trip_is_lossless(spark, vocabularies, many_partitions):
    codec = bpe.BpeCodec(tokenizer_path("byte_bpe_50k.json"))
    docs = odd_documents()
    decoded = bpe.decode(bpe.encode(frame(spark, docs), codec), codec)
    assert_rows(decoded, [(doc_id, text or "") for doc_id, text, *_ in docs])


def test_decode_skips_null_and_unknown_ids(spark, vocabularies):
    df = spark.createDataFrame(
        [(1, None), (2, [None, 0, -5, 10**6, 49407])], "doc_id long, ids array<int>"
    )
    assert_rows(bpe.decode(df, bpe.BpeCodec()), [(1, ""), (2, "! <|endoftext|>")])


def test_rejects_unsupported_tokenizers(tmp_path, vocabularies):
    Tokenizer(models.BPE({"a": 0}, [])).save(f"{tmp_path}/letters.json")
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeCodec(f"{tmp_path}/letters.json")
    prefix_tokenizer = Tokenizer.from_file(tokenizer_path())
    prefix_tokenizer.normalizer = normalizers.Prepend("x")
    prefix_tokenizer.save(f"{tmp_path}/prefixing.json")
    with pytest.raises(ValueError, match="depend on more"):
        bpe.BpeCodec(f"{tmp_path}/prefixing.json")
