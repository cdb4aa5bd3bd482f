import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.documents import (
    assert_rows,
    document,
    mutate_text,
    frame,
    make_documents,
    generate_text,
)
from textkin.llm import near_dedup
from textkin.llm.minhash import MinHash
from textkin.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def test_near_threshold_clusters_spanning_many_blocks_match_brute_force(spark):
    texts = [
        mutate_text(generate_text(cluster, 100), n, n % 5)
        for cluster in range(3)
        for n in range(40)
    ]
    words = generate_text("chain", 260).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 160, 10)]
    docs = make_documents(texts[::-1])
    expected = brute_force.near_duplicates(docs, 5, "0.8")
    assert 30 < len({component for *_, component in expected}) < 100
    assert_rows(find_near_duplicates(frame(spark, docs), block_shingles=500), expected)


def test_threshold_is_inclusive_and_keeps_one_row_per_group(spark):
    words = [f"w{n}" for n in range(20)]
    other_words = [f"v{n}" for n in range(19)]
    words_by_id = {1: words, 2: words[:17], 3: other_words, 4: other_words[:16]}
    docs = [
        document(doc_id, " ".join(doc_words))
        for doc_id, doc_words in words_by_id.items()
    ]
    docs += [
        docs[0],
        document(1, " ".join(words[1:])),
        document(5, None),
        document(6, None),
        document(None, "alone"),
    ]
    deduplicated_df = drop_near_duplicates(
        frame(spark, docs), MinHash(shingle_words=1, threshold=0.85)
    )
    assert_rows(deduplicated_df, [(1,), (3,), (4,), (5,), (6,), (None,)])


def test_large_dense_cluster_is_linked_with_less_than_one_probe_per_member(
    spark, monkeypatch
):
    probe_counts = []
    original_links = near_dedup._links

    def spy_links(members, components, probes, *args, **kwargs):
        probe_counts.append(probes.count())
        return original_links(members, components, probes, *args, **kwargs)

    monkeypatch.setattr(near_dedup, "_links", spy_links)
    base_text = generate_text("family", 120)
    groups_df = find_near_duplicates(
        frame(spark, make_documents(f"{base_text} end{n}" for n in range(3000))),
        block_shingles=10_000,
    )
    assert groups_df.select("component_id", "group_size").distinct().collect() == [
        (0, 3000)
    ]
    assert 0 < sum(probe_counts) < 3000


def test_signature_collision_rate_matches_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    pair_ids = range(300)
    texts = [
        " ".join(f"p{pair_id}w{n}" for n in range(start, start + 90))
        for pair_id in pair_ids
        for start in (0, 10)
    ]
    signatures = np.array(minhash.sketch(pa.array(texts))["signature"].to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (
        collisions.mean() == pytest.approx(0.8 * 64, abs=0.6)
        and collisions.min() >= minhash.min_matches
    )
    assert collisions.std() == pytest.approx(math.sqrt(64 * 0.8 * 0.2), rel=0.15)


@pytest.mark.parametrize(
    "options",
    [{"threshold": 0}, {"shingle_words": 0}, {"threshold": 0.1, "n_hashes": 8}],
)
def test_rejects_invalid_minhash_settings(options):
    with pytest.raises(ValueError):
        MinHash(**options)
