import random

import pytest

from tests.llm import brute_force
from tests.llm.documents import (
    assert_rows,
    document,
    frame,
    make_documents,
    generate_text,
)
from textkin.llm import suffixes
from textkin.llm.suffix_dedup import SuffixIndex, remove_spans, remove_repeated_strings
from textkin.llm.suffixes import SuffixWindows
from textkin.sources.files import Location

SUMMARY_EXPRS = (
    "doc_id",
    "n_bytes",
    "n_bytes - length(remaining)",
    "size(removed)",
    "sha2(remaining, 256)",
)


def test_min_match_length_is_inclusive_and_matches_do_not_cross_document_boundaries(
    spark,
):
    at_min_length, below_min_length, split_text = (
        generate_text(seed, 200)[:size]
        for seed, size in (("a", 400), ("b", 399), ("c", 500))
    )
    texts = [
        f"1{at_min_length}2",
        f"3{at_min_length}4",
        f"5{below_min_length}6",
        f"7{below_min_length}8",
        split_text,
        split_text[:250],
        split_text[250:],
    ]
    docs = [*make_documents([*texts, "é" * 201, "ü" * 200]), document(0, at_min_length)]
    deduplicated_df = remove_repeated_strings(frame(spark, docs), n_batches=2)
    assert_rows(
        deduplicated_df.selectExpr(*SUMMARY_EXPRS), brute_force.repeated_strings(docs)
    )
    assert deduplicated_df.filter("doc_id = 1").first()[2:] == ([(1, 401)], b"34")


@pytest.mark.parametrize(
    "windows, run_suffixes",
    [
        (SuffixWindows(18, 8), 1000),
        (SuffixWindows(18, 8), 3),
        (SuffixWindows(16, 16), 2),
    ],
)
def test_short_and_periodic_repeats_match_brute_force(
    spark, tmp_path, monkeypatch, windows, run_suffixes
):
    monkeypatch.setattr(suffixes, "_WINDOWS_AT_ONCE", 50)
    rng = random.Random(run_suffixes)
    substrings = ["a", "b", "\0", "ab" * 4, "a" * 9]
    docs = make_documents(
        "".join(rng.choices(substrings, [9, 9, 1, 1, 1], k=rng.randrange(120)))
        for _ in range(60)
    )
    index = SuffixIndex(Location(spark, tmp_path), windows)
    index.add(frame(spark, docs), n_batches=2)
    deduplicated_df = remove_spans(
        frame(spark, docs), index.repeated_spans(frame(spark, docs), run_suffixes)
    )
    expected = brute_force.repeated_strings(docs, windows.match_bytes)
    assert 0.1 < sum(row[2] for row in expected) / sum(row[1] for row in expected) < 0.9
    assert_rows(deduplicated_df.selectExpr(*SUMMARY_EXPRS), expected)


def test_index_levels_merge_like_a_binary_counter_and_find_cross_batch_matches(
    spark, tmp_path
):
    docs = make_documents(
        f"{generate_text(n, 6000)} {generate_text(f'shared {n % 3}', 90)}"
        for n in range(6)
    )
    level_counts = []
    for doc in docs:
        index = SuffixIndex(Location(spark, tmp_path))
        index.add(frame(spark, [doc]))
        level_counts.append(len(index.levels()))
    assert level_counts == [1, 1, 2, 1, 2, 2]
    prefixes = [row.prefix for row in index.levels()[0].read().collect()]
    assert prefixes == sorted(prefixes)
    deduplicated_df = remove_spans(
        frame(spark, docs), index.repeated_spans(frame(spark, docs))
    )
    assert_rows(
        deduplicated_df.selectExpr(*SUMMARY_EXPRS), brute_force.repeated_strings(docs)
    )
