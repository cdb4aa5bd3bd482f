import random

import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.documents import (
    assert_rows,
    document,
    frame,
    make_documents,
    generate_text,
)
from textkin.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_sentences,
    split_sentences,
)


@pytest.mark.parametrize(
    "sentences",
    [
        [],
        ["\n No stop"],
        ["Pi is 3.14! ", '"Really?"\t', "Yes...  ", "a line\n\n", "一。", "二"],
        ["The end.\n"],
    ],
)
def test_split_sentences_round_trips(sentences):
    assert split_sentences("".join(sentences)) == sentences


def test_keeps_first_occurrence_and_ignores_short_spans(spark):
    passage = generate_text("passage", 56)
    short_span = "Yes. No. Maybe so. "
    docs = [
        document(None, passage),
        document(5, f"{short_span}Own start. {passage.replace(' ', '  ')} Own end."),
        document(2, f"{short_span}{passage} Between. {passage}"),
    ]
    expected = [
        (None, "", 7, 7),
        (5, f"{short_span}Own start. Own end.", 12, 7),
        (2, f"{short_span}{passage} Between. ", 18, 7),
    ]
    assert_rows(remove_repeated_sentences(frame(spark, docs)), expected)


def test_keeps_passage_once_across_rows_with_duplicate_ids(spark):
    docs = [
        document(1, f"{generate_text(seed, 8)} {generate_text('passage', 40)}")
        for seed in "ab"
    ]
    assert_rows(
        remove_repeated_sentences(frame(spark, docs)).select("n_removed"), [(0,), (5,)]
    )


def test_repeated_sentences_of_varying_length_match_brute_force(spark, many_partitions):
    rng = random.Random(2)
    rule = SpanRule(n_sentences=3, min_words=8, ample_words=14)
    sentence_pool = [
        generate_text(n, 1 + n % 9, sentence_words=1 + n % 9) for n in range(11)
    ]
    docs = make_documents(
        " ".join(rng.choices(sentence_pool, k=rng.randrange(14))) for _ in range(80)
    )
    assert_rows(
        remove_repeated_sentences(frame(spark, docs), rule),
        brute_force.repeated_sentences(docs, rule),
    )


def test_long_duplicate_passages_are_trimmed_regardless_of_sentence_boundaries(
    spark, many_partitions
):
    passages = [
        generate_text(n, 50 + n % 7, sentence_words=1 + n % 60) for n in range(120)
    ]
    texts = [
        f"{generate_text(f'head {n}', n % 19)} {passage} {generate_text(f'tail {n}', n % 23)}"
        for n, passage in enumerate(passages * 2)
    ]
    rows = sorted(
        remove_repeated_sentences(frame(spark, make_documents(texts))).collect()
    )
    assert [row.text for row in rows[:120]] == texts[:120]
    for row, text, passage in zip(rows[120:], texts[120:], passages, strict=True):
        removed_texts = [text[start:stop].strip() for start, stop in row.removed]
        assert (
            row.n_removed
            and removed_texts
            and all(part in passage for part in removed_texts)
        )


def test_removes_only_duplicated_words_from_unpunctuated_text(spark):
    passage = generate_text("passage", 300, sentence_words=999)
    unique_text = generate_text("own", 400, sentence_words=999)
    docs = make_documents([passage, f"{unique_text} {passage} last words"])
    first_row, second_row = sorted(
        remove_repeated_sentences(frame(spark, docs)).collect()
    )
    assert (
        first_row.text == passage
        and second_row.text.startswith(unique_text)
        and second_row.text.endswith("last words")
    )
    assert (
        len(second_row.text.split()) <= 402 + 2 * 20
        and second_row.n_removed == second_row.n_sentences == 1
    )


def test_fragments_in_overlapping_excerpts_match_brute_force(spark, many_partitions):
    rng = random.Random(3)
    rule = SpanRule(n_sentences=3, min_words=6, ample_words=9, passage_words=15)
    words = " ".join(
        generate_text(n, size := rng.randint(1, 25), sentence_words=size)
        for n in range(30)
    ).split()
    starts_per_doc = [
        rng.choices(range(len(words)), k=rng.randrange(4)) for _ in range(80)
    ]
    docs = make_documents(
        " ".join(
            word
            for start in starts
            for word in words[start : start + rng.randrange(40)]
        )
        for starts in starts_per_doc
    )
    assert_rows(
        remove_repeated_sentences(frame(spark, docs), rule),
        brute_force.repeated_sentences(docs, rule),
    )


def test_blank_texts_have_no_spans():
    assert SpanRule().spans(pa.array(["", " \n\u00a0"]))["spans"].to_pylist() == [
        [],
        [],
    ]


def test_repetitive_text_emits_each_span_once():
    result = SpanRule().spans(
        pa.array(
            ["again " * 5000, "again " * 100, f"{generate_text('refrain', 8)} " * 500]
        )
    )
    # Unpunctuated text is a single sentence, which yields one span in addition to its fragments.
    assert result["spans"].value_lengths().to_pylist() == [2, 2, 1]
    assert result["echoes"].to_pylist() == [[[1, 4980]], [[1, 80]], [[8, 4000]]]
