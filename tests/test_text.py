import math
import sys

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.inputs import LEMMAS, STOPWORDS, write_tables
from textkin.functions.scores import (
    validate_thresholds,
    meets_threshold,
    passes_length_filter,
)
from textkin.functions.text import has_min_words, tokenize, word_count
from textkin.operators import cleaning
from textkin.operators.cleaning import Lexicon, clean_documents
from textkin.plans.weights import tfidf_vectors
from textkin.sources.literals import create_literal_df
from textkin.sources.tables import SCHEMAS


def evaluate(spark, expression, texts):
    return [
        value
        for (value,) in create_literal_df(spark, zip(texts), "text string")
        .select(expression)
        .collect()
    ]


def test_word_count_splits_on_all_unicode_whitespace(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    texts = [
        f"{sep}a{sep}{sep}b-c ?{sep}"
        for sep in [*whitespace, "\u200b", "\ufeff", "\u180e"]
    ]
    assert evaluate(spark, word_count(), [*texts, None]) == [
        *(len(text.split()) for text in texts),
        0,
    ]


def test_has_min_words_requires_fifty_words(spark):
    texts = [
        "word " * 49,
        "\n" + "word\u00a0" * 50,
        "x" * 500,
        "word " * 100_000,
        "",
        None,
    ]
    assert evaluate(spark, has_min_words(), texts) == [
        False,
        True,
        False,
        True,
        False,
        False,
    ]


def test_tokenize(spark):
    texts = ["It's 3.25 X-rays", "ΟΔΟΣ İSTANBUL", "𝑥 𝑥𝑦 a_b m² cafe\u0301s"]
    expected = [["it", "25", "rays"], ["οδος", "stanbul"], ["𝑥𝑦", "a_b", "m²", "cafe"]]
    assert evaluate(spark, tokenize("text"), texts) == expected


@pytest.mark.parametrize("inline_entries", [100, 2], ids=["inlined", "joined"])
def test_stopwords_are_removed_before_single_pass_lemmatization(
    spark, monkeypatch, inline_entries
):
    monkeypatch.setattr(cleaning, "MAX_INLINE_ENTRIES", inline_entries)
    lexicon_dfs = [
        create_literal_df(spark, rows, SCHEMAS[name])
        for name, rows in (("stopwords", STOPWORDS), ("lemmas", LEMMAS))
    ]
    documents_df = create_literal_df(
        spark,
        zip("abc", ["was Axes axe ofs of w1", "the", None]),
        "id string, text string",
    )
    assert_same_rows(
        clean_documents(documents_df, Lexicon(*lexicon_dfs)),
        [("a", ["axe", "ax", "of", "w1"]), ("b", []), ("c", [])],
    )


def test_tfidf_weights_match_hand_computed_values(spark, tmp_path):
    filler = " the" * 50
    corpus = [
        ("a", "Red", "red fox" + filler),
        ("b", None, "fox" + filler),
        ("c", None, filler),
        ("d", None, "red"),
    ]
    red = 2 * (math.log(4 / 2) + 1)
    fox = math.log(4 / 3) + 1
    expected = [
        ("a", "red", red / math.hypot(red, fox)),
        ("a", "fox", fox / math.hypot(red, fox)),
        ("b", "fox", 1.0),
    ]
    assert_same_rows(
        tfidf_vectors(spark, write_tables(tmp_path, corpus=corpus)), expected
    )


def test_comparisons_round_to_nine_decimals(spark):
    checks = [
        meets_threshold("0.2999999996D", 0.3),
        meets_threshold("0.2999999994D", 0.3),
    ]
    checks += [
        passes_length_filter("1.000000002D", "2D"),
        passes_length_filter("2D", "1.0000000001D"),
    ]
    assert spark.range(1).select(F.array(*checks)).first()[0] == [
        True,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("thresholds", [[], [0], [0.5, 1.01], [-0.3], [math.nan]])
def test_rejects_empty_or_out_of_range_thresholds(thresholds):
    with pytest.raises(ValueError, match="threshold"):
        validate_thresholds(thresholds)
