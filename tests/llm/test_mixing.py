import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.documents import assert_rows, document, frame, generate_text
from textkin.llm import mixing
from textkin.llm.mixing import (
    MixConfig,
    TemperedTarget,
    allocate_budget,
    draw_sample,
    rake,
    sample_documents,
)


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents skewed toward one source, with language correlated with source."""
    rng = random.Random(4)
    sources = rng.choices(["hot", "a", "b", "c", None], [12, 3, 2, 1, 2], k=6000)
    langs = [
        rng.choices(["en", "de"], [5 if source == "hot" else 1, 1])[0]
        for source in sources
    ]
    return frame(
        spark,
        [
            document(n, generate_text(n, 30 + n % 9), *lang_and_source)
            for n, lang_and_source in enumerate(zip(langs, sources))
        ],
    )


def shares(rows, dimension, weight_fn):
    totals = Counter()
    for row in rows:
        totals[row.strata[dimension]] += row.n_tokens * weight_fn(row)
    return {value: total / totals.total() for value, total in totals.items()}


def test_sample_meets_targets_in_all_dimensions(docs):
    targets = {
        "source": {"hot": 0.4, "a": 0.3, "b": 0.2, "c": 0.1},
        "lang": {"en": 6, None: 4},
        "topic": TemperedTarget(),
    }
    rows = draw_sample(docs, MixConfig(targets, token_share=0.3)).collect()
    sqrt_shares = {
        topic: share**0.5 for topic, share in shares(rows, "topic", lambda _: 1).items()
    }
    expected = {
        "source": targets["source"] | {None: 0},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {
            topic: sqrt_share / sum(sqrt_shares.values())
            for topic, sqrt_share in sqrt_shares.items()
        },
    }
    for dimension, target in expected.items():
        assert shares(rows, dimension, lambda row: row.probability) == pytest.approx(
            target, abs=1e-6
        )
        assert shares(rows, dimension, lambda row: row.kept) == pytest.approx(
            target, abs=0.03
        )
    sampled_share = np.average(
        [row.kept for row in rows], weights=[row.n_tokens for row in rows]
    )
    assert sampled_share == pytest.approx(0.3, abs=0.02)


def test_pools_tail_values_into_one_target_and_uses_existing_topic_column(docs):
    rows = draw_sample(
        docs.withColumn("topic", F.col("source")),
        MixConfig({"topic": TemperedTarget(0, n_named=1)}, 0.2),
    ).collect()
    assert shares(rows, "topic", lambda row: row.probability)["hot"] == pytest.approx(
        0.5
    )
    assert len({row.probability for row in rows}) == 2


def test_equal_sized_sources_get_equal_probability(spark):
    docs_df = frame(
        spark,
        [document(n, generate_text("same", 20), source=f"site{n}") for n in range(100)],
    )
    assert [row.probability for row in draw_sample(docs_df).collect()] == pytest.approx(
        [0.5] * 100
    )


@pytest.mark.parametrize("name", ["source", "lang", "topic"])
def test_high_cardinality_values_are_weighted_by_sqrt_of_size(spark, name):
    sizes = {f"value{n}": 40 + n for n in range(150)} | {None: 70}
    docs_df = frame(
        spark,
        [
            document(n, generate_text(n, size), source=value)
            for n, (value, size) in enumerate(sizes.items())
        ],
    )
    docs_df = docs_df.withColumns(
        {"source": F.lit("site"), "topic": F.lit("news")} | {name: F.col("source")}
    )
    expected = {
        value: size**0.5 / sum(x**0.5 for x in sizes.values())
        for value, size in sizes.items()
    }
    assert shares(
        draw_sample(docs_df).collect(), name, lambda row: row.probability
    ) == pytest.approx(expected)


@pytest.mark.parametrize("langs", [TemperedTarget(), {"en": 1, "fr": 0, None: 2}])
def test_probabilities_match_in_memory_result_when_cells_exceed_broadcast_limit(
    spark, monkeypatch, langs
):
    cells = [(lang, n) for n in range(100) for lang in ("en", "de", "fr", None)]
    rows = [
        document(
            doc_id,
            generate_text(doc_id, (300 if n < 20 else 3) + doc_id % 7),
            lang,
            f"site{n}" if n else None,
        )
        for doc_id, (lang, n) in enumerate(cells)
    ]
    docs_df = frame(spark, [*rows, document(-1, None, source="silent")])
    config = MixConfig({"source": TemperedTarget(), "lang": langs})
    in_memory_rows = draw_sample(docs_df, config).collect()
    expected = {row.doc_id: row.probability for row in in_memory_rows}
    assert {0, 1} < set(expected.values())

    monkeypatch.setattr(mixing, "fits_broadcast", lambda _: False)
    monkeypatch.delattr(mixing, "_calibrate_arrays")
    assert {
        row.doc_id: row.probability for row in draw_sample(docs_df, config).collect()
    } == pytest.approx(expected)
    assert_rows(
        sample_documents(docs_df, config),
        [(row.doc_id,) for row in in_memory_rows if row.kept],
    )


def test_sample_depends_on_seed_but_not_on_partitioning(docs):
    baseline_ids, repartitioned_ids, reseeded_ids = (
        {row.doc_id for row in sample_documents(df, MixConfig(seed=seed)).collect()}
        for df, seed in ((docs, 0), (docs.repartition(5), 0), (docs, 1))
    )
    assert baseline_ids == repartitioned_ids != reseeded_ids


@pytest.mark.parametrize(
    "names, n_python_steps", [(["source", "topic"], 1), (["source", "lang"], 0)]
)
def test_documents_are_sampled_without_a_shuffle(
    docs, set_conf, capsys, names, n_python_steps
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    config = MixConfig(dict.fromkeys(names, TemperedTarget()))
    sample_df = sample_documents(docs, config)
    sample_df.explain()
    plan = capsys.readouterr().out
    assert (
        "partitioning" not in plan and plan.count("ArrowEvalPython") == n_python_steps
    )
    assert_rows(
        sample_df,
        [(row.doc_id,) for row in draw_sample(docs, config).collect() if row.kept],
    )


def test_allocate_budget_caps_exhausted_stratum_and_redistributes_shortfall():
    allocation = allocate_budget(
        np.array([2.0, 1, 3, 0]), np.array([10.0, 90, 200, 100]), 100
    )
    assert allocation.tolist() == [10, 22.5, 67.5, 0]


def test_raking_preserves_odds_ratio_and_caps_probabilities():
    strata = (np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1]))
    tokens = np.array([800, 100, 200, 300])
    a, b, c, d = rake(tokens, strata, [np.array([100.0, 100])] * 2)
    assert a * d == pytest.approx(b * c)
    capped_tokens = tokens * rake(
        tokens, strata, [np.array([600.0, 300]), np.array([560.0, 340])]
    )
    assert capped_tokens.tolist() == pytest.approx([500, 100, 60, 240], abs=0.01)


def test_raking_includes_smallest_cell_of_fully_sampled_source():
    strata = (np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1]))
    tokens = np.array([20_000, 1, 10**6, 10**8])
    probabilities = rake(
        tokens,
        strata,
        [np.array([20_001.0, 10_900_000]), np.array([920_000.0, 10_000_001])],
    )
    assert probabilities.tolist() == pytest.approx([1, 1, 0.9, 0.1])


def test_raking_logs_conflicting_targets_and_meets_the_first(caplog):
    stratum_ids = np.array([0, 1])
    probabilities = rake(
        np.array([100, 100]),
        (stratum_ids, stratum_ids),
        [np.array([80.0, 20]), np.array([20.0, 80])],
    )
    assert (
        probabilities.tolist() == pytest.approx([0.8, 0.2])
        and "contradict" in caplog.text
    )


@pytest.mark.parametrize(
    "options", [{"token_share": 0}, {"targets": {}}, {"targets": {"lang": {"en": -1}}}]
)
def test_rejects_invalid_mix_config(options):
    with pytest.raises(ValueError):
        MixConfig(**options)
