"""Test physical plan properties that affect performance at scale."""

import pytest

from textkin.operators.ranking import top_k
from textkin.plans.run_reports import executor_speedup
from textkin.plans.texts import corpus_profile, remove_stopwords
from textkin.plans.weights import term_frequency


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", [remove_stopwords, term_frequency])
def test_texts_are_tokenized_once_and_never_shuffled(spark, odd_data, plan_of, job):
    plan = plan_of(job(spark, odd_data))
    assert (
        plan.count("regexp_extract_all") == 1
        and "Exchange" not in plan
        and "from_json" not in plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_data, plan_of):
    assert "ReadSchema: struct<text:string,source:string>" in plan_of(
        corpus_profile(spark, odd_data)
    )
    assert "GreaterThan(total_time,0.0)" in plan_of(executor_speedup(spark, odd_data))


def test_top_k_applies_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        top_k(spark.range(300).selectExpr("id", "id % 2 AS key"), ["key"], ["id"], 2)
    )
    assert plan.index("Exchange") < plan.index("row_number(), 2, Partial")
