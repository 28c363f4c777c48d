"""Plan shape: word operators stay in the JVM and shuffle once."""

import os

import pytest

from linewise.operators import routing, words
from linewise.operators.merge import audit, union_typed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow")


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "text_lines.parquet"))


@pytest.fixture(scope="module")
def elements(spark, small_dir):
    return spark.read.parquet(os.path.join(small_dir, "elements.parquet"))


def test_word_count_one_hash_exchange_no_python(lines):
    spark = lines.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for fold in (True, False):
            plan = _plan(words.word_count_lines(lines, fold=fold))
            assert plan.count("Exchange hashpartitioning") == 1, plan
            assert "HashAggregate" in plan and "partial_count" in plan
            assert not any(p in plan for p in PYTHON_NODES), plan
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_scan_reads_only_the_line_column(lines):
    plan = _plan(words.count_words(lines))
    assert "ReadSchema: struct<line:string>" in plan, plan


def test_record_operators_have_no_python(elements):
    rules = {"even": routing.is_even(), "odd": routing.is_odd(), "main": routing.is_odd()}
    for df in (routing.route_tagged(elements, rules), audit(elements),
               union_typed([(elements, "value_int"), (elements, "value_str")], "element_id"),
               words.sum_per_key(words.pair_lower_with_one(elements.selectExpr("value_str AS line")))):
        plan = _plan(df)
        assert not any(p in plan for p in PYTHON_NODES), plan
