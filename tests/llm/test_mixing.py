"""Temperature mixing: weights against closed forms, passes against budgets."""

import math

import pytest
from pyspark.sql import functions as F

from tillroll.llm.mixing import mix_sources, source_weights, text_tokens


def weights(spark, sizes, **target):
    rows = source_weights(spark.createDataFrame(sizes, "source string, tokens long"), **target).collect()
    return {r["source"]: (r["weight"], r["repeats"]) for r in rows}


def test_repetition_limit_is_met_exactly(spark):
    got = weights(spark, [("a", 800), ("b", 100), (None, 100), ("empty", 0)], max_repeat=2.0)
    assert got["a"][1] == pytest.approx(1) and got["b"][1] == pytest.approx(2) == got[None][1]
    assert got["a"][0] == pytest.approx(800 / 1200) and got["empty"] == (0.0, 1.0)
    assert weights(spark, [("a", 90), ("b", 10)], max_repeat=100.0)["b"] == (pytest.approx(0.5), pytest.approx(9))


def test_entropy_target(spark):
    got = weights(spark, [("a", 900), ("b", 100)], min_entropy=0.6)
    assert -sum(w * math.log(w) for w, _ in got.values()) == pytest.approx(0.6, abs=1e-6)
    assert weights(spark, [("a", 900), ("b", 100)], min_entropy=9.0)["a"][0] == pytest.approx(0.5)
    with pytest.raises(ValueError):
        weights(spark, [("a", 1)])


def test_budgets_are_kept_and_no_document_is_lost(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 6 > 1, "big").when(F.col("id") % 6 == 1, "small").alias("source"),
        F.lit("a b c").alias("text"), F.lit("clash").alias("turn"), F.lit(1).alias("block"), F.lit(2).alias("tokens"))
    mixed = mix_sources(docs, text_tokens(F.col("text")), max_repeat=2.5).cache()
    times = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert times["big"] == 4000 and abs(times["small"] - 2500) <= 5 and abs(times[None] - 2500) <= 5
    assert mixed.select("doc_id").distinct().count() == 6000
    assert mixed.groupBy("doc_id", "pass").count().filter("count > 1").count() == 0
    early = mixed.filter("turn < 0.5").groupBy("source").count().collect()
    assert all(abs(r["count"] / times[r["source"]] - 0.5) < 0.1 for r in early)
    assert mixed.columns == ["doc_id", "source", "text", "block", "tokens", "pass", "turn"]


def test_half_a_budget_and_odd_rows(spark):
    docs = spark.createDataFrame([(i, "s", "a b") for i in range(100)], "doc_id long, source string, text string")
    half = mix_sources(docs, text_tokens(F.col("text")), max_repeat=1.0, budget=0.5)
    assert 48 <= half.count() <= 50
    odd = spark.createDataFrame([(1, None, None), (1, None, None), (2, "x", "")], docs.schema)
    assert mix_sources(odd, text_tokens(F.col("text")), max_repeat=2.0).count() == 3
    assert mix_sources(docs.limit(0), text_tokens(F.col("text")), min_entropy=1.0).count() == 0
