"""Physical plans: what is shuffled, and that the fused rules stay compiled."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from receipts import by_key, line, make_inputs

from tillroll.operators.adjacent import FINAL_RULES, net_adjacent_coupons, rule_named, scope_of
from tillroll.operators.description import containment_candidates
from tillroll.operators.ledger import distinct_lines, ledger_lines, to_ledger
from tillroll.plans.reconcile import prepared, receipts_where, reconcile, reconcile_work

DAY = dt.date(2017, 3, 1)
BANNERS = ["costco", "kroger", "cvs", "food_lion", "giant", "publix"]


@pytest.fixture
def merging(spark):
    """Joins as large tables have them."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def inputs_of(spark, receipts=30):
    lines = [x for r in range(receipts) for x in (line(r, 1, "MILK", 1, 3.0), line(r, 2, "SC MILK", 1, -1.0, "Coupon", raw_banner="food_lion"))]
    return make_inputs(spark, lines, [(r, BANNERS[r % 6], "PAPER") for r in range(receipts)], [(r, "PAPER", DAY, "partial") for r in range(receipts)])


def final_plan(df):
    """The plan after adaptive execution, with every operator's columns."""
    df.collect()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def shuffled_columns(plan):
    """The columns of every exchange."""
    return [set(re.findall(r"(\w+)#", m)) for m in re.findall(r"\n\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)]


def test_staged_lines_are_not_shuffled_again(merging):
    ledger = reconcile(inputs_of(merging))
    found = shuffled_columns(final_plan(ledger))
    assert found and not [c for c in found if "sold_by" in c or "gtin" in c]


def test_a_rule_shuffles_only_its_receipts(merging):
    inputs = inputs_of(merging)
    rule = rule_named("rule_costco")
    work, _ = ledger_lines(inputs.lines, inputs.receipt_banners, inputs.receipt_stores, inputs.banners, inputs.tags,
                           receipts=receipts_where(inputs, scope_of(rule)))
    chosen = {r for r in range(30) if r % 6 == 0}
    assert {r[0] for r in work.select("receipt_id").collect()} == chosen
    few = inputs.lines.join(F.broadcast(receipts_where(inputs, scope_of(rule))), "receipt_id", "left_semi")
    assert distinct_lines(few).count() == 2 * len(chosen)


def test_many_chosen_receipts_are_not_broadcast(spark, monkeypatch):
    from tillroll.operators import ledger

    inputs = inputs_of(spark)
    chosen = receipts_where(inputs, scope_of(rule_named("rule_costco")))
    few = by_key(prepared(inputs, chosen)[0])
    monkeypatch.setattr(ledger, "RECEIPTS_BROADCAST", 1)
    assert by_key(prepared(inputs, chosen)[0]) == few and len(few) == 10


def test_the_whole_reconciliation_stays_small_enough_to_compile(spark):
    _, base, _ = prepared(inputs_of(spark))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    code = spark._jvm.PythonSQLUtils.explainString(to_ledger(reconcile_work(base))._jdf.queryExecution(), "codegen")
    spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000


def test_fused_rules_stay_small_enough_to_compile(spark):
    ctx, _, _ = prepared(inputs_of(spark))
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows the code without running it
    out = to_ledger(net_adjacent_coupons(ctx, FINAL_RULES))
    code = spark._jvm.PythonSQLUtils.explainString(out._jdf.queryExecution(), "codegen")
    spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000  # longer methods are never compiled by the JVM


def test_texts_that_begin_alike_make_few_candidates(spark):
    items = spark.createDataFrame([(1, f"storebrand{i:03d}") for i in range(200)], "receipt_id long, item string")
    coupons = spark.createDataFrame([(1, f"storebrand{i:03d}off") for i in range(200)], "receipt_id long, coupon string")
    pairs = containment_candidates(items, coupons, "item", "coupon")
    assert pairs.filter(F.col("coupon").contains(F.col("item"))).count() == 200
    assert pairs.count() < 2000  # of 40,000 pairs


def test_facts_of_receipts_are_joined_where_they_lie(spark):
    i = inputs_of(spark)
    work, _ = ledger_lines(i.lines, i.receipt_banners, i.receipt_stores, i.banners, i.tags)
    plan = final_plan(work)
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan and "Exchange" not in plan
