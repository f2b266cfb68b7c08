import datetime as dt

from receipts import by_key, line, make_inputs

from tillroll.operators.context import with_next_line_context
from tillroll.operators.description import apply_description_discounts
from tillroll.operators.ledger import ledger_lines, to_ledger
from tillroll.plans.reconcile import prepared, reconcile


def _load(inputs, size=1024):
    work, report = ledger_lines(inputs.lines, inputs.receipt_banners, inputs.receipt_stores, inputs.banners,
                                inputs.tags, size=size)
    return work, report


def test_repeats_collapse_and_clashes_quarantine(spark):
    rows = [
        line(1, 1, "MILK", 1, 2.0), line(1, 1, "MILK", 1, 2.0),  # exact repeat: counts once
        line(1, 2, "BREAD", 1, 3.0),
        line(2, 1, "EGGS", 1, 4.0), line(2, 1, "EGGS", 1, 4.5),  # re-extraction clash: quarantined
        line(3, None, "A", 1, 1.0), line(3, None, "B", 1, 1.0),  # two lines without a position clash
        line(4, None, "ONLY", 1, 1.0), line(4, 0, "ZERO", 1, 1.0),  # one NULL position is fine
    ]
    inputs = make_inputs(spark, rows, [(1, "costco", "PAPER")])
    work, report = _load(inputs)
    led = to_ledger(work)
    keys = [(r.receipt_id, r.item_order) for r in led.collect()]
    assert len(keys) == 4 and set(keys) == {(1, 1), (1, 2), (4, None), (4, 0)}
    assert {r.receipt_id for r in report.collect()} == {2, 3}
    row = by_key(led)[(1, 1)]
    assert row["banner"] == "costco" and row["medium"] == "PAPER"
    assert row["gross_total"] == row["orig_gross_total"] == 2.0
    assert row["promo_adj_amt"] is None and row["is_promo_adj"] is None and row["promo_adj_type"] is None
    assert by_key(led)[(4, 0)]["banner"] is None
    assert led.columns[7:10] == ["promo_adj_amt", "promo_adj_type", "gross_total"]


def test_lookahead_crosses_segments_and_puts_null_last(spark):
    rows = [line(7, i, f"L{i}", 1, float(i)) for i in (0, 1, 2, 3, 5, 8, 9)] + [line(7, None, "LAST", 2, 1.0)]
    rows += [line(8, 4, "OTHER", 1, 1.0)]
    inputs = make_inputs(spark, rows, [])
    results = []
    for size in (1024, 2, 1):
        work, _ = _load(inputs, size)
        ctx = with_next_line_context(work)
        results.append({k: (v["next_rsd"], v["next2_rsd"], v["next_ext"])
                        for k, v in by_key(ctx.select("receipt_id", "item_order", "next_rsd", "next2_rsd",
                                                      "next_ext")).items()})
    assert results[0] == results[1] == results[2]
    r = results[0]
    assert r[(7, 0)] == ("L1", "L2", 1.0)
    assert r[(7, 8)] == ("L9", "LAST", 9.0)
    assert r[(7, 9)] == ("LAST", None, 2.0)
    assert r[(7, None)] == (None, None, None)
    assert r[(8, 4)] == (None, None, None)


def test_large_receipts_are_told_by_their_segments_and_find_their_discounts(spark):
    rows = [line(7, i, "MILK", 1, 3.0) for i in range(4)] + [line(7, 4, "MILK", 1, -2.0, "Coupon", raw_banner="food_lion")]
    rows += [line(8, 1, "EGGS", 1, 4.0), line(8, 2, "EGGS", 1, -1.0, "Coupon", raw_banner="food_lion")]
    work, _ = _load(make_inputs(spark, rows, []), 2)
    found = apply_description_discounts(work).select("receipt_id", "item_order", "seg", "gross_total").collect()
    assert len(found) == 7
    assert {r.seg for r in found if r.receipt_id == 8} == {0}
    assert min(r.seg for r in found if r.receipt_id == 7) == 1 and len({r.seg for r in found if r.receipt_id == 7}) > 1
    totals = {(r.receipt_id, r.item_order): r.gross_total for r in found}
    assert totals == {(7, 0): 2.5, (7, 1): 2.5, (7, 2): 2.5, (7, 3): 2.5, (7, 4): -2.0, (8, 1): 3.0, (8, 2): -1.0}


def test_reconcile_keeps_rows_and_fixed_columns(spark):
    rows = [line(1, 1, "MILK", 2, 1.5), line(1, 2, "SC MILK", 2, -0.5, "Coupon"), line(2, 1, "X", 1, 1.0)]
    inputs = make_inputs(spark, rows, [(1, "costco", "PAPER"), (2, "nowhere", "PAPER")],
                         stores=[(1, "PAPER", dt.date(2017, 1, 1), "full_complete")])
    led = reconcile(inputs)
    out = by_key(led)
    assert len(out) == 3
    assert out[(1, 1)]["gross_total"] == 2.0 and out[(1, 1)]["is_promo_adj"] is True
    assert out[(1, 1)]["promo_adj_type"] == "LINE_ITEM_ORDER"
    # A coupon line in scope that nets nothing ends with NULL label; outside scopes 'na'.
    assert out[(1, 2)]["promo_adj_type"] is None and out[(1, 2)]["is_promo_adj"] is False
    assert out[(2, 1)]["promo_adj_type"] == "na" and out[(2, 1)]["is_promo_adj"] is False
    assert all(r["is_promo_adj"] is not None for r in out.values())


def test_prepared_context_has_no_python_or_nested_loop(spark):
    rows = [line(1, 1, "MILK", 1, 1.0)]
    inputs = make_inputs(spark, rows, [(1, "costco", "PAPER")])
    plan = reconcile(inputs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "NestedLoop" not in plan and "CartesianProduct" not in plan
    ctx, base, _ = prepared(inputs)
    assert "Window" in ctx._jdf.queryExecution().executedPlan().toString()
