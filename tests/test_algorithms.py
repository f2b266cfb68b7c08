"""Hand-derived receipts for description matching, tagged repricing, proration and stacked coupons."""

import datetime as dt

import pytest
from receipts import by_key, line, make_inputs

from tillroll.operators import description, proration, stacked, tagged
from tillroll.plans.reconcile import prepared, reconcile

DAY = dt.date(2017, 3, 1)


def test_description_match_takes_smallest_share_and_refuses_negative(spark):
    rows = [
        line(1, 1, "Organic  Apples", 2, 1.0, "Item"),
        line(1, 2, "organic apples", 1, 3.0, "Item"),
        line(1, 3, "ORGANIC APPLES 3LB", 1, -1.0, "Coupon", raw_banner="food_lion"),
        line(1, 4, "APPLES", 1, -3.0, "Coupon", raw_banner="food_lion"),
        line(1, 5, "BANANA", 1, 0.5, "Item"),
        line(1, 6, "BANANA", 1, -0.9, "Coupon", raw_banner="food_lion"),
        line(1, 7, "  ", 1, -0.5, "Coupon", raw_banner="food_lion"),
        line(2, 1, "PEAR", 1, 1.0, "Item"),
        line(2, 2, "PEAR", 1, -0.5, "Coupon", raw_banner="Food Lion"),
    ]
    inputs = make_inputs(spark, rows, [(1, "food_lion", "PAPER"), (2, "food_lion", "PAPER")])
    _, base, _ = prepared(inputs)
    pairs = {(r.coupon_key, r.item_key): r.discount
             for r in description.description_discounts(description.keyed_lines(base)).collect()}
    # 'organicapples' (2 lines) is inside 'organicapples3lb' and contains 'apples'.
    assert pairs[("organicapples3lb", "organicapples")] == pytest.approx(-0.5)
    assert pairs[("apples", "organicapples")] == pytest.approx(-1.5)
    assert ("", "banana") not in pairs
    by_grams = description.description_discounts(description.keyed_lines(base), pairs=0)
    assert {(r.coupon_key, r.item_key): r.discount for r in by_grams.collect()} == pairs
    out = by_key(description.apply_description_discounts(base).filter("_fl_hit"))
    assert out[(1, 1)]["promo_adj_amt"] == pytest.approx(-1.5)
    assert out[(1, 1)]["gross_total"] == pytest.approx(0.5)
    assert out[(1, 2)]["gross_total"] == pytest.approx(1.5)
    # BANANA: 0.5 - 0.9 < 0 keeps the total, yet the flag is set (g + d != g) and the label too.
    assert out[(1, 5)]["gross_total"] == pytest.approx(0.5)
    assert out[(1, 5)]["is_promo_adj"] is True and out[(1, 5)]["promo_adj_type"] == "RSD_MATCH"
    # Raw banner must be exactly food_lion.
    assert (2, 1) not in out


def test_tagged_repricing_limit_and_rounding(spark):
    rows = [
        line(1, 1, "SHIRT", 2, 10.0, savings=6.0),  # 40% -> repriced
        line(1, 2, "PANTS", 1, 10.0, savings=5.9),  # 41% -> kept
        line(1, 3, "HAT", 1, 0.0, savings=-1.0),  # amount 0 -> kept
        line(1, 4, "SOCKS", None, 4.0, gross_total=4.0, savings=3.0),  # NULL qty -> NULL total
        line(2, 1, "SHIRT", 1, 10.0, savings=9.0),  # not tagged
    ]
    inputs = make_inputs(spark, rows, [(1, "target", "DIGITAL"), (2, "target", "PAPER")],
                         tags=[(1, "target_special_promo"), (1, "target_special_promo"), (2, "Target_Special_Promo")])
    _, base, _ = prepared(inputs)
    out = by_key(tagged.reprice_tagged(base).filter("_tg_hit"))
    assert set(out) == {(1, 1), (1, 4)}
    assert out[(1, 1)]["gross_total"] == 12.0 and out[(1, 1)]["promo_adj_type"] == "TARGET_SPECIAL_PROMO"
    assert out[(1, 4)]["gross_total"] is None


def test_proration_shares_rounding_and_floor(spark):
    rows = [
        line(1, 1, "A", 1, 6.0), line(1, 2, "B", 1, 3.0), line(1, 3, "C", 1, 1.0),
        line(1, 4, "CVS COUPON", 1, -3.0, "Coupon"), line(1, 5, "OTHER COUPON", 1, -5.0, "Coupon"),
        line(2, 1, "A", 1, 6.0), line(2, 2, "CVS COUPON", 1, -3.0, "Coupon"),  # outside the date window
        line(3, 1, "A", 1, 1.0), line(3, 2, "COUPON", 1, -5.0, "Coupon"),  # floor at zero
    ]
    inputs = make_inputs(
        spark, rows, [(1, "cvs", "PAPER"), (2, "cvs", "PAPER"), (3, "cvs", "PAPER")],
        stores=[(1, "PAPER", dt.date(2018, 10, 31), None), (2, "PAPER", dt.date(2018, 11, 1), None),
                (3, "PAPER", dt.date(2016, 1, 1), "full_complete")],
    )
    _, base, _ = prepared(inputs)
    totals = {r.receipt_id: (r.coupon_total, r.item_total) for r in proration.basket_coupon_totals(base).collect()}
    assert totals == {1: (-3.0, 10.0), 3: (-5.0, 1.0)}
    out = by_key(proration.prorate_basket_coupons(base).filter("_cvs_hit"))
    assert out[(1, 1)]["promo_adj_amt"] == pytest.approx(-1.8)
    assert out[(1, 3)]["promo_adj_amt"] == pytest.approx(-0.3)
    assert out[(1, 3)]["gross_total"] == pytest.approx(0.7)
    assert out[(3, 1)]["gross_total"] == 0.0
    assert (1, 4) not in out and (2, 1) not in out


def test_stacked_coupons_single_fallback_and_labels(spark):
    rows = [
        # Item netted against a two-coupon stack.
        line(1, 1, "STEAK", 1, 10.0), line(1, 2, "SC STEAK", 1, -2.0, "Coupon"),
        line(1, 3, "PERSONAL DISC", 1, -1.0, "Coupon"),
        # Stack larger than the item: the first coupon alone.
        line(1, 4, "GUM", 1, 1.0), line(1, 5, "BONUS GUM", 1, -0.5, "Coupon"),
        line(1, 6, "MC GUM", 1, -0.7, "Coupon"),
        # Exact-description coupon: per-unit discount, added once per line.
        line(1, 7, "SODA", 2, 1.0), line(1, 8, "SODA", 1, -0.6, "Coupon"),
    ]
    inputs = make_inputs(spark, rows, [(1, "stop_and_shop", "PAPER")],
                         stores=[(1, "PAPER", dt.date(2017, 1, 1), "partial")])
    ctx, base, _ = prepared(inputs)
    nets = by_key(stacked.with_stack_and_net(ctx.filter(stacked.in_scope())))
    assert nets[(1, 2)]["stack"] == pytest.approx(-3.0)
    assert nets[(1, 1)]["net1"] == pytest.approx(7.0)
    assert nets[(1, 4)]["net1"] == pytest.approx(0.5)
    units = {r.rsd: r.discount for r in stacked.coupon_unit_discounts(base).collect()}
    assert units == {"SODA": -0.3}
    led = by_key(reconcile(inputs))
    assert led[(1, 1)]["gross_total"] == pytest.approx(7.0)
    assert led[(1, 1)]["promo_adj_type"] == "LINE_ITEM_ORDER"
    assert led[(1, 7)]["gross_total"] == pytest.approx(1.7)
    assert led[(1, 7)]["promo_adj_type"] == "RSD_MATCH"
    assert led[(1, 2)]["promo_adj_type"] == "na" and led[(1, 2)]["is_promo_adj"] is False


def test_disjoint_receipt_sets_reconcile_independently(spark):
    a = [line(1, 1, "TV", 1, 300.0), line(1, 2, "INSTANT SAVINGS", 1, -50.0, "Coupon")]
    b = [line(2, 1, "MILK", 2, 2.0), line(2, 2, "SC MILK", 2, -0.5, "Coupon")]
    hdr = [(1, "costco", "PAPER"), (2, "kroger", "PAPER")]
    st = [(1, "PAPER", DAY, None), (2, "PAPER", DAY, "full_complete")]
    both = by_key(reconcile(make_inputs(spark, a + b, hdr, st)))
    sep = {**by_key(reconcile(make_inputs(spark, a, hdr, st))), **by_key(reconcile(make_inputs(spark, b, hdr, st)))}
    assert both == sep
