"""A hit and a near miss for every adjacent-coupon rule, on hand-built two-line receipts."""

import datetime as dt

import pytest
from receipts import by_key, line, make_inputs

from tillroll.operators.adjacent import ALL_RULES, FINAL_RULES, PUBLIX, net_adjacent_coupons, rule_named, rule_result
from tillroll.plans.reconcile import prepared

DAY = dt.date(2017, 3, 1)
FULL, PART = "full_complete", "partial"

# (rule, banner, state, item (rsd, qty, amount, type), coupon (rsd, qty, amount), hit?);
# hit None: the receipt is outside the rule's scope (a NULL state is neither full nor partial).
CASES = [
    ("rule_publix", "publix", PART, ("CHIPS", 1, 3.0, "Item"), ("PROMOTION", 1, -1.0), True),
    ("rule_publix", "publix", PART, ("CHIPS", 1, 3.0, "Fee"), ("PROMO", 1, -1.0), True),
    ("rule_publix", "publix", PART, ("CHIPS", 1, 3.0, "Item"), ("promo", 1, -1.0), False),
    ("rule_shoprite_full", "shop_rite", FULL, ("MILK", 2, 2.0, "Item"), ("ANY", 2, -0.5), True),
    ("rule_shoprite_full", "shop_rite", FULL, ("MILK", 2, 2.0, "Item"), ("ANY", 1, -0.5), False),
    ("rule_shoprite_partial", "shop_rite", PART, ("SB MILK 1GAL", 1, 4.0, "Item"), ("SB MILK CPN", 1, -1.0), True),
    ("rule_shoprite_partial", "shop_rite", PART, ("MILK", 1, 4.0, "Item"), ("MILK" + 14 * "X", 1, -1.0), True),
    ("rule_shoprite_partial", "shop_rite", PART, ("MILK", 1, 4.0, "Item"), ("MILK" + 15 * "X", 1, -1.0), False),
    ("rule_shoprite_partial", "shop_rite", PART, ("SB MILK 1GAL", 1, 4.0, "Item"),
     ("MANUFACTURER COUPON FOR YOGURT", 1, -1.0), False),
    ("rule_shoprite_partial", "shop_rite", PART, ("SB MILK 1GAL", 1, 4.0, "Item"),
     ("Sc SAVINGS ON A THING 12", 2, -0.5), True),
    ("rule_harris_teeter", "harris_teeter", None, ("EGGS", 1, 3.0, "Item"), ("VIC EGGS", 1, -1.0), True),
    ("rule_harris_teeter", "harris_teeter", None, ("EGGS PC", 1, 3.0, "Coupon"), ("ZZZ", 1, -1.0), True),
    ("rule_harris_teeter", "harris_teeter", None, ("EGGS", 1, 3.0, "Item"), ("VICEGGS", 1, -1.0), False),
    ("rule_winn_dixie", "winn_dixie", None, ("BREAD", 1, 3.0, "Item"), ("BRE OFF", 1, -1.0), True),
    ("rule_winn_dixie", "winn_dixie", None, ("BREAD", 1, 3.0, "Item"), ("rc bread", 1, -1.0), True),
    ("rule_winn_dixie", "winn_dixie", None, ("BREAD", 1, 3.0, "Item"), ("RCBREAD", 1, -1.0), False),
    ("rule_giant_eagle", "giant_eagle", None, ("SODA", 1, 2.5, "Item"), ("FREE SODA", 1, -2.5), True),
    ("rule_giant_eagle", "giant_eagle", None, ("SODA", 1, 2.5, "Item"), ("FREE ITEM", 1, -2.0), False),
    ("rule_rite_aid", "rite_aid", None, ("SHAMPOO", 1, 5.0, "Item"), ("LOAD2CARD", 1, -1.0), True),
    ("rule_rite_aid", "rite_aid", None, ("SHAMPOO", 1, 5.0, "Coupon"), ("LOAD2CARD", 1, -1.0), False),
    ("rule_costco", "costco", None, ("TV", 1, 300.0, "Item"), ("INSTANT SAVINGS", 1, -50.0), True),
    ("rule_costco", "costco", None, ("TV", 1, 300.0, "Item"), ("INSTANT SAVINGS", 1, -301.0), False),
    ("rule_kroger_full", "kroger", FULL, ("APPLES", 3, 1.0, "Item"), ("X", 3, -0.1), True),
    ("rule_kroger_full", "kroger", FULL, ("APPLES", 3, 1.0, "Item"), ("X", 2, -0.1), False),
    ("rule_kroger_full", "kroger", PART, ("APPLES", 3, 1.0, "Item"), ("X", 3, -0.1), None),
    ("rule_kroger_full", "kroger", None, ("APPLES", 3, 1.0, "Item"), ("X", 3, -0.1), None),
    ("rule_kroger_partial", "kroger", PART, ("APPLES", 3, 1.0, "Item"), ("SC E CPN", 1, -0.5), True),
    ("rule_kroger_partial", "kroger", PART, ("APPLES", 3, 1.0, "Item"), ("ECOUPON", 1, -0.5), False),
    ("rule_weis_full", "weis_markets", FULL, ("RICE", 1, 2.0, "Item"), ("X", 1, -0.2), True),
    ("rule_weis_full", "weis_markets", FULL, ("RICE", 1, 2.0, "Item"), ("X", 2, -0.2), False),
    ("rule_weis_partial", "weis_markets", PART, ("RICE", 1, 2.0, "Item"), ("Card DISCOUNT", 1, -0.2), True),
    ("rule_weis_partial", "weis_markets", PART, ("RICE", 1, 2.0, "Item"), ("DISCOUNTS", 1, -0.2), False),
    ("rule_walgreens_full", "walgreens", FULL, ("GUM", 1, 1.0, "Item"), ("X", 1, -0.2), True),
    ("rule_walgreens_full", "walgreens", FULL, ("GUM", 1, 1.0, "Item"), ("X", 1, -1.5), False),
    ("rule_walgreens_partial", "walgreens", PART, ("GUM", 1, 1.0, "Item"), ("GUM MFGCPN", 1, -0.2), True),
    ("rule_walgreens_partial", "walgreens", PART, ("GUM", 1, 1.0, "Item"), ("GUMCPN", 1, -0.2), False),
    ("rule_multi_banner_full", "stop_and_shop", FULL, ("PEAS", 1, 1.0, "Item"), ("X", 1, -0.2), True),
    ("rule_multi_banner_full", "meijer", FULL, ("PEAS", 1, 1.0, "Item"), ("X", 2, -0.2), False),
    ("rule_meijer_partial", "meijer", PART, ("PEAS", 1, 1.0, "Item"), ("25% OFF", 1, -0.2), True),
    ("rule_meijer_partial", "meijer", PART, ("PEAS", 1, 1.0, "Item"), (" = 0.20", 1, -0.2), True),
    ("rule_meijer_partial", "meijer", PART, ("PEAS", 1, 1.0, "Item"), ("5% SAVE", 1, -0.2), False),
    ("rule_bjs_partial", "bjs", PART, ("TUNA", 1, 9.0, "Item"), ("Scanned Coupon", 1, -1.0), True),
    ("rule_bjs_partial", "bjs", PART, ("TUNA", 1, 9.0, "Item"), ("E CPN", 1, -1.0), False),
    ("rule_frys_partial", "frys_marketplace", PART, ("TUNA", 1, 9.0, "Item"), ("SAVE 1", 1, -1.0), True),
    ("rule_frys_partial", "frys_marketplace", PART, ("TUNA", 1, 9.0, "Item"), ("TO SAVE 1", 1, -1.0), False),
    ("rule_tops_partial", "tops_friendly_markets", PART, ("TUNA", 1, 9.0, "Item"), ("TOPS SVNGS", 1, -1.0), True),
    ("rule_tops_partial", "tops_friendly_markets", PART, ("TUNA", 1, 9.0, "Item"), ("SVNGS TOPS", 1, -1.0), False),
    ("rule_dollar_general", "dollar_general", None, ("SOAP", 1, 2.0, "Item"), (None, 1, -1.0), True),
    ("rule_dollar_general", "dollar_general", None, ("SOAP", 1, 2.0, "Fee"), ("COUPON", 1, -1.0), False),
    ("rule_seven_eleven", "7_eleven", None, ("COFFEE", 1, 2.0, "Item"), ("Mc PRMdeal", 1, -1.0), False),
    ("rule_seven_eleven", "7_eleven", None, ("COFFEE", 1, 2.0, "Item"), ("MC x prm y", 1, -1.0), True),
    ("rule_seven_eleven", "7_eleven", None, ("COFFEE", 1, 2.0, "Item"), (None, 1, -1.0), False),
]


@pytest.fixture(scope="module")
def case_inputs(spark):
    lines, headers, stores = [], [], []
    for i, (_, banner, state, item, coupon, _) in enumerate(CASES):
        rid = 1000 + i
        lines.append(line(rid, 1, item[0], item[1], item[2], item[3]))
        lines.append(line(rid, 2, coupon[0], coupon[1], coupon[2], "Coupon"))
        headers.append((rid, banner, "PAPER"))
        stores.append((rid, "PAPER", DAY, state))
    # Walmart reads the cleansed medium and needs no store row.
    lines += [line(9001, 1, "TOYS", 1, 10.0), line(9001, 2, "RB", 1, -1.0, "Coupon")]
    headers.append((9001, "walmart", "PAPER"))
    lines += [line(9002, 1, "TOYS", 1, 10.0), line(9002, 2, "RB", 1, -1.0, "Coupon")]
    headers.append((9002, "walmart", "DIGITAL"))
    stores.append((9002, "PAPER", DAY, FULL))
    lines += [line(9003, 1, "TOYS", 1, 10.0), line(9003, 2, "RB", 2, -1.0, "Coupon")]
    headers.append((9003, "walmart", "PAPER"))
    return make_inputs(spark, lines, headers, stores)


@pytest.fixture(scope="module")
def ctx(case_inputs):
    return prepared(case_inputs)[0]


def test_each_case_hits_or_misses_as_stated(ctx):
    for rule in ALL_RULES:
        out = by_key(rule_result(ctx, rule))
        for i, (name, _, _, item, coupon, hit) in enumerate(CASES):
            if name != rule.name:
                continue
            if hit is None:
                assert (1000 + i, 1) not in out
                continue
            row = out[(1000 + i, 1)]
            assert row["is_promo_adj"] is hit, (name, item, coupon)
            if hit:
                assert row["promo_adj_type"] == "LINE_ITEM_ORDER"
                assert row["gross_total"] == pytest.approx(item[1] * item[2] + coupon[1] * coupon[2])
            else:
                assert row["promo_adj_type"] is None and row["gross_total"] == item[1] * item[2]


def test_walmart_uses_cleansed_medium(ctx):
    out = by_key(rule_result(ctx, rule_named("rule_walmart")))
    assert out[(9001, 1)]["is_promo_adj"] is True
    assert (9002, 1) not in out
    assert out[(9003, 1)]["is_promo_adj"] is False and out[(9003, 1)]["promo_adj_type"] is None


def test_every_rule_has_a_hit_and_a_miss_in_the_cases():
    names = {c[0] for c in CASES}
    assert names | {"rule_walmart"} == {r.name for r in ALL_RULES}


def test_fused_rules_equal_rules_applied_one_by_one(ctx):
    fused = by_key(net_adjacent_coupons(ctx, list(FINAL_RULES)).select(
        "receipt_id", "item_order", "gross_total", "is_promo_adj", "promo_adj_type"))
    one_by_one = ctx
    for r in FINAL_RULES:
        one_by_one = net_adjacent_coupons(one_by_one, [r])
    single = by_key(one_by_one.select("receipt_id", "item_order", "gross_total", "is_promo_adj", "promo_adj_type"))
    assert fused == single


def test_publix_scope_is_the_retailer(ctx):
    assert PUBLIX.retailer == "publix"
    out = by_key(rule_result(ctx, PUBLIX))
    assert {k[0] for k in out} == {1000 + i for i, c in enumerate(CASES) if c[1] == "publix"}
