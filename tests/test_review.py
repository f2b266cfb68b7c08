"""Comparing runs and repairing ledgers, with hand-computed results."""

import datetime as dt
from dataclasses import replace

from receipts import T0, line, make_inputs
from tillroll.plans.reconcile import prepared, reconcile, reconcile_work

LATER = T0 + dt.timedelta(days=90)
DAY = dt.date(2017, 5, 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def write_region(folder, inputs):
    for name, df in [("basket_lines", inputs.lines), ("receipt_banners", inputs.receipt_banners),
                     ("receipt_stores", inputs.receipt_stores), ("banners", inputs.banners), ("receipt_tags", inputs.tags)]:
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def coupon_after_item(receipt, coupon_qty=1, **more):
    return [line(receipt, 1, "TV", 2, 10.0, **more), line(receipt, 2, "OFF", coupon_qty, -3.0, "Coupon", **more)]


def test_looser_parameters_reach_their_steps(spark):
    inputs = make_inputs(spark, [line(1, 1, "TV", 1, 10.0, savings=5.5)], [(1, "target", "PAPER")], tags=[(1, "target_special_promo")])
    base = prepared(inputs)[1]
    assert reconcile_work(base).first().gross_total == 10.0 and reconcile_work(base, max_markdown=0.5).first().gross_total == 5.5
    assert reconcile(replace(inputs, lines=inputs.lines.limit(0))).isEmpty()
