"""Written tables: lines held back, column limits, and what a failed run leaves behind."""

import pytest
from receipts import line, make_inputs

from tillroll.operators.ledger import different_lines, held_back


def _region(spark, folder, lines, banner="costco"):
    inputs = make_inputs(spark, lines, [(r, banner, "PAPER") for r in range(1, 6)])
    for name, df in [("basket_lines", inputs.lines), ("receipt_banners", inputs.receipt_banners),
                     ("receipt_stores", inputs.receipt_stores), ("banners", inputs.banners), ("receipt_tags", inputs.tags)]:
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


LINES = [
    line(1, 1, "TV", 1, 30.0), line(1, 1, "TV", 1, 30.0),  # an exact repeat clashes with nothing
    line(2, None, "A", 1, 1.0), line(2, None, "B", 1, 1.0), line(2, 5, "C", 1, 1.0),
    line(3, 1, "x" * 1501, 1, 1.0), line(4, 1, "x" * 1500, 1, 1.0),
]


def _held_back(inputs):
    return held_back(inputs.lines, inputs.receipt_banners)


def test_held_back_lines_have_their_reasons(spark):
    got = {(r.receipt_id, r.rsd[:1]): (r.quarantined, r.clashes, r.too_long) for r in _held_back(make_inputs(spark, LINES, [])).collect()}
    assert got == {(2, "A"): (True, True, []), (2, "B"): (True, True, []), (2, "C"): (True, False, []), (3, "x"): (False, False, ["rsd"])}


def test_lines_are_told_apart_by_every_column_and_little_of_them_is_shuffled(spark):
    lines = spark.createDataFrame(
        [(1, 1, "A", None, 0.0), (1, 1, None, "A", 0.0), (1, 1, "A", None, -0.0), (1, None, "A", None, None), (2, 1, "A", "A", float("nan"))],
        "receipt_id long, item_order long, rsd string, rin string, amount double")
    found = different_lines(lines, "receipt_id", "item_order")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, 1, 1), (1, 1, 2), (1, None, 1), (2, 1, 1)]
    shuffled = [p for p in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "partial_count" in p]
    assert shuffled and not any("rsd" in p or "rin" in p for p in shuffled)
