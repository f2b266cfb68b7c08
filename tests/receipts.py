"""Hand-built receipts for the tests."""

import datetime as dt

from tillroll import schemas
from tillroll.sources.inputs import Inputs

LINE_FIELDS = [f.name for f in schemas.LINE_SCHEMA.fields]
T0 = dt.datetime(2017, 5, 2, 12, 0, 0)


def line(receipt_id, item_order, rsd, qty, amount, type_="Item", gross_total=None, raw_banner=None,
         savings=None, extracted_at=T0):
    """One extracted line; gross_total defaults to qty * amount."""
    if gross_total is None and qty is not None and amount is not None:
        gross_total = qty * amount
    return {
        "receipt_id": receipt_id, "item_order": item_order, "rsd": rsd, "rin": None, "gtin": None,
        "qty": qty, "amount": amount, "gross_total": gross_total, "type": type_, "form": None,
        "savings": savings, "uom": None, "uom_amount": None, "sold_by": None, "banner": raw_banner,
        "extracted_at": extracted_at,
    }


def make_inputs(spark, lines, headers, stores=(), tags=(), banners=None):
    """Inputs from Python rows. headers: (receipt_id, banner, medium); stores:
    (receipt_id, medium, transaction_dt, detailed_state); tags: (object_id, key)."""
    if banners is None:
        banners = [
            ("costco", "costco"), ("walmart", "walmart"), ("shop_rite", "wakefern"), ("publix", "publix"),
            ("kroger", "kroger"), ("harris_teeter", "kroger"), ("winn_dixie", "seg"), ("giant_eagle", "ge"),
            ("rite_aid", "rite_aid"), ("weis_markets", "weis"), ("walgreens", "wba"), ("meijer", "meijer"),
            ("bjs", "bjs"), ("frys_marketplace", "kroger"), ("tops_friendly_markets", "tops"),
            ("dollar_general", "dg"), ("7_eleven", "7_eleven"), ("cvs", "cvs"), ("target", "target"),
            ("stop_and_shop", "ahold"), ("giant", "ahold"), ("giant_martins", "ahold"), ("food_lion", "ahold"),
        ]
    return Inputs(
        lines=spark.createDataFrame([tuple(r[f] for f in LINE_FIELDS) for r in lines], schemas.LINE_SCHEMA),
        receipt_banners=spark.createDataFrame(list(headers), schemas.RECEIPT_BANNER_SCHEMA),
        receipt_stores=spark.createDataFrame(list(stores), schemas.RECEIPT_STORE_SCHEMA),
        banners=spark.createDataFrame(list(banners), schemas.BANNER_SCHEMA),
        tags=spark.createDataFrame(list(tags), schemas.TAG_SCHEMA),
    )


def by_key(df, *cols):
    """{(receipt_id, item_order): row-as-dict} of a result."""
    return {(r["receipt_id"], r["item_order"]): r.asDict() for r in df.collect()}
