"""CVS: spread basket-level coupons over the receipt's items by value.

On paper CVS receipts within the rule's date window, the whitelisted basket
coupons total ``C`` and the items total ``T``. Each item gets
``round(g / T * C, 2)``, and its total is floored at zero. Receipts where
either total is zero are left alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators.keyed import with_receipt_totals

RETAILER = "cvs"
PAPER = "PAPER"
FIRST_DAY = dt.date(2016, 1, 1)
LAST_DAY = dt.date(2018, 10, 31)
# Basket coupon texts that are spread over the items, exactly as printed.
BASKET_COUPON_TEXTS = [
    "COUPON",
    "MFR",
    "MFR COUPON",
    "CVS COUPON",
    "CVS MFR COUPON",
    "CVS MER COUPON",
    "BEAUTY CLUB EXTRABUCKS",
    "QUARTERLY EXTRABUCKS RE",
    "GET 30% OFF JUST FOR YOU",
]


def in_scope(retailer: str = RETAILER, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> Column:
    return F.coalesce(
        F.col("banner_known")
        & (F.col("retailer_id") == retailer)
        & (F.col("store_medium") == PAPER)
        & F.col("transaction_dt").between(F.lit(first), F.lit(last)),
        F.lit(False),
    )


def with_basket_totals(
    work: DataFrame, texts: list[str] = BASKET_COUPON_TEXTS, source: DataFrame | None = None, **scope
) -> DataFrame:
    """Add ``_cvs_c`` and ``_cvs_t`` (coupon and item totals, 0 when none) to scope receipts' lines.

    Totals are summed over ``source`` (default ``work``): the same lines with
    the same totals. Only scope receipts' lines are read for them.
    """
    s = in_scope(**scope)
    scoped = work.withColumn("_cvs_scope", s)
    src = (work if source is None else source).filter(s)
    coupon = F.when(
        s & (F.col("type") == "Coupon") & F.col("rsd").isin(texts), F.col("gross_total")
    )
    item = F.when(s & (F.col("type") == "Item"), F.col("gross_total"))
    out = with_receipt_totals(scoped, {"_cvs_c": coupon, "_cvs_t": item}, source=src)
    return out.withColumns(
        {"_cvs_c": F.coalesce("_cvs_c", F.lit(0.0)), "_cvs_t": F.coalesce("_cvs_t", F.lit(0.0))}
    )


def basket_coupon_totals(work: DataFrame, texts: list[str] = BASKET_COUPON_TEXTS, **scope) -> DataFrame:
    """(receipt_id, coupon_total, item_total) for scope receipts with both totals non-zero."""
    s = in_scope(**scope)
    return (
        work.filter(s)
        .groupBy("receipt_id")
        .agg(
            F.coalesce(
                F.sum(F.when((F.col("type") == "Coupon") & F.col("rsd").isin(texts), F.col("gross_total"))),
                F.lit(0.0),
            ).alias("coupon_total"),
            F.coalesce(F.sum(F.when(F.col("type") == "Item", F.col("gross_total"))), F.lit(0.0)).alias("item_total"),
        )
        .filter((F.col("coupon_total") != 0) & (F.col("item_total") != 0))
    )


def prorate_basket_coupons(
    work: DataFrame, texts: list[str] = BASKET_COUPON_TEXTS, source: DataFrame | None = None, **scope
) -> DataFrame:
    """Give each item of a scope receipt its rounded share of the basket coupons."""
    t = with_basket_totals(work, texts, source, **scope)
    hit = (
        F.col("_cvs_scope") & (F.col("_cvs_c") != 0) & (F.col("_cvs_t") != 0) & (F.col("type") == "Item")
    )
    g = F.col("gross_total")
    amt = F.round(F.try_divide(g, F.col("_cvs_t")) * F.col("_cvs_c"), 2)
    return (
        t.withColumn("_cvs_hit", hit)
        .withColumn("_cvs_amt", amt)
        .withColumns(
            {
                "promo_adj_amt": F.when(F.col("_cvs_hit"), F.col("_cvs_amt")).otherwise(F.col("promo_adj_amt")),
                "gross_total": F.when(
                    F.col("_cvs_hit"),
                    F.when(g + F.col("_cvs_amt") < 0, F.lit(0.0)).otherwise(g + F.col("_cvs_amt")),
                ).otherwise(g),
                "is_promo_adj": F.when(F.col("_cvs_hit"), F.lit(True)).otherwise(F.col("is_promo_adj")),
                "promo_adj_type": F.when(F.col("_cvs_hit"), F.lit(schemas.CVS_NET_PRICE_PAID)).otherwise(
                    F.col("promo_adj_type")
                ),
            }
        )
        .drop("_cvs_scope", "_cvs_c", "_cvs_t", "_cvs_amt")
    )
