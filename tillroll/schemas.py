"""Schemas and column names of the reconciliation ledger and its inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINES = "basket_lines"
RECEIPT_BANNERS = "receipt_banners"
RECEIPT_STORES = "receipt_stores"
BANNERS = "banners"
TAGS = "receipt_tags"

LINE_SCHEMA = StructType(
    [
        StructField("receipt_id", LongType(), False),
        StructField("item_order", LongType()),
        StructField("rsd", StringType()),
        StructField("rin", StringType()),
        StructField("gtin", StringType()),
        StructField("qty", LongType()),
        StructField("amount", DoubleType()),
        StructField("gross_total", DoubleType()),
        StructField("type", StringType()),
        StructField("form", StringType()),
        StructField("savings", DoubleType()),
        StructField("uom", StringType()),
        StructField("uom_amount", DoubleType()),
        StructField("sold_by", StringType()),
        StructField("banner", StringType()),
        StructField("extracted_at", TimestampType(), False),
    ]
)

RECEIPT_BANNER_SCHEMA = StructType(
    [
        StructField("receipt_id", LongType(), False),
        StructField("banner", StringType()),
        StructField("medium", StringType()),
    ]
)

RECEIPT_STORE_SCHEMA = StructType(
    [
        StructField("receipt_id", LongType(), False),
        StructField("medium", StringType()),
        StructField("transaction_dt", DateType()),
        StructField("detailed_state", StringType()),
    ]
)

BANNER_SCHEMA = StructType(
    [StructField("key", StringType(), False), StructField("retailer_id", StringType())]
)

TAG_SCHEMA = StructType(
    [StructField("object_id", LongType(), False), StructField("key", StringType(), False)]
)

# The output table: twenty columns in this order. Only promo_adj_amt,
# promo_adj_type, gross_total and is_promo_adj change after the load.
LEDGER_SCHEMA = StructType(
    [
        StructField("receipt_id", LongType(), False),
        StructField("item_order", LongType()),
        StructField("rsd", StringType()),
        StructField("rin", StringType()),
        StructField("gtin", StringType()),
        StructField("qty", LongType()),
        StructField("amount", DoubleType()),
        StructField("promo_adj_amt", DoubleType()),
        StructField("promo_adj_type", StringType()),
        StructField("gross_total", DoubleType()),
        StructField("orig_gross_total", DoubleType()),
        StructField("type", StringType()),
        StructField("form", StringType()),
        StructField("savings", DoubleType()),
        StructField("uom", StringType()),
        StructField("uom_amount", DoubleType()),
        StructField("sold_by", StringType()),
        StructField("banner", StringType()),
        StructField("is_promo_adj", BooleanType()),
        StructField("medium", StringType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# Declared length limits of the ledger's text columns. Parquet does not
# enforce them, so they are checked explicitly.
LENGTH_LIMITS = {
    "rsd": 1500,
    "rin": 80,
    "gtin": 80,
    "promo_adj_type": 80,
    "type": 40,
    "form": 8,
    "uom": 8,
    "sold_by": 150,
    "banner": 160,
}

# Final adjustment labels.
RSD_MATCH = "RSD_MATCH"
TARGET_SPECIAL_PROMO = "TARGET_SPECIAL_PROMO"
CVS_NET_PRICE_PAID = "CVS_NET_PRICE_PAID"
LINE_ITEM_ORDER = "LINE_ITEM_ORDER"
RSD_MATCH_LINE_ITEM_ORDER = "RSD_MATCH_LINE_ITEM_ORDER"
DEFAULT_LABEL = "na"
