"""Checks of the inputs that decide what the rules can see.

Each job takes ``(spark, region)``. They explain why lines fall out of a rule's
scope (no header, unknown banner, disagreeing medium), find receipts that
would overload one task, and profile the thresholds of the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import tagged
from tillroll.operators.adjacent import rule_named, scope_of
from tillroll.operators.adjacent import SHOPRITE_PREFIXES
from tillroll.operators.ledger import different_lines, held_back, ledger_lines, small_dimension
from tillroll.operators.proration import FIRST_DAY, LAST_DAY, PAPER
from tillroll.functions.text import starts_any
from tillroll.plans.reconcile import prepared, receipts_where
from tillroll.sources.inputs import read_inputs, read_table

OVERSIZED_LINES = 500
LATE_DAYS = 7


def _t(spark: SparkSession, region: str, name: str) -> DataFrame:
    return read_table(spark, region, name)


def _loaded(spark: SparkSession, region: str) -> DataFrame:
    i = read_inputs(spark, region)
    return ledger_lines(i.lines, i.receipt_banners, i.receipt_stores, i.banners, i.tags)[0]


def lines_without_header(spark: SparkSession, region: str) -> DataFrame:
    """Receipts with lines but no cleansed banner row; every banner rule skips them."""
    lines = _t(spark, region, "basket_lines")
    per_receipt = lines.groupBy("receipt_id").agg(F.count(F.lit(1)).alias("lines"))
    stores = _t(spark, region, "receipt_stores").select("receipt_id", F.lit(True).alias("has_store"))
    return (
        per_receipt.join(_t(spark, region, "receipt_banners"), "receipt_id", "left_anti")
        .join(stores, "receipt_id", "left")
        .select("receipt_id", "lines", F.coalesce("has_store", F.lit(False)).alias("has_store"))
    )


def headers_without_lines(spark: SparkSession, region: str) -> DataFrame:
    """Cleansed receipt headers with no extracted line."""
    ids = _t(spark, region, "basket_lines").select("receipt_id").distinct()
    return _t(spark, region, "receipt_banners").join(ids, "receipt_id", "left_anti").select(
        "receipt_id", "banner", "medium"
    )


def unknown_banners(spark: SparkSession, region: str) -> DataFrame:
    """Cleansed banners missing from the banner dimension, with the receipts and lines they hold."""
    known = small_dimension(_t(spark, region, "banners").select(F.col("key").alias("banner")))
    rb = _t(spark, region, "receipt_banners").join(known, "banner", "left_anti")
    per_receipt = _t(spark, region, "basket_lines").groupBy("receipt_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        rb.join(per_receipt, "receipt_id", "left")
        .groupBy("banner")
        .agg(F.count(F.lit(1)).alias("receipts"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("lines"))
    )


def banner_disagreement(spark: SparkSession, region: str) -> DataFrame:
    """Receipts whose raw line banner differs from the cleansed banner."""
    per = _t(spark, region, "basket_lines").groupBy("receipt_id", F.col("banner").alias("raw_banner")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    rb = _t(spark, region, "receipt_banners").select("receipt_id", F.col("banner").alias("cleansed_banner"))
    return (
        per.join(rb, "receipt_id")
        .filter(~F.coalesce(F.col("raw_banner") == F.col("cleansed_banner"), F.lit(False)))
        .select("receipt_id", "raw_banner", "cleansed_banner", "lines")
    )


def medium_disagreement(spark: SparkSession, region: str) -> DataFrame:
    """Receipts whose cleansed medium and store medium differ (NULL-safe)."""
    rb = _t(spark, region, "receipt_banners").select("receipt_id", F.col("medium").alias("banner_medium"))
    rs = _t(spark, region, "receipt_stores").select("receipt_id", F.col("medium").alias("store_medium"))
    return rb.join(rs, "receipt_id").filter(~F.col("banner_medium").eqNullSafe(F.col("store_medium")))


def oversized_receipts(spark: SparkSession, region: str, max_lines: int = OVERSIZED_LINES) -> DataFrame:
    """Receipts with more distinct lines than ``max_lines``: placeholders and other outliers.

    Repeats are collapsed first, and counts are summed before they meet, so the
    count of a huge receipt is spread over many tasks.
    """
    per = different_lines(_t(spark, region, "basket_lines"), "receipt_id", "extracted_at")
    per = per.groupBy("receipt_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("extracted_at").alias("first_extracted"),
        F.max("extracted_at").alias("last_extracted"),
    )
    rb = _t(spark, region, "receipt_banners").select("receipt_id", "banner")
    return (
        per.filter(F.col("lines") > max_lines)
        .join(rb, "receipt_id", "left")
        .select("receipt_id", "lines", "banner", "first_extracted", "last_extracted")
    )


def printed_total_mismatch(spark: SparkSession, region: str) -> DataFrame:
    """Item lines whose printed total differs from quantity times unit price, per banner."""
    led = _loaded(spark, region).filter(F.col("type") == "Item")
    comparable = F.col("qty").isNotNull() & F.col("amount").isNotNull() & F.col("gross_total").isNotNull()
    ext = F.col("qty") * F.col("amount")
    return led.groupBy("banner").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count(F.when(comparable, F.lit(1))).alias("comparable"),
        F.count(F.when(comparable & (F.col("gross_total") != ext), F.lit(1))).alias("mismatched"),
        F.max(F.when(comparable, F.abs(F.col("gross_total") - ext))).alias("max_abs_gap"),
    )


def extraction_day(extracted_at: Column) -> Column:
    """Days from 1970 to the extraction, in UTC."""
    return F.floor(F.unix_seconds(extracted_at) / F.lit(86400)).cast("long")


def late_line_counts(days: DataFrame, receipt_banners: DataFrame, receipt_stores: DataFrame,
                     late_days: int = LATE_DAYS) -> DataFrame:
    """Lines, late lines and the largest delay per cleansed banner and purchase month.

    ``days`` counts ``lines`` per ``receipt_id`` and extraction ``day``. A receipt
    without a banner row counts under NULL.
    """
    dated = receipt_stores.select("receipt_id", "transaction_dt").filter(F.col("transaction_dt").isNotNull())
    headers = dated.join(receipt_banners.select("receipt_id", "banner"), "receipt_id", "left")
    delay = F.col("day") - F.unix_date("transaction_dt")
    return (
        days.join(headers, "receipt_id")
        .withColumn("delay", delay)
        .groupBy("banner", F.trunc("transaction_dt", "month").alias("month"))
        .agg(
            F.sum("lines").alias("lines"),
            F.coalesce(F.sum(F.when(F.col("delay") > late_days, F.col("lines"))), F.lit(0)).alias("late_lines"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def late_lines(spark: SparkSession, region: str) -> DataFrame:
    """How late extracted lines arrive after the purchase, per banner and month."""
    lines = _t(spark, region, "basket_lines")
    days = lines.groupBy("receipt_id", extraction_day(F.col("extracted_at")).alias("day")).agg(F.count(F.lit(1)).alias("lines"))
    return late_line_counts(days, _t(spark, region, "receipt_banners"), _t(spark, region, "receipt_stores"))


def tag_audit(spark: SparkSession, region: str) -> DataFrame:
    """Objects carrying the repricing tag: repeats, near-miss spellings, non-receipts."""
    tags = _t(spark, region, "receipt_tags")
    exact = F.col("key") == tagged.TAG
    near = (~exact) & (F.lower(F.trim(F.col("key"), F.lit(" "))) == tagged.TAG)
    per = (
        tags.groupBy("object_id")
        .agg(F.count(F.when(exact, F.lit(1))).alias("tag_rows"), F.count(F.when(near, F.lit(1))).alias("near_miss_rows"))
        .filter(F.col("tag_rows") > 0)
    )
    rb = _t(spark, region, "receipt_banners").select(
        F.col("receipt_id").alias("object_id"), "banner", F.lit(True).alias("is_receipt")
    )
    return per.join(rb, "object_id", "left").select(
        "object_id", "tag_rows", "near_miss_rows", "banner", F.coalesce("is_receipt", F.lit(False)).alias("is_receipt")
    )


def cvs_scope_by_day(spark: SparkSession, region: str) -> DataFrame:
    """Paper CVS receipts per purchase day, marking the days the proration window covers."""
    dim = small_dimension(_t(spark, region, "banners").filter(F.col("retailer_id") == "cvs").select(
        F.col("key").alias("banner")))
    rb = _t(spark, region, "receipt_banners").join(dim, "banner").select("receipt_id")
    rs = _t(spark, region, "receipt_stores").filter(F.col("medium") == PAPER)
    return (
        rb.join(rs, "receipt_id")
        .groupBy("transaction_dt")
        .agg(F.count(F.lit(1)).alias("receipts"))
        .withColumn(
            "in_window",
            F.coalesce(F.col("transaction_dt").between(F.lit(FIRST_DAY), F.lit(LAST_DAY)), F.lit(False)),
        )
    )


def positive_coupon_lines(spark: SparkSession, region: str) -> DataFrame:
    """Coupon lines with a positive or zero value, per cleansed banner."""
    led = _loaded(spark, region).filter(F.col("type") == "Coupon")
    ext = F.col("qty") * F.col("amount")
    return led.groupBy("banner").agg(
        F.count(F.lit(1)).alias("coupon_lines"),
        F.count(F.when(ext > 0, F.lit(1))).alias("positive_lines"),
        F.count(F.when(ext == 0, F.lit(1))).alias("zero_lines"),
        F.coalesce(F.sum(F.when(ext > 0, ext)), F.lit(0.0)).alias("positive_value"),
    )


def target_markdown_profile(spark: SparkSession, region: str) -> DataFrame:
    """Rounded markdown ratios on tagged Target lines and whether repricing keeps them."""
    inputs = read_inputs(spark, region)
    led = prepared(inputs, receipts_where(inputs, tagged.in_scope()))[1]
    cand = F.coalesce(tagged.markdown_candidate(), F.lit(False)) & F.col("amount").isNotNull() & F.col(
        "savings").isNotNull()
    return (
        led.filter(cand)
        .groupBy(tagged.markdown_ratio().alias("ratio"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("repriced", F.col("ratio") <= tagged.MAX_MARKDOWN)
    )


def shoprite_edit_distance_profile(spark: SparkSession, region: str) -> DataFrame:
    """Edit distance between partial ShopRite items and the coupon after them."""
    inputs = read_inputs(spark, region)
    ctx = prepared(inputs, receipts_where(inputs, scope_of(rule_named("rule_shoprite_partial"))))[0]
    pairs = ctx.filter(
        (F.col("type") == "Item")
        & (F.col("next_type") == "Coupon")
        & F.col("rsd").isNotNull()
        & F.col("next_rsd").isNotNull()
    )
    return pairs.groupBy(F.levenshtein("rsd", "next_rsd").alias("distance")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.col("qty") == F.col("next_qty"), F.lit(1))).alias("same_qty"),
        F.count(F.when(F.expr(starts_any("next_rsd", SHOPRITE_PREFIXES)), F.lit(1))).alias("sc_pc_prefix"),
    )


def lines_held_back(spark: SparkSession, region: str) -> DataFrame:
    """Every extracted line of a region that is quarantined or too long, for inspection and repair."""
    return held_back(_t(spark, region, "basket_lines"), _t(spark, region, "receipt_banners"))
