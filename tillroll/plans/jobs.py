"""Reconciliation jobs of one region: each takes ``(spark, region)`` and returns a DataFrame.

``region`` is the folder holding the region's tables (and the shared banner
dimension and tags). Every job reads the tables itself, so each can run on
its own; the operators they call are in :mod:`tillroll.operators`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.operators import adjacent, description, proration, stacked, tagged
from tillroll.functions.text import sql_str
from tillroll.operators.adjacent import (
    ALL_RULES,
    FINAL_RULES,
    hit_sql,
    rule_named,
    rule_result,
    scope_of,
    scope_names_sql,
    scope_sql,
)
from tillroll.operators.ledger import different_lines, ledger_lines, to_ledger
from tillroll.plans.reconcile import adjustment_trace, prepared, receipts_where, reconcile
from tillroll.sources.checkpoints import fresh_folder, staged
from tillroll.sources.inputs import read_inputs, read_table
from tillroll.sources.sinks import length_violations, read_stored, write_ledger

TOP_TEXTS = 20
# Buckets of the first top-k round; each keeps its own best texts per rule.
TEXT_BUCKETS = 64


def _loaded(spark: SparkSession, region: str, scope: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """(context, base) of the region's receipts, or of those whose header facts fulfil ``scope``."""
    inputs = read_inputs(spark, region)
    return prepared(inputs, None if scope is None else receipts_where(inputs, scope))[:2]


def _described(spark: SparkSession, region: str) -> DataFrame:
    """The loaded lines of receipts with coupons that are matched by description."""
    inputs = read_inputs(spark, region)
    return prepared(inputs, description.coupon_receipts(inputs.lines))[1]


def load_ledger(spark: SparkSession, region: str) -> DataFrame:
    """The typed ledger before any promotion adjustment."""
    i = read_inputs(spark, region)
    work, _ = ledger_lines(i.lines, i.receipt_banners, i.receipt_stores, i.banners, i.tags)
    return to_ledger(work)


def line_key_report(lines: DataFrame) -> DataFrame:
    """Receipts with repeated rows, clashing positions or lines without a position."""
    per_row = different_lines(lines.select(*schemas.LINE_SCHEMA.names), "receipt_id", "item_order")
    per_pos = per_row.groupBy("receipt_id", "item_order").agg(
        F.count(F.lit(1)).alias("distinct_lines"), F.sum(F.col("copies") - 1).alias("repeats")
    )
    return (
        per_pos.groupBy("receipt_id")
        .agg(
            F.sum("repeats").cast("long").alias("repeated_rows"),
            F.count(F.when(F.col("distinct_lines") > 1, F.lit(1))).alias("clashing_orders"),
            F.coalesce(F.sum(F.when(F.col("item_order").isNull(), F.col("distinct_lines"))), F.lit(0))
            .cast("long")
            .alias("null_orders"),
        )
        .withColumn("quarantined", F.col("clashing_orders") > 0)
        .filter((F.col("repeated_rows") > 0) | (F.col("clashing_orders") > 0) | (F.col("null_orders") > 0))
    )


def validate_line_keys(spark: SparkSession, region: str) -> DataFrame:
    """The line-key report of the region's lines."""
    return line_key_report(read_table(spark, region, "basket_lines"))


def next_line_context(spark: SparkSession, region: str) -> DataFrame:
    """Each ledger line with the line printed after it."""
    return _loaded(spark, region)[0].select(
        "receipt_id", "item_order", "ext", "next_rsd", "next_qty", "next_type", "next_ext"
    )


def description_discounts(spark: SparkSession, region: str) -> DataFrame:
    """Food Lion coupon keys paired with the item keys they contain or sit inside."""
    return description.description_discounts(description.keyed_lines(_described(spark, region)))


def food_lion_description_match(spark: SparkSession, region: str) -> DataFrame:
    """Food Lion description matching applied alone to the loaded ledger."""
    out = description.apply_description_discounts(_described(spark, region))
    return out.filter("_fl_hit").select(
        "receipt_id", "item_order", "rsd", "promo_adj_amt", "gross_total", "is_promo_adj", "promo_adj_type"
    )


def target_tagged_repricing(spark: SparkSession, region: str) -> DataFrame:
    """Target tagged repricing applied alone to the loaded ledger."""
    out = tagged.reprice_tagged(_loaded(spark, region, tagged.in_scope())[1])
    return out.filter("_tg_hit").select(
        "receipt_id", "item_order", "amount", "savings", "qty", "gross_total", "promo_adj_type", "is_promo_adj"
    )


def basket_coupon_totals(spark: SparkSession, region: str) -> DataFrame:
    """Whitelisted basket coupon and item totals of in-scope paper CVS receipts."""
    return proration.basket_coupon_totals(_loaded(spark, region, proration.in_scope())[1])


def cvs_basket_proration(spark: SparkSession, region: str) -> DataFrame:
    """CVS basket proration applied alone to the loaded ledger."""
    out = proration.prorate_basket_coupons(_loaded(spark, region, proration.in_scope())[1])
    return out.filter("_cvs_hit").select(
        "receipt_id", "item_order", "promo_adj_amt", "gross_total", "is_promo_adj", "promo_adj_type"
    )


def _stacked_lines(spark: SparkSession, region: str) -> DataFrame:
    return stacked.with_stack_and_net(_loaded(spark, region, stacked.in_scope())[0])


def stacked_coupon_net(spark: SparkSession, region: str) -> DataFrame:
    """Stop & Shop and Giant items netted against the coupon, or stack, after them."""
    return _stacked_lines(spark, region).select("receipt_id", "item_order", "ext", "stack", "net1")


def exact_description_unit_discounts(spark: SparkSession, region: str) -> DataFrame:
    """Per-unit discounts from coupons that exactly repeat an item's description."""
    return stacked.coupon_unit_discounts(_loaded(spark, region, stacked.in_scope())[1])


def stacked_coupon_netting(spark: SparkSession, region: str) -> DataFrame:
    """Stacked-coupon netting applied alone, written back with its labels."""
    ctx, base = _loaded(spark, region, stacked.in_scope())
    out = stacked.net_stacked_coupons(ctx, base)
    return out.filter("_st_scope").select(
        "receipt_id", "item_order", "gross_total", "is_promo_adj", "promo_adj_type"
    )


def adjacent_rules_all(spark: SparkSession, region: str) -> DataFrame:
    """All final-stage adjacent rules applied together; in-scope positioned lines."""
    ctx, _ = _loaded(spark, region, adjacent.any_scope(FINAL_RULES))
    return adjacent.net_adjacent_coupons(ctx, FINAL_RULES).filter("item_order IS NOT NULL").select(
        "receipt_id", "item_order", "gross_total", "is_promo_adj", "promo_adj_type")


def _rule(spark: SparkSession, region: str, name: str) -> DataFrame:
    rule = rule_named(name)
    return rule_result(_loaded(spark, region, scope_of(rule))[0], rule)


def rule_publix(spark, region):
    """Publix promotion coupons netted into the line above them."""
    return _rule(spark, region, "rule_publix")


def rule_shoprite_full(spark, region):
    """Complete ShopRite paper receipts: coupon after an item of the same quantity."""
    return _rule(spark, region, "rule_shoprite_full")


def rule_shoprite_partial(spark, region):
    """Partial ShopRite paper receipts: coupon text close to the item's."""
    return _rule(spark, region, "rule_shoprite_partial")


def rule_harris_teeter(spark, region):
    """Harris Teeter paper receipts: coupon text marks it as the line's discount."""
    return _rule(spark, region, "rule_harris_teeter")


def rule_winn_dixie(spark, region):
    """Winn-Dixie paper receipts: coupon text marks it as the line's discount."""
    return _rule(spark, region, "rule_winn_dixie")


def rule_giant_eagle(spark, region):
    """Giant Eagle paper receipts, including free-item coupons."""
    return _rule(spark, region, "rule_giant_eagle")


def rule_rite_aid(spark, region):
    """Rite Aid merchandise and load-to-card coupons."""
    return _rule(spark, region, "rule_rite_aid")


def rule_costco(spark, region):
    """Costco paper receipts: coupon after an item of the same quantity."""
    return _rule(spark, region, "rule_costco")


def rule_walmart(spark, region):
    """Walmart paper receipts (cleansed medium): coupon after an item of the same quantity."""
    return _rule(spark, region, "rule_walmart")


def rule_kroger_full(spark, region):
    """Complete Kroger paper receipts: coupon after an item of the same quantity."""
    return _rule(spark, region, "rule_kroger_full")


def rule_kroger_partial(spark, region):
    """Partial Kroger paper receipts: electronic, scanned and mega-event coupons."""
    return _rule(spark, region, "rule_kroger_partial")


def rule_weis_full(spark, region):
    """Complete Weis paper receipts: coupon after an item of the same quantity."""
    return _rule(spark, region, "rule_weis_full")


def rule_weis_partial(spark, region):
    """Partial Weis paper receipts: store-card and discount coupons."""
    return _rule(spark, region, "rule_weis_partial")


def rule_walgreens_full(spark, region):
    """Complete Walgreens paper receipts: coupon after an item of the same quantity."""
    return _rule(spark, region, "rule_walgreens_full")


def rule_walgreens_partial(spark, region):
    """Partial Walgreens paper receipts: manufacturer and electronic coupons."""
    return _rule(spark, region, "rule_walgreens_partial")


def rule_multi_banner_full(spark, region):
    """Complete paper receipts of seven banners: coupon after an item of the same quantity."""
    return _rule(spark, region, "rule_multi_banner_full")


def rule_meijer_partial(spark, region):
    """Partial Meijer paper receipts: percent-off, vendor and item coupons."""
    return _rule(spark, region, "rule_meijer_partial")


def rule_bjs_partial(spark, region):
    """Partial BJ's paper receipts: electronic and scanned coupons."""
    return _rule(spark, region, "rule_bjs_partial")


def rule_frys_partial(spark, region):
    """Partial Fry's paper receipts: electronic, mega, save and store-card coupons."""
    return _rule(spark, region, "rule_frys_partial")


def rule_tops_partial(spark, region):
    """Partial Tops paper receipts: bonus, store-card and savings coupons."""
    return _rule(spark, region, "rule_tops_partial")


def rule_dollar_general(spark, region):
    """Dollar General paper receipts: any coupon after an item."""
    return _rule(spark, region, "rule_dollar_general")


def rule_seven_eleven(spark, region):
    """7-Eleven paper receipts: any coupon but a manufacturer coupon."""
    return _rule(spark, region, "rule_seven_eleven")


def reconcile_receipts(spark: SparkSession, region: str) -> DataFrame:
    """The final ledger of the whole reconciliation."""
    return reconcile(read_inputs(spark, region))


def line_adjustment_trace(spark: SparkSession, region: str) -> DataFrame:
    """Every reconciliation step that changed a line, with the total before and after."""
    return adjustment_trace(read_inputs(spark, region))


def rule_scope_overlaps(spark: SparkSession, region: str) -> DataFrame:
    """Ledger lines inside two or more rule scopes."""
    return adjacent.scope_overlaps(_loaded(spark, region, adjacent.any_scope(ALL_RULES))[1], ALL_RULES)


def rule_coverage(spark: SparkSession, region: str) -> DataFrame:
    """In-scope lines, hits and coupon value moved per rule, in one pass over the ledger."""
    ctx, _ = _loaded(spark, region, adjacent.any_scope(ALL_RULES))
    aggs = []
    for r in ALL_RULES:
        s = f"({scope_sql(r)}) AND item_order IS NOT NULL"
        h = f"{s} AND {hit_sql(r)}"
        aggs.append(
            f"named_struct('rule', {sql_str(r.name)}, "
            f"'in_scope', count(CASE WHEN {s} THEN 1 END), "
            f"'hits', count(CASE WHEN {h} THEN 1 END), "
            f"'netted_value', coalesce(sum(CASE WHEN {h} THEN next_ext END), 0D))"
        )
    wide = ctx.agg(F.expr(f"array({', '.join(aggs)})").alias("rows"))
    return wide.select(F.explode("rows").alias("r")).select("r.*")


def unmatched_rule_coupons(spark: SparkSession, region: str) -> DataFrame:
    """In-scope coupon lines that the line above did not net, per rule."""
    ctx, _ = _loaded(spark, region, adjacent.any_scope(ALL_RULES))
    coupons = ctx.filter(F.col("type") == "Coupon").selectExpr(
        f"explode({scope_names_sql(ALL_RULES)}) AS rule", "receipt_id", "item_order", "rsd", "ext"
    )
    netted = ctx.filter(F.col("item_order").isNotNull() & F.col("next_type").isNotNull()).selectExpr(
        f"explode({scope_names_sql(ALL_RULES, hit_sql)}) AS rule", "receipt_id", "next_item_order"
    )
    # The line after a hit may be the receipt's one line without a position, hence <=>.
    cond = (
        (coupons["rule"] == netted["rule"])
        & (coupons["receipt_id"] == netted["receipt_id"])
        & coupons["item_order"].eqNullSafe(netted["next_item_order"])
    )
    return coupons.join(netted, cond, "left_anti")


def top_unmatched_coupon_texts(spark: SparkSession, region: str) -> DataFrame:
    """Per rule, the most frequent coupon texts that the rule failed to net.

    Counts are exact and aggregated map-side. The top list is taken in two
    rounds: first within (rule, text bucket), then over the few survivors of
    each rule, so no rule's full list of texts is sorted in one task.
    """
    counts = unmatched_rule_coupons(spark, region).groupBy("rule", "rsd").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("ext").alias("total_ext")
    )
    order = [F.col("lines").desc(), F.col("rsd").asc_nulls_first()]
    bucket = F.pmod(F.xxhash64("rsd"), F.lit(TEXT_BUCKETS))
    w1 = Window.partitionBy("rule", "_bucket").orderBy(*order)
    survivors = (
        counts.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(w1))
        .filter(F.col("_r") <= TOP_TEXTS)
    )
    w2 = Window.partitionBy("rule").orderBy(*order)
    return (
        survivors.withColumn("rank", F.row_number().over(w2).cast("int"))
        .filter(F.col("rank") <= TOP_TEXTS)
        .select("rule", "rsd", "rank", "lines", "total_ext")
    )


def check_ledger_limits(spark: SparkSession, region: str) -> DataFrame:
    """Loaded ledger values longer than the declared column limits."""
    return length_violations(load_ledger(spark, region))


def ledger_sorted_layout(spark: SparkSession, region: str) -> DataFrame:
    """The final ledger, stored for data skipping and read back."""
    path = fresh_folder(spark, "ledger")
    write_ledger(staged(reconcile_receipts(spark, region), "ledger"), path)
    return read_stored(spark, path)
