"""Stop & Shop and Giant: stacked coupons, then exact-description discounts.

On partial paper receipts of these banners a store-card coupon can be followed
by a second, personal coupon; the two form a *stack*. An item followed by a
coupon is netted against the stack, or against the first coupon alone when
the stack is larger than the item (``net1``). Separately, coupons whose text
exactly repeats an item's give that item a per-unit discount ``d``. The item's
total becomes ``max(net1 + d, 0)`` when that is not above its current total,
and the label records which mechanism reached it.

All of it works on ``ext = qty * amount`` of the line and the two lines after
it, so it is a projection over the next-line context plus one lookup of the
per-(receipt, description) discount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.money import floor_at_zero, round2, safe_divide
from tillroll.functions.text import all_of, is_in, sql_str, starts_or_ends_ci
from tillroll.operators.keyed import with_keyed_lookup
from tillroll.sources.checkpoints import staged

BANNERS = ("stop_and_shop", "giant_martins", "giant")
PAPER = "PAPER"
COMPLETE_STATE = "full_complete"
# First coupon of a stack: prefixes and suffix (case ignored).
STACK_HEAD_PREFIXES = ["bonus", "sc", "savings"]
STACK_HEAD_SUFFIXES = ["disc"]
# Second coupon of a stack: prefixes and suffix (case ignored).
STACK_TAIL_PREFIXES = ["sc", "mc"]
STACK_TAIL_SUFFIXES = ["personal disc"]
# A coupon an item is netted against: prefixes and suffix (case ignored).
NET_PREFIXES = ["bonus", "sc", "savings", "mc"]
NET_SUFFIXES = ["disc"]


def in_scope(banners: tuple[str, ...] = BANNERS) -> Column:
    cond = all_of([
        "banner_known",
        is_in("banner", list(banners)),
        f"store_medium = {sql_str(PAPER)}",
        f"detailed_state != {sql_str(COMPLETE_STATE)}",
    ])
    return F.expr(f"coalesce({cond}, false)")


def _head(rsd: str) -> str:
    return starts_or_ends_ci(rsd, STACK_HEAD_PREFIXES, STACK_HEAD_SUFFIXES)


def _tail(rsd: str) -> str:
    return starts_or_ends_ci(rsd, STACK_TAIL_PREFIXES, STACK_TAIL_SUFFIXES)


def _stack(p: str, n: str) -> str:
    """SQL: stack of the line with prefix ``p`` and the line after it (prefix ``n``)."""
    stacks = all_of([
        f"{p}type = 'Coupon'", f"{n}type = 'Coupon'", f"{n}qty = 1", _head(f"{p}rsd"), _tail(f"{n}rsd"),
    ])
    return f"CASE WHEN {stacks} THEN {p}ext + {n}ext ELSE {p}ext END"


def with_stack_and_net(ctx: DataFrame) -> DataFrame:
    """Add ``stack``, ``next_stack`` and ``net1`` to lines with two lines of lookahead."""
    nets = all_of([
        "type = 'Item'",
        "next_type = 'Coupon'",
        starts_or_ends_ci("next_rsd", NET_PREFIXES, NET_SUFFIXES),
    ])
    net1 = (
        f"CASE WHEN {nets} THEN (CASE WHEN abs(next_stack) <= ext THEN ext + next_stack "
        "WHEN abs(next_ext) <= ext THEN ext + next_ext ELSE ext END) ELSE ext END"
    )
    return ctx.selectExpr("*", f"{_stack('', 'next_')} AS stack", f"{_stack('next_', 'next2_')} AS next_stack") \
        .selectExpr("*", f"{net1} AS net1")


def unit_discounts(netted: DataFrame) -> DataFrame:
    """(receipt_id, rsd, coupon_net, item_units, discount) per exact description.

    Only descriptions with both a coupon and an item line on the receipt.
    """
    is_coupon = F.col("type") == "Coupon"
    is_item = F.col("type") == "Item"
    return (
        netted.filter(F.col("rsd").isNotNull())
        .groupBy("receipt_id", "rsd")
        .agg(
            F.sum(F.when(is_coupon, F.col("net1"))).alias("coupon_net"),
            F.sum(F.when(is_item, F.col("qty"))).alias("item_units"),
            F.max(is_coupon).alias("_has_coupon"),
            F.max(is_item).alias("_has_item"),
        )
        .filter(F.col("_has_coupon") & F.col("_has_item"))
        .select(
            "receipt_id",
            "rsd",
            "coupon_net",
            "item_units",
            round2(safe_divide(F.col("coupon_net"), F.col("item_units"))).alias("discount"),
        )
    )


def coupon_unit_discounts(lines: DataFrame, banners: tuple[str, ...] = BANNERS) -> DataFrame:
    """:func:`unit_discounts` without lookahead.

    Only item lines are ever netted, so a coupon line's ``net1`` is its own
    ``qty * amount``, and item lines contribute only their quantity.
    """
    scoped = lines.filter(in_scope(banners)).withColumn("net1", F.col("qty") * F.col("amount"))
    return unit_discounts(scoped)


def net_stacked_coupons(
    work: DataFrame, base: DataFrame | None = None, banners: tuple[str, ...] = BANNERS
) -> DataFrame:
    """Write the netted totals of in-scope positioned lines back to the ledger.

    ``work`` carries the receipt facts and two lines of lookahead; the
    per-description discounts are computed from ``base`` (default ``work``),
    the loaded lines without lookahead.
    """
    src = work if base is None else base
    scoped = work.withColumn("_st_lines", in_scope(banners))
    netted = with_stack_and_net(scoped).withColumn("_st_scope", F.col("_st_lines") & F.col("item_order").isNotNull())
    discounts = staged(coupon_unit_discounts(src, banners), "unit-discounts")
    looked = with_keyed_lookup(netted, discounts, "rsd", ["discount"], prefix="_st_", source=src)
    c = F.col
    scope = c("_st_scope")
    item = scope & F.coalesce(c("type") == "Item", F.lit(False))
    d = F.when(c("type") == "Item", F.coalesce(c("_st_discount"), F.lit(0.0))).otherwise(F.lit(0.0))
    out = looked.withColumn("_st_d", d).withColumn("_st_net2", floor_at_zero(c("net1") + c("_st_d")))
    g = c("gross_total")
    net2 = c("_st_net2")
    dd = c("_st_d")
    net1 = c("net1")
    label = (
        F.when((dd != 0) & (net1 == g), F.lit(schemas.RSD_MATCH))
        .when((dd == 0) & (net1 < g), F.lit(schemas.LINE_ITEM_ORDER))
        .when((dd != 0) & (net1 < g), F.lit(schemas.RSD_MATCH_LINE_ITEM_ORDER))
    )
    return out.withColumns(
        {
            "gross_total": F.when(item & F.coalesce(net2 <= g, F.lit(False)), net2).otherwise(g),
            "is_promo_adj": F.when(item, F.coalesce(net2 < g, F.lit(False)))
            .when(scope, F.lit(False))
            .otherwise(c("is_promo_adj")),
            "promo_adj_type": F.when(item, label)
            .when(scope, F.lit(None).cast("string"))
            .otherwise(c("promo_adj_type")),
        }
    ).drop("stack", "next_stack", "_st_discount", "_st_lines")
