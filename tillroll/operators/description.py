"""Food Lion: give coupon value to items whose description matches the coupon's.

A description key is the text lower-cased with every space removed. Within a
receipt, a coupon key and an item key pair up when either contains the other.
Each pair carries ``coupon total / item lines``; an item takes the smallest
such value over its pairs and adds it to its total unless that would make the
total negative.

An ordinary receipt has a few coupons and some dozen items, which are compared with
each other. On a receipt where that would be over ``PAIRS`` comparisons, pairs are
found without them. Each key is indexed by its grams, all its substrings of up to three characters.
A key contained in another has all its grams there, so it looks up only the one
that fewest keys of the receipt hold, however many begin alike. The containment
test then runs on those candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.text import description_key
from tillroll.operators.keyed import join_receipts, with_keyed_lookup
from tillroll.sources.checkpoints import staged

FOOD_LION = "food_lion"
GRAM = 3
PAIRS = 10_000


def keyed_lines(work: DataFrame) -> DataFrame:
    """Lines with ``key``; NULL or empty keys become NULL."""
    k = description_key("rsd")
    return work.withColumn("key", F.expr(f"CASE WHEN trim({k}) != '' THEN {k} END"))


def _grams(key: str, size: int = GRAM) -> Column:
    """Every substring of the SQL text ``key`` of 1..size characters."""
    per_len = [
        f"transform(sequence(1, greatest(char_length({key}) - {L - 1}, 1)), i -> substring({key}, i, {L}))"
        for L in range(1, size + 1)
    ]
    return F.expr(f"array_distinct(flatten(array({', '.join(per_len)})))")


def containment_candidates(inner: DataFrame, outer: DataFrame, inner_key: str, outer_key: str) -> DataFrame:
    """(receipt_id, inner_key, outer_key) where outer's key holds the gram of inner's that fewest outer keys hold."""
    index = outer.select("receipt_id", outer_key, F.explode(_grams(outer_key)).alias("gram"))
    held = index.groupBy("receipt_id", "gram").agg(F.count(F.lit(1)).alias("keys"))
    longest = F.filter(_grams(inner_key), lambda g: F.char_length(g) == F.least(F.char_length(inner_key), F.lit(GRAM)))
    own = inner.select("receipt_id", inner_key, F.explode(longest).alias("gram")).join(held, ["receipt_id", "gram"], "left")
    fewest = F.struct(F.coalesce("keys", F.lit(0)), "gram")
    probe = own.groupBy("receipt_id", inner_key).agg(F.min_by("gram", fewest).alias("gram"))
    return probe.join(index, ["receipt_id", "gram"]).select("receipt_id", inner_key, outer_key)


def _contained_pairs(inner: DataFrame, outer: DataFrame, inner_key: str, outer_key: str) -> DataFrame:
    """(receipt_id, inner_key, outer_key) where outer's key contains inner's."""
    return containment_candidates(inner, outer, inner_key, outer_key).filter(F.col(outer_key).contains(F.col(inner_key)))


def coupon_receipts(lines: DataFrame, coupon_banner: str = FOOD_LION) -> DataFrame:
    """``receipt_id`` of extracted lines that are coupons of the named raw banner."""
    return lines.filter((F.col("type") == "Coupon") & (F.col("banner") == coupon_banner)).select("receipt_id")


def description_discounts(keyed: DataFrame, coupon_banner: str = FOOD_LION, pairs: int = PAIRS) -> DataFrame:
    """(receipt_id, coupon_key, item_key, coupon_total, item_lines, discount).

    ``keyed`` is the line table with ``key`` and the raw line banner
    ``raw_banner``. Coupon totals come from coupon lines of the named raw
    banner; item line counts from item lines of any banner.
    """
    coupons = staged(
        keyed.filter((F.col("type") == "Coupon") & (F.col("raw_banner") == coupon_banner) & F.col("key").isNotNull())
        .groupBy("receipt_id", F.col("key").alias("coupon_key"))
        .agg(F.sum("gross_total").alias("coupon_total")),
        "coupon-keys",
    )
    # Only receipts with such coupons can pair.
    items = staged(
        join_receipts(keyed.filter((F.col("type") == "Item") & F.col("key").isNotNull()), coupons.select("receipt_id").distinct())
        .groupBy("receipt_id", F.col("key").alias("item_key"))
        .agg(F.count(F.lit(1)).alias("item_lines")),
        "item-keys",
    )
    keys = lambda side, name: side.groupBy("receipt_id").agg(F.count(F.lit(1)).alias(name))
    large = staged(keys(coupons, "c").join(keys(items, "i"), "receipt_id").filter(F.col("c") * F.col("i") > pairs).select("receipt_id"), "many-keys")
    few = coupons if large.isEmpty() else coupons.join(large, "receipt_id", "left_anti")
    item, coupon = F.col("item_key"), F.col("coupon_key")
    found = few.join(items, "receipt_id").filter(item.contains(coupon) | coupon.contains(item))
    if not large.isEmpty():
        c, i = coupons.join(large, "receipt_id", "left_semi"), items.join(large, "receipt_id", "left_semi")
        either = _contained_pairs(i, c, "item_key", "coupon_key").unionByName(_contained_pairs(c, i, "coupon_key", "item_key"))
        found = found.unionByName(either.distinct().join(c, ["receipt_id", "coupon_key"]).join(i, ["receipt_id", "item_key"]))
    return found.select(
        "receipt_id",
        "coupon_key",
        "item_key",
        "coupon_total",
        "item_lines",
        F.try_divide(F.col("coupon_total"), F.col("item_lines").cast("double")).alias("discount"),
    )


def item_discounts(discounts: DataFrame) -> DataFrame:
    """(receipt_id, key, d): the smallest discount of an item key, NULL counting as 0."""
    return discounts.groupBy("receipt_id", F.col("item_key").alias("key")).agg(
        F.min(F.coalesce(F.col("discount"), F.lit(0.0))).alias("d")
    )


def apply_description_discounts(
    work: DataFrame, base: DataFrame | None = None, coupon_banner: str = FOOD_LION
) -> DataFrame:
    """Add each matched item's discount to its total unless the result is negative.

    Discounts are computed from ``base`` (default ``work``): the loaded lines
    before any adjustment, without the lookahead columns.
    """
    keyed = keyed_lines(work)
    keyed_base = keyed if base is None else keyed_lines(base)
    d = staged(item_discounts(description_discounts(keyed_base, coupon_banner)), "item-discounts")
    looked = with_keyed_lookup(keyed, d, "key", ["d"], prefix="_fl_", source=keyed_base)
    matched = (F.col("type") == "Item") & F.col("_fl_d").isNotNull()
    g = F.col("gross_total")
    new = g + F.col("_fl_d")
    return looked.withColumns(
        {
            "gross_total": F.when(matched, F.when(new < 0, g).otherwise(new)).otherwise(g),
            "promo_adj_amt": F.when(matched, F.col("_fl_d")).otherwise(F.col("promo_adj_amt")),
            "is_promo_adj": F.when(matched, F.coalesce(new != g, F.lit(False))).otherwise(F.col("is_promo_adj")),
            "promo_adj_type": F.when(matched, F.lit(schemas.RSD_MATCH)).otherwise(F.col("promo_adj_type")),
            "_fl_hit": matched,
        }
    ).drop("key", "_fl_d")
