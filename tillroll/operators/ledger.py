"""Load the ledger: collapse repeated lines, quarantine clashing receipts,
attach each receipt's header facts.

Partitioning. The full line table is shuffled once, on ``(receipt_id, seg)``, and
written in that partitioning; every later step reads the columns that it needs from
there and joins or sorts them where they lie. Nearly all receipts are whole: their
``seg`` is 0. Only a receipt of more than ``LARGE_RECEIPT`` lines, such as a
placeholder that collects a large share of all lines, is cut into segments, from 1 on,
at positions that leave about as many lines in each, however far its positions lie
apart. Everything that is per receipt (headers, quarantine, totals) is computed on
small tables and joined back on ``(receipt_id, seg)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.sources.checkpoints import staged, staged_by

LARGE_RECEIPT = 100_000
SEGMENT_KEYS = ["receipt_id", "seg"]
BANNER_BROADCAST_MAX_ROWS = 100_000
RECEIPTS_BROADCAST = 2_000_000  # ids of receipts that may be broadcast
# Tables of a row or more for each receipt are joined where they lie. Spark judges them by their
# compressed files, and would broadcast, through the driver, what is many times larger in memory.
BY_RECEIPT = "shuffle_hash"

# Line columns copied to the ledger unchanged (gross_total is copied twice).
_PASSTHROUGH = ["rsd", "rin", "gtin", "qty", "amount", "type", "form", "savings",
                "uom", "uom_amount", "sold_by"]


def small_dimension(df: DataFrame, max_rows: int = BANNER_BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a dimension whose row count is checked first."""
    return F.broadcast(df) if df.count() <= max_rows else df


def different_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``copies``: a row for each different line, with the number of its exact repeats.

    Lines are told apart by 128 bits of hashes over all their columns, so that only these and ``keep`` are shuffled.
    """
    nulls = [F.col(c).isNull() for c in lines.columns]
    values = [F.col(c) for c in lines.columns]
    hashed = lines.select(*keep, F.xxhash64(*values, *nulls).alias("_h1"), F.xxhash64(*nulls, *reversed(values)).alias("_h2"))
    return hashed.groupBy(*keep, "_h1", "_h2").agg(F.count(F.lit(1)).alias("copies")).drop("_h1", "_h2")


def position_clashes(lines: DataFrame) -> DataFrame:
    """(receipt_id, item_order, lines) where two different lines share a position.

    ``lines`` must already be distinct. Two NULL positions count as shared.
    """
    return (
        lines.groupBy(*(c for c in (*SEGMENT_KEYS, "item_order") if c in lines.columns))
        .agg(F.count(F.lit(1)).alias("lines"))
        .filter(F.col("lines") > 1)
        .select("receipt_id", "item_order", "lines")
    )


def large_receipts(lines: DataFrame, size: int) -> DataFrame:
    """``receipt_id, cuts, lines`` of receipts with more than ``size`` lines, in a staged table, mostly empty.

    ``cuts`` are the positions where the receipt's next segment begins. They come from a
    range partitioning of the positions alone.
    """
    counts = staged(lines.groupBy("receipt_id").agg(F.count("*").alias("lines")).filter(F.col("lines") > size), "large-receipts")
    total = counts.agg(F.sum("lines")).first()[0]
    if total is None:
        return counts.select("receipt_id", F.array().cast("array<long>").alias("cuts"), "lines")
    positions = lines.select("receipt_id", "item_order").dropna().join(small_dimension(counts), "receipt_id")
    dealt = positions.repartitionByRange(-(-total // size), "receipt_id", "item_order").withColumn("part", F.spark_partition_id())
    first = dealt.groupBy("receipt_id", "part").agg(F.min("item_order").alias("first"))
    cuts = first.groupBy("receipt_id").agg(F.sort_array(F.collect_list("first")).alias("cuts"))
    return staged(
        counts.join(cuts, "receipt_id", "left")
        .select("receipt_id", F.coalesce(F.expr("slice(cuts, 2, size(cuts))"), F.array().cast("array<long>")).alias("cuts"), "lines"),
        "receipt-cuts",
    )


def with_segment(lines: DataFrame, large: DataFrame) -> DataFrame:
    """Add ``seg``: 0, or from 1 on the segment of a large receipt; lines without a position are in its last."""
    cut = lines.join(small_dimension(large.select("receipt_id", "cuts")), "receipt_id", "left")
    passed = "1 + CASE WHEN item_order IS NULL THEN size(cuts) ELSE size(filter(cuts, c -> c <= item_order)) END"
    return cut.withColumn("seg", F.expr(f"CASE WHEN cuts IS NULL THEN 0L ELSE CAST({passed} AS BIGINT) END")).drop("cuts")


def distinct_lines(lines: DataFrame, size: int = LARGE_RECEIPT) -> DataFrame:
    """The lines with ``seg``, staged by receipt and segment; exact repeated rows count once."""
    segmented = with_segment(lines, large_receipts(lines, size))
    return staged_by(segmented, "lines", SEGMENT_KEYS, ["item_order"], prepare=lambda df: df.dropDuplicates())


def receipt_facts(
    receipts: DataFrame,
    receipt_banners: DataFrame,
    receipt_stores: DataFrame,
    banners: DataFrame,
    tags: DataFrame,
    tag: str = "target_special_promo",
) -> DataFrame:
    """``receipts`` with every fact of their headers that the rules test.

    Columns: banner and medium (cleansed), store_medium, detailed_state,
    transaction_dt, banner_known, retailer_id, tagged.
    """
    rb = receipt_banners.select("receipt_id", "banner", "medium")
    rs = receipt_stores.select(
        "receipt_id",
        F.col("medium").alias("store_medium"),
        "transaction_dt",
        "detailed_state",
    )
    tagged = (
        tags.filter(F.col("key") == tag)
        .select(F.col("object_id").alias("receipt_id"))
        .distinct()
        .withColumn("tagged", F.lit(True))
    )
    dim = small_dimension(
        banners.select(
            F.col("key").alias("banner"),
            F.lit(True).alias("banner_known"),
            "retailer_id",
        )
    )
    return (
        receipts.join(rb, "receipt_id", "left")
        .join(rs, "receipt_id", "left")
        .join(tagged, "receipt_id", "left")
        .join(dim, "banner", "left")
        .select(
            *receipts.columns,
            "banner",
            "medium",
            "store_medium",
            "detailed_state",
            "transaction_dt",
            F.coalesce("banner_known", F.lit(False)).alias("banner_known"),
            "retailer_id",
            F.coalesce("tagged", F.lit(False)).alias("tagged"),
        )
    )


def ledger_lines(
    lines: DataFrame,
    receipt_banners: DataFrame,
    receipt_stores: DataFrame,
    banners: DataFrame,
    tags: DataFrame,
    size: int = LARGE_RECEIPT,
    receipts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Working ledger and quarantine report.

    The working ledger holds the 20 ledger columns plus ``seg``, the raw line
    banner (``raw_banner``) and the receipt facts of :func:`receipt_facts`.
    The quarantine report has one row per clashing position of a quarantined
    receipt: ``receipt_id, item_order, lines, reason``.

    With ``receipts`` (one ``receipt_id`` a row), only their lines are loaded. Up to
    ``RECEIPTS_BROADCAST`` ids are broadcast to the scan, so that no other line is
    shuffled; more of them choose among the receipts once the lines lie by receipt.
    """
    if receipts is not None:
        receipts = staged(receipts.distinct(), "chosen-receipts")
        if receipts.count() <= RECEIPTS_BROADCAST:
            lines, receipts = lines.join(F.broadcast(receipts), "receipt_id", "left_semi"), None
    distinct = distinct_lines(lines, size)
    clashes = staged(position_clashes(distinct), "clashes")
    keys = distinct.select(*SEGMENT_KEYS).distinct().join(clashes.select("receipt_id").distinct(), "receipt_id", "left_anti")
    if receipts is not None:
        keys = keys.join(receipts, "receipt_id", "left_semi")
    facts = staged_by(receipt_facts(keys, receipt_banners, receipt_stores, banners, tags), "receipt_facts", SEGMENT_KEYS)
    work = (
        distinct.withColumnRenamed("banner", "raw_banner")
        .join(facts.hint(BY_RECEIPT), SEGMENT_KEYS, "inner")
        .select(
            "receipt_id",
            "item_order",
            *_PASSTHROUGH,
            F.lit(None).cast("double").alias("promo_adj_amt"),
            F.lit(None).cast("string").alias("promo_adj_type"),
            F.col("gross_total"),
            F.col("gross_total").alias("orig_gross_total"),
            "banner",
            F.lit(None).cast("boolean").alias("is_promo_adj"),
            "medium",
            "seg",
            "raw_banner",
            "store_medium",
            "detailed_state",
            "transaction_dt",
            "banner_known",
            "retailer_id",
            "tagged",
        )
    )
    report = clashes.withColumn(
        "reason",
        F.when(F.col("item_order").isNull(), F.lit("several lines without a position")).otherwise(
            F.lit("different lines share a position")
        ),
    )
    return work, report


def to_ledger(work: DataFrame) -> DataFrame:
    """Project a working ledger onto the 20 typed output columns."""
    return work.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LEDGER_SCHEMA.fields]
    )


#: Characters that the ledger's columns hold, for the extracted columns they come from.
LINE_LIMITS = {"rsd": 1500, "rin": 80, "gtin": 80, "type": 40, "form": 8, "uom": 8, "sold_by": 150}


def held_back(lines: DataFrame, receipt_banners: DataFrame) -> DataFrame:
    """Lines that the ledger load quarantines or that exceed a column limit, complete and with the reason.

    All lines of a quarantined receipt appear; ``clashes`` marks those that share
    their position with a different line. ``too_long`` names the ledger's columns, so that
    ``banner`` is the cleansed one. Exact repeats count once.
    """
    positions = different_lines(lines, "receipt_id", "item_order").groupBy("receipt_id", "item_order").count()
    same = staged(positions.filter("count > 1"), "clashes")
    clashing = same.select(F.col("receipt_id").alias("_r"), F.col("item_order").alias("_o"))
    receipts = same.select(F.col("receipt_id").alias("_q")).distinct()
    over = {c: F.char_length(c) > n for c, n in LINE_LIMITS.items()} | {"banner": F.col("_b").isNotNull()}
    too_long = F.array_compact(F.array(*(F.when(over[c], F.lit(c)) for c in sorted(over))))
    banners = receipt_banners.filter(F.char_length("banner") > schemas.LENGTH_LIMITS["banner"]).select(F.col("receipt_id").alias("_b"))
    # Few lines are held back: the others are left out before any is shuffled.
    held = (
        lines.join(small_dimension(receipts, RECEIPTS_BROADCAST), F.col("receipt_id") == F.col("_q"), "left")
        .join(small_dimension(banners, RECEIPTS_BROADCAST), F.col("receipt_id") == F.col("_b"), "left")
        .select(*lines.columns, F.col("_q").isNotNull().alias("quarantined"), too_long.alias("too_long"))
        .filter(F.col("quarantined") | (F.size("too_long") > 0))
        .distinct()
    )
    return held.join(clashing, (F.col("receipt_id") == F.col("_r")) & F.col("item_order").eqNullSafe(F.col("_o")), "left").select(
        *lines.columns, "quarantined", F.col("_r").isNotNull().alias("clashes"), "too_long")
