"""Bring per-receipt facts back to lines without shuffling the line table again.

The working ledger lies hash-partitioned on ``(receipt_id, seg)``, a receipt or a
segment of a large one. A per-receipt value (a total) or a value per receipt and
text (a discount per description) is computed on small pre-aggregated tables,
spread onto the receipt's segments, and joined back on ``(receipt_id, seg)``,
which the line side already satisfies. A receipt with millions of lines is
therefore never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ledger import BY_RECEIPT, SEGMENT_KEYS

SPREAD = 64  # parts that a receipt's lines are dealt into where they are not staged by segment
BUCKETS = 256  # of a segment's keys, so that a line is compared with few of them


def by_segment(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """``receipts``, one row per ``receipt_id``, once for each segment that ``lines`` may have of them.

    Whole receipts are segment 0. Only large receipts have others, which lie in few row groups.
    """
    more = lines.filter("seg > 0").select(*SEGMENT_KEYS).distinct()
    return receipts.withColumn("seg", F.lit(0).cast("long")).unionByName(receipts.join(more, "receipt_id"))


def with_receipt_totals(work: DataFrame, sums: dict[str, Column], source: DataFrame | None = None) -> DataFrame:
    """Add one column per entry: the sum of the expression over the line's receipt.

    The sums are taken over ``source`` (default ``work``), a narrower plan of
    the same lines, so the side branch does not repeat ``work``'s lineage.
    Sums ignore NULLs and are NULL when every value is NULL.
    """
    src = work if source is None else source
    partial = src.groupBy(*SEGMENT_KEYS).agg(*[F.sum(e).alias(n) for n, e in sums.items()])
    per_receipt = partial.groupBy("receipt_id").agg(*[F.sum(n).alias(n) for n in sums])
    return work.join(by_segment(per_receipt, src).hint(BY_RECEIPT), SEGMENT_KEYS, "left")


def join_receipts(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Lines, with ``seg``, of the receipts in ``receipts``, with its columns; it has one row per ``receipt_id``."""
    if "seg" in lines.columns:
        return lines.join(by_segment(receipts, lines).hint(BY_RECEIPT), SEGMENT_KEYS)
    lines = lines.withColumn("seg", F.coalesce(F.pmod("item_order", F.lit(SPREAD)), F.lit(0)).cast("long"))
    return lines.join(lines.select(*SEGMENT_KEYS).distinct().join(receipts, "receipt_id"), SEGMENT_KEYS)


def with_keyed_lookup(
    work: DataFrame,
    keyed: DataFrame,
    key: str,
    values: list[str],
    prefix: str = "",
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``prefix + v`` for each value: ``keyed``'s value for (receipt_id, the line's ``key``).

    ``keyed`` has one row per ``(receipt_id, key)``, each of a key that the receipt's lines carry.
    A receipt's rows reach its lines as one map. Each segment of a large receipt receives only the keys
    its own lines carry, so the map is bounded by the segment size. Keys are looked up by
    bucket, as Spark compares every key of a map in turn. Other receipts' lines don't leave their
    place. Lines whose key has no row get NULL. Large receipts' keys are
    read from ``source`` (default ``work``), a narrower plan of the same lines.
    """
    src, bucket = work if source is None else source, F.pmod(F.xxhash64(key), F.lit(BUCKETS))
    cut = src.filter("seg > 0")  # all lines of large receipts, and no others
    large = F.broadcast(cut.select("receipt_id").distinct())  # a row for over LARGE_RECEIPT lines
    theirs = cut.filter(F.col(key).isNotNull()).select(*SEGMENT_KEYS, key).distinct()
    rows = keyed.select("receipt_id", key, *values)
    whole = rows.join(large, "receipt_id", "left_anti").withColumn("seg", F.lit(0).cast("long"))
    found = whole.unionByName(theirs.join(rows, ["receipt_id", key]))
    entries = lambda k, v: F.map_from_entries(F.collect_list(F.struct(k, v)))
    maps = (
        found.filter(F.col(key).isNotNull())
        .groupBy(*SEGMENT_KEYS, bucket.alias("_kl_bucket"))
        .agg(entries(F.col(key), F.struct(*values)).alias("_kl_keys"))
        .groupBy(*SEGMENT_KEYS)
        .agg(entries(F.col("_kl_bucket"), F.col("_kl_keys")).alias("_kl_map"))
    )
    joined = work.join(maps.hint(BY_RECEIPT), SEGMENT_KEYS, "left")
    hit = F.try_element_at(F.try_element_at(F.col("_kl_map"), bucket), F.col(key))
    return joined.withColumns({f"{prefix}{v}": hit.getField(v) for v in values}).drop("_kl_map")
