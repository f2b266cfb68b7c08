"""Look one and two lines ahead within a receipt.

Lines of a receipt are ordered by ``item_order`` ascending, NULL last. They lie
together by ``(receipt_id, seg)`` (see :mod:`tillroll.operators.ledger`), and the
lead is computed there. Only where a large receipt is cut do lines need those of
another task: each segment but the first passes its first two lines to the segment
before it. These are two rows for each cut, so that no task ever sees a whole large
receipt, and the line table is not shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ledger import SEGMENT_KEYS


def _line_window():
    return Window.partitionBy(*SEGMENT_KEYS).orderBy(F.col("item_order").asc_nulls_last())


def _passed_back(lines: DataFrame, values: list[str]) -> DataFrame:
    """``receipt_id, seg, _la_s1, _la_s2``: the two lines that follow each segment with another one after it."""
    place, row = F.row_number().over(_line_window()), F.struct(*values)
    first = lines.filter("seg > 0").withColumn("_place", place).filter("_place <= 2")
    heads = first.groupBy(*SEGMENT_KEYS).agg(
        F.min_by(row, "_place").alias("_la_s1"), F.min_by(F.when(F.col("_place") == 2, row), -F.col("_place")).alias("second"))
    after = heads.select("receipt_id", (F.col("seg") - 1).alias("seg"), F.col("_la_s1").alias("third"))
    return heads.join(after, SEGMENT_KEYS, "left").select(
        "receipt_id", (F.col("seg") - 1).alias("seg"), "_la_s1", F.coalesce("second", "third").alias("_la_s2"))


def with_lookahead(
    df: DataFrame, values: list[str], prefix: str = "next_", prefix2: str = "next2_", source: DataFrame | None = None
) -> DataFrame:
    """Add ``next_<v>`` (following line) and ``next2_<v>`` (the one after) for each value column.

    Values are NULL past the last line of the receipt. Receipts are independent.
    The lines at cuts are read from ``source`` (default ``df``), a narrower plan of the same lines.
    """
    w = _line_window()
    row = F.struct(*values)
    near = df.withColumns({"_la_n1": F.lead(row, 1).over(w), "_la_n2": F.lead(row, 2).over(w)})
    out = near.join(_passed_back(df if source is None else source, values), SEGMENT_KEYS, "left")
    out = out.withColumns(
        {
            "_la_next": F.coalesce("_la_n1", "_la_s1"),
            "_la_next2": F.coalesce("_la_n2", F.when(F.col("_la_n1").isNotNull(), F.col("_la_s1")).otherwise(F.col("_la_s2"))),
        }
    )
    out = out.withColumns(
        {f"{prefix}{v}": F.col("_la_next").getField(v) for v in values}
        | {f"{prefix2}{v}": F.col("_la_next2").getField(v) for v in values}
    )
    return out.drop("_la_n1", "_la_n2", "_la_s1", "_la_s2", "_la_next", "_la_next2")


def with_next_line_context(work: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add ``ext = qty * amount`` and the next two lines' rsd, qty, type, ext and position.

    rsd, qty, amount and type never change during reconciliation, and every
    rule scope selects whole receipts, so this is computed once for all rules.
    ``source`` may hold the same lines before any adjustment.
    """
    with_ext = lambda lines: lines.withColumn("ext", F.col("qty") * F.col("amount"))
    return with_lookahead(with_ext(work), ["rsd", "qty", "type", "ext", "item_order"], source=with_ext(work if source is None else source))


def next_line_context(work: DataFrame) -> DataFrame:
    """Each line with the line printed after it (the view every adjacent rule reads)."""
    return with_next_line_context(work).select(
        "receipt_id", "item_order", "ext", "next_rsd", "next_qty", "next_type", "next_ext"
    )
