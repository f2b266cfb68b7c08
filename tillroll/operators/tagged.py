"""Target: reprice lines of tagged receipts at the printed promotional unit price.

A receipt tagged for the special promotion prints, on each line, the unit
price the shopper actually paid in ``savings``. The line is repriced at
``savings * qty`` when the markdown ``(amount - savings) / amount``, rounded to
cents, is at most the limit; larger markdowns are taken as extraction errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas

TAG = "target_special_promo"
BANNER = "target"
MAX_MARKDOWN = 0.4


def markdown_ratio() -> Column:
    """round((amount - savings) / amount, 2), NULL when amount is 0."""
    return F.round(F.try_divide(F.col("amount") - F.col("savings"), F.col("amount")), 2)


def in_scope(banner: str = BANNER) -> Column:
    """Whether the receipt has the tag and the banner."""
    return F.col("tagged") & (F.col("banner") == banner)


def markdown_candidate(banner: str = BANNER) -> Column:
    """Tagged receipt of the banner with a printed price below the unit price."""
    return (
        in_scope(banner)
        & (F.col("savings") < F.col("amount"))
        & (F.col("amount") != 0)
    )


def qualifies(banner: str = BANNER, max_ratio: float = MAX_MARKDOWN) -> Column:
    return F.coalesce(markdown_candidate(banner) & (markdown_ratio() <= max_ratio), F.lit(False))


def reprice_tagged(work: DataFrame, banner: str = BANNER, max_ratio: float = MAX_MARKDOWN) -> DataFrame:
    """Set qualifying lines' total to savings * qty, flag them and label them.

    ``work`` carries the receipt fact ``tagged`` (the receipt has the tag).
    """
    q = F.col("_tg_hit")
    return work.withColumn("_tg_hit", qualifies(banner, max_ratio)).withColumns(
        {
            "gross_total": F.when(q, F.col("savings") * F.col("qty")).otherwise(F.col("gross_total")),
            "is_promo_adj": F.when(q, F.lit(True)).otherwise(F.col("is_promo_adj")),
            "promo_adj_type": F.when(q, F.lit(schemas.TARGET_SPECIAL_PROMO)).otherwise(F.col("promo_adj_type")),
        }
    )
