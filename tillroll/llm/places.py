"""Gapless places of rows within groups, at any group size.

Rows are range-partitioned by group and order, so that a large group is spread
over many tasks. Each task's rows are numbered as they are written; a small
table with one row for each group and task then says how many rows came before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.checkpoints import staged

SMALL = 100_000  # rows of a table that may be broadcast
TASK_BITS = 33  # monotonically_increasing_id counts rows in the low bits and tasks above them


def places(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0) within ``group`` and ``size``, the group's rows.

    Nulls come first; null is a group of its own. Rows equal in every ``order``
    column take consecutive places in no particular order.
    """
    dealt = staged(
        rows.withColumn("_row", F.monotonically_increasing_id())  # spreads equal rows
        .repartitionByRange(group, *order, "_row").sortWithinPartitions(group, *order)
        .withColumn("_row", F.monotonically_increasing_id()),
        "placed-rows",
    )
    task = F.shiftright("_row", TASK_BITS)
    runs = dealt.groupBy(F.col(group).alias("_group"), task.alias("_task")).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    own = Window.partitionBy("_group")
    before = F.sum("_n").over(own.orderBy("_task")) - F.col("_n")
    runs = staged(runs.select("_group", "_task", "_first", before.alias("_before"), F.sum("_n").over(own).alias("size")), "place-runs")
    same = F.col(group).eqNullSafe(F.col("_group")) & (task == F.col("_task"))
    return (
        dealt.join(F.broadcast(runs) if runs.count() <= SMALL else runs, same)
        .withColumn("place", F.col("_row") - F.col("_first") + F.col("_before"))
        .drop("_row", "_group", "_task", "_first", "_before")
    )
