"""Mix sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources
weigh the same) and 1 (as they are) and normalised. Bisection finds the exponent:
the lowest that repeats no source more than ``max_repeat`` times as often as the
least repeated one, or the highest whose weights have an entropy of at least
``min_entropy``.

The token budget is what reads the least repeated source ``budget`` times. At 1,
the default, no document is left out and the other sources are read more often. A
source is read in passes, each a permutation of its blocks: documents are dealt
into blocks by hash, another hash orders the blocks anew in each pass, a third
the documents of a block. The last pass stops where the source's budget is spent.

All of it is built from Spark's own functions. Only tables with a row for each
source or block are aggregated whole; texts are neither sorted nor shuffled.
A null source is a source like any other. A source without tokens is read as often
as the least repeated one. Rows that repeat an id are taken together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.sources.checkpoints import staged

BISECTIONS = 50
BYTES_PER_TOKEN = 4
BLOCKS = 1024  # of each source
SMALL = 10_000  # sources whose plan may be broadcast


def text_tokens(text: Column) -> Column:
    """A measure of a text's tokens that needs no tokenizer and suits every script: a quarter of its UTF-8 bytes, 0 if null."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0)).cast("long")


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)


def _tempered(shares: Column, exponent: Column) -> Column:
    """The shares, all above 0, raised to the exponent and normalised."""
    raised = F.transform(shares, lambda p: F.pow(p, exponent))
    return F.transform(raised, lambda r: r / _total(raised))


def _bisect(low_side: Callable[[Column], Column]) -> Column:
    """Where ``low_side`` turns from true to false between 0 and 1, as ``low, high``."""

    def halve(at: Column, _: Column) -> Column:
        mid = (at["low"] + at["high"]) / 2
        low = low_side(mid)
        return F.struct(F.when(low, mid).otherwise(at["low"]).alias("low"),
                        F.when(low, at["high"]).otherwise(mid).alias("high"))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(BISECTIONS)), start, halve)


def source_weights(sizes: DataFrame, max_repeat: float | None = None, min_entropy: float | None = None) -> DataFrame:
    """``source, tokens, weight, repeats`` from ``source, tokens``, a row for each source.

    Weights sum to 1; the least repeated source has repeats 1. An entropy above
    that of equal weights gives equal weights.
    """
    if (max_repeat is None) == (min_entropy is None):
        raise ValueError("give one of max_repeat and min_entropy")
    rows = sizes.agg(F.collect_list(F.struct("source", "tokens")).alias("all"), F.sum("tokens").alias("total"))
    rows = rows.withColumn("shares", F.transform(F.filter("all", lambda s: s["tokens"] > 0), lambda s: s["tokens"] / F.col("total")))
    shares, largest = F.col("shares"), F.array_max("shares")
    if max_repeat is not None:
        exponent = _bisect(lambda t: F.pow(largest / F.array_min(shares), 1 - t) > max_repeat)["high"]
    else:
        entropy = lambda t: _total(F.transform(_tempered(shares, t), lambda w: -w * F.log(w)))
        exponent = _bisect(lambda t: entropy(t) >= min_entropy)["low"]
    rows = rows.select("total", "all", shares, largest.alias("largest"), exponent.alias("exponent"))
    norm = _total(F.transform(shares, lambda p: F.pow(p, F.col("exponent"))))
    share = F.col("tokens") / F.col("total")
    return (
        rows.withColumn("norm", norm).select("*", F.inline("all")).select(
            "source", "tokens",
            F.when(F.col("tokens") > 0, F.pow(share, F.col("exponent")) / F.col("norm")).otherwise(0.0).alias("weight"),
            F.when(F.col("tokens") > 0, F.pow(F.col("largest") / share, 1 - F.col("exponent"))).otherwise(1.0).alias("repeats"),
        )
    )


def mix_sources(docs: DataFrame, tokens: Column, max_repeat: float | None = None, min_entropy: float | None = None,
                budget: float = 1.0, seed: int = 0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` once for each time they are read, with ``pass`` and ``turn``.

    ``tokens`` measures a document. Ordered by ``turn`` (0 to 1), any stretch of the
    result holds the sources by their weights. Columns named ``pass`` or ``turn``
    in the input are replaced.
    """
    key = lambda *parts: F.xxhash64(F.lit(seed), *parts)
    block = F.pmod(key(F.lit("block"), F.col(id_col)), F.lit(BLOCKS))
    doc = key(F.lit("document"), F.col(id_col))
    sized = staged(docs.select(F.col(source_col).alias("source"), block.alias("block"), doc.alias("doc"), tokens.alias("tokens")),
                   "source-tokens")
    blocks = sized.groupBy("source", "block").agg(F.sum("tokens").alias("tokens"))
    plan = source_weights(blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")), max_repeat, min_entropy)
    plan = staged(
        plan.withColumn("repeats", F.col("repeats") * budget).withColumn("whole", F.floor("repeats").cast("int"))
        .withColumn("rest", (F.col("repeats") - F.col("whole")) * F.col("tokens")),
        "source-plan",
    )
    few = plan.count() <= SMALL
    small = lambda df: F.broadcast(df) if few else df

    # Where the last pass stops: in which block of its permutation, and at which document of that block.
    turn = lambda pass_no: key(F.lit("turn"), pass_no, F.col("block"))
    plan = plan.select("source", "repeats", "whole", "rest", "weight")
    other = plan.withColumnRenamed("source", "s")
    by_turn = Window.partitionBy("source").orderBy("at", "block")
    stops = (
        blocks.join(small(other), F.col("source").eqNullSafe(F.col("s"))).withColumn("at", turn(F.col("whole")))
        .withColumn("spent", F.sum("tokens").over(by_turn))
        .filter("spent > rest and spent - tokens <= rest")
        .select(F.col("source").alias("s"), F.col("block").alias("b"), F.col("at").alias("stop"),
                (F.col("rest") - F.col("spent") + F.col("tokens")).alias("left"))
    )
    stops = staged(stops, "source-stops")
    by_doc = Window.partitionBy("s").orderBy("doc").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        sized.join(small(stops), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
        .withColumn("read", F.sum("tokens").over(by_doc)).filter(F.col("read") <= F.col("left"))
        .groupBy("s").agg(F.max("doc").alias("last_doc"))
    )
    plan = plan.join(stops.select("s", "stop"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    plan = plan.join(last, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    plan = staged(plan.select(F.struct("*").alias("_plan")), "source-passes")

    kept = [c for c in docs.columns if c not in ("pass", "turn")]
    rows = docs.select(F.struct(*kept).alias("_row"), F.col(source_col).alias("_source"), block.alias("block"), doc.alias("_doc"))
    rows = rows.join(small(plan), F.col("_source").eqNullSafe(F.col("_plan.source")))
    at, stop = turn(F.col("_plan.whole")), F.col("_plan.stop")
    again = (at < stop) | ((at == stop) & (F.col("_doc") <= F.col("_plan.last_doc")))
    times = F.col("_plan.whole") + F.coalesce(again, F.lit(False)).cast("int")
    share = lambda hashed: hashed / F.lit(2.0**64) + 0.5
    place = share(turn(F.col("_pass"))) + share(F.col("_doc")) / F.lit(2.0**32)
    return (
        rows.withColumn("_times", times).filter("_times > 0")
        .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
        .select("_row.*", (F.col("_pass") + 1).alias("pass"),
                F.least(F.lit(1.0), (F.col("_pass") + place) / F.col("_plan.repeats")).alias("turn"))
    )
