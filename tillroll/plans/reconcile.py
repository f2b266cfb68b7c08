"""The whole reconciliation of one region as one lazy plan, written once.

Order of steps (each reads the totals and labels the previous one left):

1. Food Lion description matching
2. Target tagged repricing
3. CVS basket proration
4. Publix adjacent promotion coupons
5. Stop & Shop / Giant stacked coupons and exact-description discounts
6. Fill defaults: NULL flag becomes false, NULL label ``na``
7. The remaining adjacent-coupon rules, fused into one update

Steps 4 and 7 run after defaults are filled at 6, so a line in a final-stage
scope that no rule nets ends with a NULL label; lines outside those scopes end
with ``na``. This ordering is part of the ledger's meaning, not an accident of
the implementation.

Shuffles: the line table is shuffled once, on ``(receipt_id, seg)``, and staged
in that partitioning (see :mod:`tillroll.operators.ledger`); every later step is a
projection, a window on that partitioning or a join to a small per-segment table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.text import sql_str
from tillroll.operators.adjacent import FINAL_RULES, PUBLIX, Rule, net_adjacent_coupons, scope_sql, with_rule_number
from tillroll.operators.context import with_next_line_context
from tillroll.operators.description import apply_description_discounts
from tillroll.operators.ledger import held_back, ledger_lines, receipt_facts, to_ledger
from tillroll.operators.proration import LAST_DAY, prorate_basket_coupons
from tillroll.operators.stacked import net_stacked_coupons
from tillroll.operators.tagged import MAX_MARKDOWN, reprice_tagged
from tillroll.sources.checkpoints import staged
from tillroll.sources.inputs import Inputs, read_inputs
from tillroll.sources.sinks import LengthLimitError, read_stored, replace_table, write_ledger

# (step name, order) as the line adjustment trace reports them.
STEP_NAMES = [
    ("food_lion_description_match", 1),
    ("target_tagged_repricing", 2),
    ("cvs_basket_proration", 3),
    ("rule_publix", 4),
    ("stacked_coupon_netting", 5),
    ("fill_defaults", 6),
]
FINAL_STAGE = 7
_TRACED = ["gross_total", "promo_adj_amt", "promo_adj_type", "is_promo_adj"]


def fill_defaults(work: DataFrame) -> DataFrame:
    """NULL flags become false and NULL labels become ``na``."""
    return work.withColumns(
        {
            "is_promo_adj": F.coalesce(F.col("is_promo_adj"), F.lit(False)),
            "promo_adj_type": F.coalesce(F.col("promo_adj_type"), F.lit(schemas.DEFAULT_LABEL)),
        }
    )


def receipts_where(inputs: Inputs, scope: Column) -> DataFrame:
    """``receipt_id`` of the receipts whose header facts fulfil ``scope``; those without a cleansed banner row never do."""
    headers = inputs.receipt_banners.select("receipt_id")
    facts = receipt_facts(headers, inputs.receipt_banners, inputs.receipt_stores, inputs.banners, inputs.tags)
    return facts.filter(scope).select("receipt_id")


def prepared(inputs: Inputs, receipts: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(context, base, quarantine report).

    ``base`` is the loaded working ledger with receipt facts; ``context`` adds
    the next-line columns. With ``receipts`` (one ``receipt_id`` a row), other
    receipts' lines stay behind, before anything is shuffled.
    """
    base, report = ledger_lines(
        inputs.lines, inputs.receipt_banners, inputs.receipt_stores, inputs.banners, inputs.tags, receipts=receipts
    )
    return with_next_line_context(base), base, report


def _snapshot(work: DataFrame, name: str) -> DataFrame:
    return work.withColumn(name, F.struct(*[F.col(c) for c in _TRACED]))


def reconcile_work(
    base: DataFrame,
    final_rules: Sequence[Rule] = FINAL_RULES,
    trace: bool = False,
    max_markdown: float = MAX_MARKDOWN,
    last_basket_day: dt.date = LAST_DAY,
    final_stage: bool = True,
) -> DataFrame:
    """Apply every step to the loaded working ledger ``base``; without ``final_stage``, all but the last.

    ``max_markdown`` bounds the tagged repricing, ``last_basket_day`` the purchases whose
    basket coupons are spread.

    The first three steps need no lookahead, so they run before it; the
    next-line columns are then added once for the adjacent and stacked rules
    (``rsd``, ``qty``, ``amount`` and ``type`` never change, so the context is
    the same at every step). With ``trace``, the state of the four adjusted
    columns is kept after each step as ``_trace_<n>`` structs (``_trace_0`` is
    the loaded state).
    """
    steps = [
        lambda w: apply_description_discounts(w, base),
        lambda w: reprice_tagged(w, max_ratio=max_markdown),
        lambda w: prorate_basket_coupons(w, last=last_basket_day),
        lambda w: net_adjacent_coupons(with_next_line_context(w, base), [PUBLIX]),
        lambda w: net_stacked_coupons(w, base),
        fill_defaults,
    ]
    if final_stage:
        steps.append(lambda w: net_adjacent_coupons(w, list(final_rules), numbered="_final_rule"))
    # Each line's last rule is found before the lookahead sorts the lines: what follows it then stays short enough to compile.
    work = with_rule_number(base, list(final_rules), "_final_rule") if final_stage else base
    work = _snapshot(work, "_trace_0") if trace else work
    for i, step in enumerate(steps, start=1):
        work = step(work)
        if trace:
            work = _snapshot(work, f"_trace_{i}")
    return work


def reconcile(inputs: Inputs, final_rules: Sequence[Rule] = FINAL_RULES) -> DataFrame:
    """The final ledger: 20 typed columns, one row per line of a receipt not quarantined."""
    _, base, _ = prepared(inputs)
    return to_ledger(reconcile_work(base, final_rules))


def adjustment_trace(inputs: Inputs, final_rules: Sequence[Rule] = FINAL_RULES) -> DataFrame:
    """One row per line and step that changed any adjusted column (NULL-safe compare)."""
    _, base, _ = prepared(inputs)
    work = reconcile_work(base, final_rules, trace=True)
    final_name = F.expr(
        "coalesce(" + ", ".join(f"CASE WHEN {scope_sql(r)} THEN {sql_str(r.name)} END" for r in final_rules) + ")"
    )
    names = [F.lit(n) for n, _ in STEP_NAMES] + [final_name]
    seqs = [s for _, s in STEP_NAMES] + [FINAL_STAGE]
    entries = []
    for i in range(1, len(names) + 1):
        before, after = F.col(f"_trace_{i - 1}"), F.col(f"_trace_{i}")
        same = [before.getField(c).eqNullSafe(after.getField(c)) for c in _TRACED]
        changed = ~(same[0] & same[1] & same[2] & same[3])
        entries.append(
            F.when(
                changed,
                F.struct(
                    names[i - 1].alias("step"),
                    F.lit(seqs[i - 1]).cast("int").alias("seq"),
                    before.getField("gross_total").alias("gross_before"),
                    after.getField("gross_total").alias("gross_after"),
                    after.getField("promo_adj_type").alias("promo_adj_type"),
                    after.getField("is_promo_adj").alias("is_promo_adj"),
                ),
            )
        )
    return (
        work.select("receipt_id", "item_order", F.explode(F.array_compact(F.array(*entries))).alias("t"))
        .select("receipt_id", "item_order", "t.*")
    )


def reconcile_region(
    spark: SparkSession,
    region: str,
    output: str,
    shared: str | None = None,
    final_rules: Sequence[Rule] = FINAL_RULES,
    limits: str = "flag",
) -> None:
    """Read a region, reconcile it and replace the ledger and the lines held back under ``output``.

    ``<output>/held_back`` lists quarantined lines and lines that exceed a column
    limit, with the reasons. With ``limits="fail"`` the run stops at such a limit
    before it writes the ledger.
    """
    if limits not in ("flag", "fail"):
        raise ValueError("limits is 'flag' or 'fail'")
    inputs = read_inputs(spark, region, shared)
    path = f"{output.rstrip('/')}/held_back"
    replace_table(held_back(inputs.lines, inputs.receipt_banners), path)
    if limits == "fail" and not read_stored(spark, path).filter(F.size("too_long") > 0).isEmpty():
        raise LengthLimitError(f"lines exceed column limits; see {path}")
    _, base, _ = prepared(inputs)
    write_ledger(staged(to_ledger(reconcile_work(base, final_rules)), "ledger"), f"{output.rstrip('/')}/ledger")
