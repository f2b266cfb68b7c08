"""Net a coupon into the line printed above it: the adjacent-coupon rules.

Every rule shares one contract. A line is *in scope* when its receipt's
cleansed banner is a key of the banner dimension and is one the rule names
(or belongs to the rule's retailer), the receipt's medium is ``PAPER`` and,
for rules that test it, the extraction state is complete (``full``) or not
(``partial``). A *hit* needs the next line to be a coupon no larger than the
current line total ``g`` plus the rule's own condition. A hit adds the
coupon's ``qty * amount`` to ``g``, sets the flag and labels the line
``LINE_ITEM_ORDER``; a miss in scope clears the flag to false and the label to
NULL. Lines out of scope, and lines without a position, are left as they are.

Rules are data: a :class:`Rule` holds the scope and a text condition written
as SQL expression text, so a catalogue of rules becomes one boolean ``hit``
expression and one simultaneous projection over the whole ledger.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.text import (
    any_of,
    all_of,
    contains_ci,
    ends_any_ci,
    is_in,
    lower,
    matches_whole,
    same_prefix,
    sql_str,
    squeeze,
    starts_any,
    starts_any_ci,
    starts_or_ends_ci,
)

FULL = "full"
PARTIAL = "partial"
ANY = "any"
COMPLETE_STATE = "full_complete"
PAPER = "PAPER"


@dataclass(frozen=True)
class Rule:
    """One adjacent-coupon rule.

    ``banners`` or ``retailer`` choose the receipts. ``medium_from`` is
    ``"store"`` (the store record's medium) or ``"cleansed"`` (the cleansed
    receipt header's). ``line_kind`` is ``"item"`` (type is Item),
    ``"not_coupon"`` (type is not Coupon) or None (no test). ``match`` returns
    the rule's own text condition as SQL expression text over the line
    columns (``rsd``, ``qty``, ``gross_total``) and the next line's
    (``next_rsd``, ``next_qty``, ``next_ext``).
    """

    name: str
    banners: tuple[str, ...] = ()
    retailer: str | None = None
    state: str = ANY
    medium_from: str = "store"
    line_kind: str | None = "item"
    same_qty: bool = False
    match: Callable[[], str] | None = field(default=None, compare=False)


def scope_sql(rule: Rule) -> str:
    """SQL: the line's receipt is in the rule's scope (never NULL)."""
    if rule.retailer is not None:
        owner = f"retailer_id = {sql_str(rule.retailer)}"
    else:
        owner = is_in("banner", list(rule.banners))
    medium = "medium" if rule.medium_from == "cleansed" else "store_medium"
    parts = ["banner_known", owner, f"{medium} = {sql_str(PAPER)}"]
    if rule.state == FULL:
        parts.append(f"detailed_state = {sql_str(COMPLETE_STATE)}")
    elif rule.state == PARTIAL:
        parts.append(f"detailed_state != {sql_str(COMPLETE_STATE)}")
    return f"coalesce({all_of(parts)}, false)"


#: SQL: the next line is a coupon no larger than this line's total.
COUPON_FITS = "(next_type = 'Coupon' AND abs(next_ext) <= gross_total)"


def line_condition_sql(rule: Rule) -> str:
    """SQL: what the rule asks of the line's kind and quantity."""
    parts = []
    if rule.line_kind == "item":
        parts.append("type = 'Item'")
    elif rule.line_kind == "not_coupon":
        parts.append("type != 'Coupon'")
    if rule.same_qty:
        parts.append("qty = next_qty")
    return all_of(parts or ["true"])


def hit_sql(rule: Rule) -> str:
    """SQL: the next line is a coupon this rule nets (never NULL)."""
    own = [line_condition_sql(rule), *([rule.match()] if rule.match else [])]
    return f"coalesce({COUPON_FITS} AND {all_of(own)}, false)"


def scope_of(rule: Rule) -> Column:
    return F.expr(scope_sql(rule))


# --- Text conditions of the catalogue, as SQL over the line (rsd) and the
# --- line after it (next_rsd); case-sensitive unless a *_ci helper is used.

NR = "next_rsd"

# Publix: accepted spellings of the promotion coupon text.
PUBLIX_PROMO_TEXTS = [
    "PROMO", "PROMOTION", "Promotion", "promotion", "PROMOTIONS", "PROMTION",
    "PROMOITON", "PRMOTION", "PROMOTIN", "PROMTOION", "PROMATION", "PORMOTION",
    "PROMOTON", "PROMOTIION", "PROMOTOIN", "PREMOTION", "PROMOTIO",
]
# ShopRite partial: edit-distance limits and the coupon prefixes that relax them.
SHOPRITE_NEAR_DISTANCE = 15
SHOPRITE_FAR_DISTANCE = 25
SHOPRITE_PREFIXES = ["SC", "sc", "Sc", "PC", "pc", "Pc"]
# Harris Teeter coupon prefixes (with their trailing space) and line suffix.
HARRIS_TEETER_PREFIXES = ["SC ", "sc ", "Sc ", "VIC ", "vic ", "Vic ", "EVIC ", "evic "]
HARRIS_TEETER_LINE_SUFFIX = " PC"
# Winn-Dixie coupon prefixes.
WINN_DIXIE_PREFIXES = ["RC ", "rc ", "Rc ", "MC ", "mc ", "Mc "]
# Giant Eagle coupon prefixes and the free-item prefix.
GIANT_EAGLE_PREFIXES = ["SC ", "sc ", "Sc "]
GIANT_EAGLE_FREE_PREFIX = "FREE "
# Rite Aid: first six characters of merchandise and load-to-card coupons.
RITE_AID_HEADS = ["MERCHA", "Mercha", "mercha", "MECHAN", "MERCHN", "MERCAN", "MARCHA",
                  "1 MERC", "LOAD2C", "load2c"]
# Kroger partial: prefixes (ci) and prefixes of the space-free text (ci).
KROGER_PREFIXES = ["ecpn", "scanned", "sc "]
KROGER_SQUEEZED_PREFIXES = ["scecpn", "mcecpn", "megaevent", "scmegaevent", "mcmegaevent"]
# Weis partial: prefix and suffix (ci).
WEIS_PREFIXES = ["sc "]
WEIS_SUFFIXES = ["discount"]
# Walgreens partial: suffixes (ci).
WALGREENS_SUFFIXES = ["mfg cpn", "mfgcpn", " cpn", " ecpn", "mfgecpn"]
# Meijer partial: suffixes and prefixes (ci), shared prefix length, and the
# percent-off pattern matched against the whole text.
MEIJER_SUFFIXES = ["off", "oft", "item"]
MEIJER_PREFIXES = ["coupon", "vendor", "->", ">"]
MEIJER_SHARED_PREFIX = 4
MEIJER_PERCENT_PATTERN = r"\A[0-9]{2}%[^\n]*\z"
# BJ's partial: prefixes (ci).
BJS_PREFIXES = ["ecpn", "ccpn", "pcpn", "scanned"]
# Fry's partial: prefixes (ci).
FRYS_PREFIXES = ["ecpn", "mega", "save", "sc"]
# Tops partial: prefixes and suffixes (ci).
TOPS_PREFIXES = ["bonus", "sc"]
TOPS_SUFFIXES = ["svngs", "savings"]
# 7-Eleven: manufacturer-coupon prefixes that exclude, and the promo markers.
SEVEN_ELEVEN_MFR_PREFIXES = ["MC", "mc", "Mc"]
SEVEN_ELEVEN_PROMO_PREFIXES = ["PRM", "prm", "Prm"]
SEVEN_ELEVEN_PROMO_INFIX = " prm "


def _publix() -> str:
    return is_in(NR, PUBLIX_PROMO_TEXTS)


def _shoprite_partial() -> str:
    # With a limit, Spark stops early on long texts and returns -1 beyond it.
    closer_than = lambda distance: f"levenshtein(rsd, {NR}, {distance - 1}) >= 0"
    return any_of([
        f"{closer_than(SHOPRITE_NEAR_DISTANCE)} AND qty = next_qty",
        f"{closer_than(SHOPRITE_FAR_DISTANCE)} AND {starts_any(NR, SHOPRITE_PREFIXES)}",
    ])


def _harris_teeter() -> str:
    return any_of([
        starts_any(NR, HARRIS_TEETER_PREFIXES),
        f"{NR} = rsd",
        f"endswith(rsd, {sql_str(HARRIS_TEETER_LINE_SUFFIX)})",
    ])


def _winn_dixie() -> str:
    return any_of([starts_any(NR, WINN_DIXIE_PREFIXES), f"{NR} = rsd", same_prefix("rsd", NR, 3)])


def _giant_eagle() -> str:
    return any_of([
        starts_any(NR, GIANT_EAGLE_PREFIXES),
        f"{NR} = rsd",
        same_prefix("rsd", NR, 3),
        f"startswith({NR}, {sql_str(GIANT_EAGLE_FREE_PREFIX)}) AND abs(next_ext) = gross_total",
    ])


def _rite_aid() -> str:
    return is_in(f"left({NR}, 6)", RITE_AID_HEADS)


def _kroger_partial() -> str:
    return any_of([starts_any_ci(NR, KROGER_PREFIXES), starts_any_ci(squeeze(NR), KROGER_SQUEEZED_PREFIXES)])


def _weis_partial() -> str:
    return any_of([
        starts_or_ends_ci(NR, WEIS_PREFIXES, WEIS_SUFFIXES),
        f"{NR} = rsd",
        same_prefix("rsd", NR, 3),
    ])


def _walgreens_partial() -> str:
    return ends_any_ci(NR, WALGREENS_SUFFIXES)


def _meijer_partial() -> str:
    return any_of([
        starts_or_ends_ci(NR, MEIJER_PREFIXES, MEIJER_SUFFIXES),
        same_prefix(lower(NR), lower("rsd"), MEIJER_SHARED_PREFIX),
        f"startswith({squeeze(NR)}, '=')",
        matches_whole(NR, MEIJER_PERCENT_PATTERN),
    ])


def _bjs_partial() -> str:
    return starts_any_ci(NR, BJS_PREFIXES)


def _frys_partial() -> str:
    return starts_any_ci(NR, FRYS_PREFIXES)


def _tops_partial() -> str:
    return starts_or_ends_ci(NR, TOPS_PREFIXES, TOPS_SUFFIXES)


def _seven_eleven() -> str:
    return any_of([
        f"NOT {starts_any(NR, SEVEN_ELEVEN_MFR_PREFIXES)}",
        starts_any(NR, SEVEN_ELEVEN_PROMO_PREFIXES),
        contains_ci(NR, SEVEN_ELEVEN_PROMO_INFIX),
    ])


# Publix runs on its own, early in reconciliation.
PUBLIX = Rule("rule_publix", retailer="publix", line_kind=None, match=_publix)

# The final stage: rules with disjoint scopes, applied together.
FINAL_RULES: tuple[Rule, ...] = (
    Rule("rule_shoprite_full", banners=("shop_rite",), state=FULL, same_qty=True),
    Rule("rule_shoprite_partial", banners=("shop_rite",), state=PARTIAL, match=_shoprite_partial),
    Rule("rule_harris_teeter", banners=("harris_teeter",), line_kind=None, match=_harris_teeter),
    Rule("rule_winn_dixie", banners=("winn_dixie",), line_kind=None, match=_winn_dixie),
    Rule("rule_giant_eagle", banners=("giant_eagle",), line_kind=None, match=_giant_eagle),
    Rule("rule_rite_aid", banners=("rite_aid",), line_kind="not_coupon", same_qty=True, match=_rite_aid),
    Rule("rule_costco", banners=("costco",), same_qty=True),
    Rule("rule_walmart", banners=("walmart",), medium_from="cleansed", same_qty=True),
    Rule("rule_kroger_full", banners=("kroger",), state=FULL, same_qty=True),
    Rule("rule_kroger_partial", banners=("kroger",), state=PARTIAL, match=_kroger_partial),
    Rule("rule_weis_full", banners=("weis_markets",), state=FULL, same_qty=True),
    Rule("rule_weis_partial", banners=("weis_markets",), state=PARTIAL, match=_weis_partial),
    Rule("rule_walgreens_full", banners=("walgreens",), state=FULL, same_qty=True),
    Rule("rule_walgreens_partial", banners=("walgreens",), state=PARTIAL, match=_walgreens_partial),
    Rule(
        "rule_multi_banner_full",
        banners=("meijer", "bjs", "frys_marketplace", "tops_friendly_markets", "giant",
                 "giant_martins", "stop_and_shop"),
        state=FULL,
        same_qty=True,
    ),
    Rule("rule_meijer_partial", banners=("meijer",), state=PARTIAL, match=_meijer_partial),
    Rule("rule_bjs_partial", banners=("bjs",), state=PARTIAL, match=_bjs_partial),
    Rule("rule_frys_partial", banners=("frys_marketplace",), state=PARTIAL, match=_frys_partial),
    Rule("rule_tops_partial", banners=("tops_friendly_markets",), state=PARTIAL, match=_tops_partial),
    Rule("rule_dollar_general", banners=("dollar_general",)),
    Rule("rule_seven_eleven", banners=("7_eleven",), match=_seven_eleven),
)

ALL_RULES: tuple[Rule, ...] = (PUBLIX, *FINAL_RULES)


def rule_named(name: str) -> Rule:
    for r in ALL_RULES:
        if r.name == name:
            return r
    raise KeyError(name)


def rule_number_sql(rules: Sequence[Rule]) -> str:
    """SQL: the place in ``rules`` of the one that applies to the line's receipt; NULL if none does.

    The owner (banner or retailer) and the state of extraction are looked up in a
    constant map, so that a line is not tested against every rule's scope.
    """
    state = f"if(detailed_state = {sql_str(COMPLETE_STATE)}, '{FULL}', if(detailed_state IS NULL, NULL, '{PARTIAL}'))"
    keys: dict[tuple[str, str, bool], dict[str, int]] = {}
    for i, r in enumerate(rules):
        owner, owners = ("banner", r.banners) if r.retailer is None else ("retailer_id", (r.retailer,))
        medium = "medium" if r.medium_from == "cleansed" else "store_medium"
        for name in owners:
            by_state = r.state != ANY
            keys.setdefault((owner, medium, by_state), {}).setdefault(f"{r.state} {name}" if by_state else name, i)
    found = []
    for (owner, medium, by_state), numbers in keys.items():
        entries = ", ".join(f"{sql_str(key)}, {i}" for key, i in numbers.items())
        key = f"concat({state}, ' ', {owner})" if by_state else owner
        found.append(f"CASE WHEN banner_known AND {medium} = {sql_str(PAPER)} THEN try_element_at(map({entries}), {key}) END")
    return f"coalesce({', '.join([*found, 'NULL'])})"


def chosen_condition_sql(rules: Sequence[Rule]) -> str:
    """SQL: the condition of rule number ``_adj_rule``, each different part written once."""
    kinds: dict[str, list[int]] = {}
    texts: dict[str, list[int]] = {}
    for i, r in enumerate(rules):
        kinds.setdefault(line_condition_sql(r), []).append(i)
        texts.setdefault(r.match() if r.match else "true", []).append(i)

    def choose(conditions: dict[str, list[int]]) -> str:
        *others, last = sorted(conditions, key=lambda c: len(conditions[c]))
        tests = " ".join(f"WHEN _adj_rule IN ({', '.join(map(str, conditions[c]))}) THEN {c}" for c in others)
        return f"(CASE {tests} ELSE {last} END)" if others else f"({last})"

    return f"{choose(kinds)} AND {choose(texts)}"


def with_rule_number(work: DataFrame, rules: Sequence[Rule], name: str) -> DataFrame:
    """Add ``name``: the place in ``rules`` of the one that applies to a positioned line; NULL if none does."""
    return work.withColumn(name, F.expr(f"CASE WHEN item_order IS NOT NULL THEN {rule_number_sql(rules)} END"))


def net_adjacent_coupons(work: DataFrame, rules: Sequence[Rule], numbered: str | None = None) -> DataFrame:
    """Apply a group of rules whose scopes do not overlap, as one simultaneous update.

    ``work`` must carry the receipt facts and the next-line columns of
    :func:`tillroll.operators.context.with_next_line_context`. Each line is tested
    by the one rule of its receipt. The hit is computed first and every column is
    assigned from the values before the update, so the flag is never tested
    against the new total. ``numbered`` names the column of :func:`with_rule_number`
    where it was added before; it is dropped.
    """
    numbered_work = work.withColumnRenamed(numbered, "_adj_rule") if numbered else with_rule_number(work, rules, "_adj_rule")
    # Spark leaves a projection with `exists` out of the stage that it fuses into one method. With a whole
    # catalogue in it, that method would be too long for the JVM to compile, and every line be interpreted.
    ruled = "exists(array(_adj_rule), r -> r IS NOT NULL)" if len(rules) > 1 else "_adj_rule IS NOT NULL"
    hit = f"coalesce({COUPON_FITS} AND {ruled} AND {chosen_condition_sql(rules)}, false)" if rules else "false"
    label = sql_str(schemas.LINE_ITEM_ORDER)
    return numbered_work.selectExpr("*", f"{hit} AS _adj_hit").selectExpr(
        *[c for c in work.columns if c not in ("gross_total", "is_promo_adj", "promo_adj_type", numbered)],
        "CASE WHEN _adj_hit THEN gross_total + next_ext ELSE gross_total END AS gross_total",
        "CASE WHEN _adj_rule IS NOT NULL THEN _adj_hit ELSE is_promo_adj END AS is_promo_adj",
        f"CASE WHEN _adj_hit THEN {label} WHEN _adj_rule IS NULL THEN promo_adj_type END AS promo_adj_type",
    )


def any_scope(rules: Sequence[Rule]) -> Column:
    """Whether the line's receipt is in the scope of one of the rules."""
    return F.expr(any_of([scope_sql(r) for r in rules]))


def rule_result(work: DataFrame, rule: Rule) -> DataFrame:
    """The rule's own view: its in-scope positioned lines after applying it alone."""
    scoped = work.filter(f"{scope_sql(rule)} AND item_order IS NOT NULL")
    return net_adjacent_coupons(scoped, [rule]).select(
        "receipt_id", "item_order", "gross_total", "is_promo_adj", "promo_adj_type"
    )


def scope_names_sql(rules: Sequence[Rule], extra: Callable[[Rule], str] | None = None) -> str:
    """SQL: sorted array of the names of the rules whose scope holds the line."""
    entries = [
        f"CASE WHEN {scope_sql(r)}{' AND ' + extra(r) if extra else ''} THEN {sql_str(r.name)} END"
        for r in sorted(rules, key=lambda r: r.name)
    ]
    return f"array_compact(array({', '.join(entries)}))"


def scope_overlaps(work: DataFrame, rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """Lines that fall inside two or more rules' scopes, with those rules' names."""
    return work.selectExpr("receipt_id", "item_order", f"{scope_names_sql(rules)} AS rules").filter(
        "size(rules) >= 2"
    )
