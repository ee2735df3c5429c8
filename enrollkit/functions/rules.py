"""Column expressions for the order classification rules.

All rules are plain Catalyst expressions. Exact-match rules become map-literal
lookups rather than long CASE chains: the classified columns are read again by
filters and later rules, and each reuse would otherwise inline the whole chain
and blow up generated code.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from enrollkit.config import CATEGORY_RULES, OWNER_CATEGORIES, UNOWNED, CategoryRule
from enrollkit.functions.text import strip_ws


def _map_literal(pairs: Mapping[str, str]) -> Column:
    args: list[Column] = []
    for key, value in pairs.items():
        args += [F.lit(key), F.lit(value)]
    return F.create_map(*args)


def category_fallback(primary: Column, fallback: Column) -> Column:
    """The primary value stripped of surrounding whitespace; if that is NULL or
    empty, the fallback exactly as stored."""
    return F.coalesce(F.nullif(strip_ws(primary), F.lit("")), fallback)


def _pattern(rule: CategoryRule, col: Column) -> Column:
    if rule.contains is not None:
        return col.contains(rule.contains)
    if rule.like is not None:
        return col.like(rule.like)
    return F.lower(col) == F.lit(rule.lower_equals)


def normalize_category(col: Column, rules: Iterable[CategoryRule] = CATEGORY_RULES) -> Column:
    """First matching rule's output; values no rule matches (NULL included) pass through.

    Consecutive exact-match rules share one map lookup; pattern rules become
    ``when`` branches, so the first-match order holds for any rule table.
    """
    segments: list[tuple[str, object]] = []
    for rule in rules:
        if rule.equals:
            if segments and segments[-1][0] == "map":
                mapping = segments[-1][1]
            else:
                mapping = {}
                segments.append(("map", mapping))
            for value in rule.equals:
                mapping.setdefault(value, rule.output)  # an earlier rule keeps the value
        else:
            segments.append(("pattern", rule))
    result: Column = col
    for kind, item in reversed(segments):
        if kind == "map":
            result = F.coalesce(F.try_element_at(_map_literal(item), col), result)
        else:
            result = F.when(_pattern(item, col), F.lit(item.output)).otherwise(result)
    return result


def assign_owner(col: Column, owners: Mapping[str, Iterable[str]] = OWNER_CATEGORIES,
                 unowned: str = UNOWNED) -> Column:
    """Owner whose category list holds the value exactly, else ``unowned`` (also for NULL)."""
    lookup: dict[str, str] = {}
    for owner, categories in owners.items():
        for category in categories:
            lookup.setdefault(category, owner)
    return F.coalesce(F.try_element_at(_map_literal(lookup), col), F.lit(unowned))


def order_type(upgraded_from: Column) -> Column:
    """UPGRADE when the order names an order it upgrades ('' included), else PRIMARY."""
    return F.when(upgraded_from.isNotNull(), F.lit("UPGRADE")).otherwise(F.lit("PRIMARY"))


def plan_type(offering: Column) -> Column:
    """PRO if the lower-cased offering contains 'pro', else INFINITY if it contains
    'infinity', else BATCH (NULL and '' included)."""
    low = F.lower(offering)
    return (F.when(low.contains("pro"), F.lit("PRO"))
            .when(low.contains("infinity"), F.lit("INFINITY"))
            .otherwise(F.lit("BATCH")))


def batch_eligibility(base: Column, infinity: Column, pro: Column) -> Column:
    """Eligibility label of a batch from which plan slots are filled. A base plan only
    tells apart batches that offer no infinity plan."""
    without_infinity = F.create_map(
        F.lit("base pro"), F.lit("base_pro_eligible"),
        F.lit("pro"), F.lit("Only_pro_eligible"),
        F.lit("base"), F.lit("Only_base_batch"),
        F.lit(""), F.lit("TBA"))
    filled = F.concat_ws(" ", F.when(base.isNotNull(), F.lit("base")), F.when(pro.isNotNull(), F.lit("pro")))
    with_infinity = F.when(pro.isNull(), F.lit("Only_infinity_eligible")).otherwise(F.lit("Infinity_Pro_eligible"))
    return F.when(infinity.isNull(), F.element_at(without_infinity, filled)).otherwise(with_infinity)


def order_tier(plan: Column, pro_allowed: Column) -> Column:
    """Tier bought: like ``plan_type``, but PRO also needs ``pro_allowed``; when the
    gate fails the 'infinity' test still applies."""
    low = F.lower(plan)
    return (F.when(low.contains("pro") & pro_allowed, F.lit("PRO"))
            .when(low.contains("infinity"), F.lit("INFINITY"))
            .otherwise(F.lit("BATCH")))
