"""The category rule builder keeps first-match order for any rule table:
random tables and inputs against a plain-Python evaluation."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from enrollkit.config import CategoryRule
from enrollkit.functions.rules import normalize_category

WORDS = ["a", "b", "ab", "A", "B", "State", "Board", "x y", ""]
texts = st.lists(st.sampled_from(WORDS), min_size=0, max_size=3).map(" ".join)


def _rule(kind, value, output):
    if kind == "equals":
        return CategoryRule(output, equals=(value,))
    if kind == "contains":
        return CategoryRule(output, contains=value or "a")
    if kind == "like":
        return CategoryRule(output, like=f"%{value or 'a'}%")
    return CategoryRule(output, lower_equals=value.lower())


rules = st.lists(st.tuples(st.sampled_from(["equals", "contains", "like", "lower"]), texts,
                           st.sampled_from(["R1", "R2", "R3"])), min_size=1, max_size=6).map(
    lambda specs: tuple(_rule(*s) for s in specs))


def first_match(rule_table, value):
    if value is None:
        return None
    for r in rule_table:
        if r.equals and value in r.equals:
            return r.output
        if r.contains is not None and r.contains in value:
            return r.output
        if r.like is not None and re.fullmatch(
                ".*".join(re.escape(p) for p in r.like.split("%")), value, re.S):
            return r.output
        if r.lower_equals is not None and value.lower() == r.lower_equals:
            return r.output
    return value


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rule_table=rules, values=st.lists(st.one_of(st.none(), texts), min_size=1, max_size=12))
def test_builder_matches_first_match(spark, rule_table, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(normalize_category(F.col("v"), rule_table)).collect()]
    assert got == [first_match(rule_table, v) for v in values]
