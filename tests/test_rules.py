"""Classification rules and filters on small hand-built rows, odd values included."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from enrollkit.config import CATEGORY_RULES, OWNER_CATEGORIES, FilterState, ReportConfig
from enrollkit.functions import rules
from enrollkit.functions.labels import count_label, crore_label
from enrollkit.operators import dashboard, enrich, orders


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()[0]


@pytest.mark.parametrize("raw,expected", [
    ("NEET Vernacular", "Vernacular"), ("FOUNDATION", "Foundation"), ("foundation", "Foundation"),
    ("pre_foundation", "pre_foundation"), (None, None), ("UP Exams", "State Exams"),
    ("State Hindi Board", "STATE BOARDS"), ("Board_Exam", "STATE BOARDS"), ("Board State", "Board State"),
    ("CUET Arts", "CUET UG"), ("CUET Commerce", "COMMERCE"), ("Design Wallah", "Design_Wallah"),
    ("ESE", "GATE"), ("GMAT", "MBA_GMAT"), ("Nursing", "Nursing Exams"), ("Railway", "SSC"),
    ("Teaching", "TET"), ("State PSC - UPPSC", "UPPSC"), ("PRE_FOUNDATION", "Pre_Foundation"),
    ("Pre_Foundation", "Pre_Foundation"), ("Unmapped", "Unmapped"), ("neet", "neet"),
])
def test_normalize_category(spark, raw, expected):
    assert _one(spark, rules.normalize_category, raw) == expected


def test_rules_keep_first_match_order(spark):
    # 'Vernacular' is tested before the exact-match rules, whatever the value.
    assert _one(spark, rules.normalize_category, "State Vernacular Board") == "Vernacular"


def test_every_rule_output_has_an_owner_or_is_known_unowned():
    owned = {c for cats in OWNER_CATEGORIES.values() for c in cats}
    assert {r.output for r in CATEGORY_RULES} <= owned


@pytest.mark.parametrize("fin,exam,expected", [
    ("\t", "NEET", "NEET"), ("  ", None, None), ("", "x ", "x "), (" IIT-JEE\n", "NEET", "IIT-JEE"),
    (None, "Foundation", "Foundation"),
])
def test_category_fallback(spark, fin, exam, expected):
    df = spark.createDataFrame([(fin, exam)], "f string, e string")
    assert df.select(rules.category_fallback(F.col("f"), F.col("e"))).first()[0] == expected


@pytest.mark.parametrize("category,owner", [
    ("IIT-JEE", "OWNER_D"), ("Power Batch", "OWNER_E"), ("SSC", "OWNER_B"), ("GATE", "OWNER_C"),
    ("CA", "OWNER_A"), ("neet", "TBA"), (None, "TBA"),
])
def test_assign_owner(spark, category, owner):
    assert _one(spark, rules.assign_owner, category) == owner


def test_order_type_treats_empty_string_as_upgrade(spark):
    assert _one(spark, rules.order_type, "") == "UPGRADE"
    assert _one(spark, rules.order_type, None) == "PRIMARY"


@pytest.mark.parametrize("offering,expected", [
    ("Infinity Pro", "PRO"), ("Program", "PRO"), (None, "BATCH"), ("", "BATCH"),
    ("infinity ", "INFINITY"), ("Regular", "BATCH"), ("PRO", "PRO"),
])
def test_plan_type(spark, offering, expected):
    assert _one(spark, rules.plan_type, offering) == expected


@pytest.mark.parametrize("plan,gate,expected", [
    ("Infinity Pro", False, "INFINITY"), ("Pro", False, "BATCH"), ("Pro", True, "PRO"),
    (None, True, "BATCH"),
])
def test_order_tier_gate(spark, plan, gate, expected):
    df = spark.createDataFrame([(plan, gate)], "p string, g boolean")
    assert df.select(rules.order_tier(F.col("p"), F.col("g"))).first()[0] == expected


@pytest.mark.parametrize("base,inf,pro,label", [
    ("b", "i", "p", "Infinity_Pro_eligible"), (None, "i", "p", "Infinity_Pro_eligible"),
    (None, None, "p", "Only_pro_eligible"), ("b", "i", None, "Only_infinity_eligible"),
    ("b", None, "p", "base_pro_eligible"), ("b", None, None, "Only_base_batch"),
    (None, None, None, "TBA"),
])
def test_batch_eligibility(spark, base, inf, pro, label):
    df = spark.createDataFrame([(base, inf, pro)], "b string, i string, p string")
    assert df.select(rules.batch_eligibility(F.col("b"), F.col("i"), F.col("p"))).first()[0] == label


def test_base_plan_needs_display_order_one(spark):
    plans = spark.createDataFrame([("p1", "b1", "", 2, "Active")],
                                  "_id string, batchid string, businessoffering string, "
                                  "displayorder int, status string")
    batches = spark.createDataFrame([("b1", "Batch", datetime(2025, 1, 1, 9))],
                                    "_id string, name string, startdate timestamp_ntz")
    row = enrich.plan_eligibility(plans, batches).first()
    assert row["base_plan"] is None and row["batch_eligibility"] == "TBA"


def test_inactive_spellings_are_not_active(spark):
    plans = spark.createDataFrame([("p1", "b1", "PRO", 1, s) for s in ("active", "ACTIVE ", None, "Archived")],
                                  "_id string, batchid string, businessoffering string, "
                                  "displayorder int, status string")
    assert enrich.active_plans(plans).count() == 0


def _order(orderid, when, **kw):
    base = dict(orderid=orderid, productid="b1", product_name="n", businessoffering="Pro",
                order_time=when, order_price=Decimal(100), order_coupondiscount=None, coupon_code=None,
                couponid=None, order_donationamount=Decimal(0), upgradedfrom=None,
                financeexamcategory="NEET", exam=None, isattribution=False, isprimary=True,
                issat=False, isvidyapeeth=False, ispathshala=False,
                organizationid=ReportConfig().org_ids[0], type="BATCH",
                updatedat=when)
    base.update(kw)
    return base


def _orders(spark, rows):
    from enrollkit.schema import ORDER_FACT
    return spark.createDataFrame([tuple(r[f] for f in ORDER_FACT.names) for r in rows], ORDER_FACT)


def test_local_date_window_edges(spark):
    rows = [_order("a", datetime(2025, 2, 27, 18, 29, 59)), _order("b", datetime(2025, 2, 27, 18, 30)),
            _order("c", datetime(2025, 11, 6, 18, 29, 59)), _order("d", datetime(2025, 11, 6, 18, 30))]
    kept = {r["orderid"]: r["converteddate"] for r in
            orders.qualifying_orders(_orders(spark, rows)).collect()}
    assert kept == {"b": date(2025, 2, 27), "c": date(2025, 11, 6)}


def test_null_flag_rejects(spark):
    rows = [_order("a", datetime(2025, 5, 1), issat=None), _order("b", datetime(2025, 5, 1), order_price=Decimal(0)),
            _order("c", datetime(2025, 5, 1), type="batch"), _order("d", datetime(2025, 5, 1))]
    assert [r["orderid"] for r in orders.qualifying_orders(_orders(spark, rows)).collect()] == ["d"]


def test_current_version_wins_over_earlier_qualifying_version(spark):
    rows = [_order("a", datetime(2025, 5, 1), updatedat=datetime(2025, 5, 1)),
            _order("a", datetime(2025, 5, 1), updatedat=datetime(2025, 5, 3), order_price=Decimal(0)),
            _order("a", datetime(2025, 5, 1), updatedat=datetime(2025, 5, 1))]
    current = orders.current_orders(_orders(spark, rows))
    assert current.count() == 1
    assert orders.qualifying_orders(current).count() == 0


def _detail_rows(spark, days):
    from enrollkit.schema import DETAIL
    rows = []
    for i, d in enumerate(days):
        rows.append((f"o{i}", "b", "Pro", d, "Batch A" if i % 2 else None, Decimal(10), None, None, None, None,
                     "NEET", "PRIMARY", None, None, None, "OWNER_D", "PRO"))
    return spark.createDataFrame(rows, DETAIL)


def test_trailing_window_spans_eight_dates(spark):
    detail = _detail_rows(spark, [date(2025, 3, d) for d in range(1, 32)])
    state = FilterState(end=date(2025, 3, 20))
    filtered = dashboard.filter_enrollments(detail, state)
    rows = dashboard.daily_enrollment(filtered, state.end).collect()
    assert len(rows) == 8
    assert rows[0]["converteddate"] == date(2025, 3, 13) and rows[-1]["converteddate"] == date(2025, 3, 20)


def test_kpi_cards_without_rows_is_one_row_of_zeros(spark):
    detail = _detail_rows(spark, [date(2025, 3, 1)])
    state = FilterState(start=date(2026, 1, 1))
    filtered = dashboard.filter_enrollments(detail, state)
    row = dashboard.kpi_cards(filtered, state.end).collect()
    assert [tuple(r) for r in row] == [(0, 0, 0.0)]


def test_filter_lists_never_match_null(spark):
    detail = _detail_rows(spark, [date(2025, 3, 1), date(2025, 3, 2)])
    assert dashboard.filter_enrollments(detail, FilterState(batches=("Batch A",))).count() == 1


def test_plan_facet_drops_blank_and_none(spark):
    from enrollkit.schema import DETAIL
    rows = [(f"o{i}", None, p, date(2025, 3, 1), None, Decimal(1), None, None, None, None, None, "PRIMARY",
             None, None, None, "TBA", "BATCH") for i, p in enumerate(["Pro", "", " none ", "NONE", None])]
    detail = spark.createDataFrame(rows, DETAIL)
    assert [tuple(r) for r in dashboard.facet_values(detail, "plan").collect()] == [("Pro", 1)]
    assert dashboard.facet_values(detail, "plan", " x ").count() == 0


def test_labels(spark):
    df = spark.createDataFrame([(Decimal(1250000), 1234), (None, 0), (Decimal(26750000), 1234567)],
                               "a decimal(18,2), n bigint")
    got = df.select(crore_label(F.col("a")), count_label(F.col("n"))).collect()
    assert [tuple(r) for r in got] == [("₹0.12 Cr", "1,234"), ("₹0", "0"), ("₹2.67 Cr", "1,234,567")]
