"""The enrollment detail on orders made for the test, and its summary."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from enrollkit.operators import analysis_sql, enrich, orders_sql
from enrollkit.plans import jobs
from enrollkit.schema import BATCH_PLANS, BATCHES, ORDER_FACT, STORE_ORDERS
from enrollkit.sources.tables import OrderSources
from tests.conftest import tables
from tests.oracle import assert_same

SCALES = ["sf0.001", "sf0.01", "odd"]
NOON = datetime(2025, 6, 1, 12)


def _rows(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def _order(orderid, **changes):
    """An invented order that the report takes in."""
    return {"orderid": orderid, "productid": "b1", "product_name": "Batch 1", "businessoffering": "Batch",
            "order_time": NOON, "order_price": Decimal("100.00"), "financeexamcategory": "NEET",
            "isattribution": False, "isprimary": True, "issat": False, "isvidyapeeth": False, "ispathshala": False,
            "organizationid": "64f2a9c1b3e5d7f9a1c3e5b7", "type": "BATCH", "updatedat": NOON, **changes}


@pytest.fixture()
def sources(spark):
    orders = [
        _order("plain"), _order("plain"),
        _order("upgrade", upgradedfrom="", businessoffering="Infinity Pro", productid="b2"),
        _order("revised", order_price=Decimal("70.00"), updatedat=datetime(2025, 6, 3)),
        _order("revised"),
        _order("withdrawn"), _order("withdrawn", isprimary=False, updatedat=datetime(2025, 6, 3)),
        _order("by exam", financeexamcategory=" \t", exam="CUET UG", productid="b3", businessoffering="INFINITY"),
        _order("renamed", financeexamcategory=" CUET Arts ", productid=None, businessoffering=None),
        _order("first minute", order_time=datetime(2025, 2, 27, 18, 30)),
        _order("too early", order_time=datetime(2025, 2, 27, 18, 29)),
        _order("last minute", order_time=datetime(2025, 11, 6, 18, 29)),
        _order("too late", order_time=datetime(2025, 11, 6, 18, 30)),
        _order("free", order_price=Decimal("0.00")), _order("unknown price", order_price=None),
        _order("other seller", organizationid="x"), _order("other kind", type="BOOK"), _order("flag unknown", issat=None),
        _order("other owner", financeexamcategory="UPSC"), _order("out of scope", financeexamcategory="Defence"),
    ]
    addons = [("plain", "10.00"), ("plain", "-2.50"), ("plain", None), ("nobody", "5.00"), (None, "7.00")]
    plans = [("p1", "b1", "Batch", 1, "Active"), ("p2", "b1", "Batch", 2, "Active"), ("p3", "b1", "Pro", 1, "Expired"),
             ("p4", "b2", "Infinity", 3, "Active"), ("p5", "b2", "Infinity Pro", 4, "Active"), ("p6", "b3", "Batch", 1, "active")]
    return OrderSources(
        order_fact=_rows(spark, ORDER_FACT, orders),
        store_orders=_rows(spark, STORE_ORDERS, [
            {"batch_order_id": parent, "net_price": price and Decimal(price)} for parent, price in addons]),
        batch_plans=_rows(spark, BATCH_PLANS, [
            dict(zip(("_id", "batchid", "businessoffering", "displayorder", "status"), plan)) for plan in plans]),
        batches=_rows(spark, BATCHES, [
            {"_id": f"b{n}", "name": f"Batch {n}", "startdate": datetime(2025, 6, n)} for n in (1, 2, 3)]))


def test_detail_of_made_orders(spark, sources):
    columns = ("converteddate", "net_amount", "Exam_2", "order_type", "batch_eligibility", "startdate", "ADD_ON_STORE", "type_2")
    got = {r["_id"]: tuple(r[c] for c in columns) for r in enrich.enrollment_detail(sources).collect()}
    june, start, hundred = date(2025, 6, 1), date(2025, 6, 1), Decimal("100.00")
    base = (hundred, "NEET", "PRIMARY", "Only_base_batch", start, None, "BATCH")
    assert got == {
        "plain": (june, hundred, "NEET", "PRIMARY", "Only_base_batch", start, Decimal("7.50"), "BATCH"),
        "upgrade": (june, hundred, "NEET", "UPGRADE", "Infinity_Pro_eligible", date(2025, 6, 2), None, "PRO"),
        "revised": (june, Decimal("70.00"), *base[1:]),
        "by exam": (june, hundred, "CUET UG", "PRIMARY", None, None, None, "INFINITY"),
        "renamed": (june, hundred, "CUET UG", "PRIMARY", None, None, None, "BATCH"),
        "first minute": (date(2025, 2, 27), *base),
        "last minute": (date(2025, 11, 6), *base),
    }


def test_addon_totals_and_eligibility_of_made_orders(spark, sources):
    totals = {tuple(r) for r in enrich.addon_totals(sources.store_orders).collect()}
    assert totals == {("plain", Decimal("7.50")), ("nobody", Decimal("5.00"))}
    columns = ("batchid", "base_plan", "infinity_plan", "pro_plan", "batch_eligibility")
    plans = enrich.plan_eligibility(sources.batch_plans, sources.batches).select(*columns)
    assert {tuple(r) for r in plans.collect()} == {
        ("b1", "p1", None, None, "Only_base_batch"), ("b2", None, "p4", "p5", "Infinity_Pro_eligible")}


@pytest.mark.parametrize("scale", SCALES)
def test_current_orders_match_sql(spark, scale):
    assert_same(jobs.current_orders(spark, tables(scale)), tables(scale), orders_sql.CURRENT_ORDERS_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_summary_matches_sql_in_order(spark, scale):
    df = jobs.enrollment_summary_report(spark, tables(scale))
    assert_same(df, tables(scale), analysis_sql.ENROLLMENT_SUMMARY_SQL, ordered=True)


def test_summary_totals_equal_detail_totals(spark):
    location = tables("sf0.01")
    detail = jobs.enrollment_detail(spark, location)
    summary = jobs.enrollment_summary_report(spark, location)
    d = detail.agg(F.count("*"), F.sum("net_amount")).first()
    s = summary.agg(F.sum("total_orders"), F.sum("total_revenue")).first()
    assert d[0] == s[0] and d[1] == s[1]


def test_detail_is_one_row_per_order(spark):
    detail = jobs.enrollment_detail(spark, tables("odd"))
    assert detail.count() == detail.select("_id").distinct().count()
