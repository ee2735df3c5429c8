"""Restating published months, and publishing a caller's SQL."""

from __future__ import annotations

from datetime import date, datetime

import pytest


from enrollkit.operators import enrich
from enrollkit.plans import publishing
from enrollkit.schema import DETAIL, ORDER_FACT
from enrollkit.sinks.publish import Output, read_current
from enrollkit.sources.sql import register_tables
from enrollkit.sources.tables import OrderSources, scan_sources
from tests.conftest import tables

NOW = datetime(2025, 12, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _order(key, day, updated, **values):
    """A made-up order that the enrollment report counts."""
    row = {"orderid": key, "productid": "b1", "order_time": datetime.fromisoformat(f"{day} 10:00:00"), "order_price": 100,
           "financeexamcategory": "NEET", "isattribution": False, "isprimary": True, "issat": False, "isvidyapeeth": False,
           "ispathshala": False, "organizationid": "64f2a9c1b3e5d7f9a1c3e5b7", "type": "BATCH",
           "updatedat": datetime.fromisoformat(updated), **values}
    return tuple(row.get(name) for name in ORDER_FACT.names)


def test_restated_months_equal_a_full_publication(spark, scratch):
    early, late = "2025-10-01 00:00:00", "2025-11-08 00:00:00"
    feed = [_order("stays", "2025-06-01", early), _order("stays", "2025-06-01", early),
            _order("moves", "2025-07-01", early), _order("moves", "2025-08-01", late),
            _order("other coupon", "2025-09-01", early), _order("other coupon", "2025-09-01", late, coupon_code="X"),
            _order("same again", "2025-05-01", early), _order("same again", "2025-05-01", late),
            _order("new", "2025-08-02", late), _order("dropped", "2025-06-02", early), _order("dropped", "2025-06-02", late, order_price=0)]
    from decimal import Decimal
    price = ORDER_FACT.names.index("order_price")
    feed = [row[:price] + (Decimal(row[price]),) + row[price + 1:] for row in feed]
    empty = scan_sources(spark, tables("sf0.001"))
    sources = OrderSources(spark.createDataFrame(feed, ORDER_FACT), *(t.limit(0) for t in (empty.store_orders, empty.batch_plans, empty.batches)))
    until = datetime(2025, 11, 7, 9)
    found = {r["year_month"]: tuple(r)[1:] for r in publishing.restate_months(sources, scratch, until, NOW).collect()}
    assert found == {"2025-05": (1, 1, 0, 0, 0, False), "2025-06": (2, 1, 0, 1, 0, True), "2025-07": (1, 0, 0, 1, 0, True),
                     "2025-08": (0, 2, 2, 0, 0, True), "2025-09": (1, 1, 0, 0, 1, True)}
    out = Output(scratch, publishing.RESTATED_OUTPUT)
    expected = _rows(enrich.enrollment_detail(sources))
    assert _rows(read_current(spark, out, DETAIL)) == expected
    untouched = [m["generated_at"] for m in out.current(spark) if m["part"] == "2025-05"]
    publishing.restate_months(sources, scratch, until, NOW)  # repeated, as after a stop
    assert _rows(read_current(spark, out, DETAIL)) == expected
    assert [m["generated_at"] for m in out.current(spark) if m["part"] == "2025-05"] == untouched == [until.isoformat(sep=" ")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restatement_laws(spark, scratch, scale):
    sources = scan_sources(spark, tables(scale))
    report = publishing.restate_months(sources, scratch, datetime(2025, 9, 1), NOW)
    assert report.filter("after_rows <> before_rows + added - removed").isEmpty()
    stored = read_current(spark, Output(scratch, publishing.RESTATED_OUTPUT), DETAIL)
    assert _rows(stored) == _rows(enrich.enrollment_detail(sources))


def test_sql_reports_replace_their_output_unless_empty(spark, scratch):
    register_tables(spark, tables("sf0.01"))
    out = Output(scratch, "per_day")
    sql = "SELECT :report_date AS `the day`, count(*) AS n, NULL AS note FROM store_orders WHERE CAST(createdat AS DATE) = :report_date HAVING n > 0"
    day = date(2025, 11, 4)
    first = publishing.publish_sql_report(spark, sql, out, "Per day", NOW, "specific", specific=day).collect()
    assert [(r["the day"], r["note"]) for r in first] == [(day, None)] and first[0]["n"] > 0
    assert publishing.publish_sql_report(spark, sql, out, "Per day", NOW, "days_back", 9000).count() == 0
    assert [tuple(r) for r in read_current(spark, out).collect()] == [tuple(r) for r in first]
    manifest, = out.current(spark)
    assert (manifest["title"], manifest["label"], manifest["rows"]) == ("Per day", "2025-11-04", 1)
    with pytest.raises(ValueError):
        publishing.publish_sql_report(spark, sql, out, "Per day", NOW, "yesterday")
