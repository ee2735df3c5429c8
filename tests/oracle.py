"""Running reference SQL in DuckDB and comparing it with a Spark result.

SQL for reports that build on the enrollment detail reads it from a view, filled by the
library; the detail itself is tested on orders made for it."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from dataclasses import replace
from functools import cache

import duckdb

from enrollkit.operators import enrich, orders
from enrollkit.sources.tables import scan_sources

SOURCE_TABLES = ("order_fact", "store_orders", "batches", "batch_plans", "video_stats",
                 "user_activity", "report_lines", "order_buyers")


@cache
def _view(spark, location: str, name: str):
    sources = scan_sources(spark, location)
    if name == "enrollment_detail":
        return enrich.enrollment_detail(sources).toArrow()
    if name == "earlier_detail":
        known = sources.order_fact.filter("updatedat <= timestamp_ntz'2025-11-07 09:00:00'")
        return enrich.enrollment_detail(replace(sources, order_fact=known)).toArrow()
    if name == "first_version_detail":
        first = orders.first_orders(sources.order_fact)
        return enrich.detail_from_orders(first, sources.store_orders, sources.batch_plans, sources.batches).toArrow()
    current = orders.current_orders(sources.order_fact).filter(orders.qualifying_predicate(enrich.ReportConfig()))
    return orders.with_exam_category(current).toArrow()


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = os.path.join(location, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 2)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_sql(location: str, sql: str, spark=None) -> tuple[list[str], list[tuple]]:
    con = duck(location)
    for name in ("enrollment_detail", "earlier_detail", "first_version_detail", "owned_orders"):
        if name in sql:
            con.register(name, _view(spark, location, name))
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def assert_same(df, location: str, sql: str, ordered: bool = False, places: int = 6):
    """Same columns (by name, in order), and the same rows as a multiset
    (or as a sequence when ``ordered``)."""
    cols, expected = rows_of_sql(location, sql, df.sparkSession)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of_spark(df)
    norm_got = [tuple(_norm(v, places) for v in r) for r in got]
    norm_exp = [tuple(_norm(v, places) for v in r) for r in expected]
    if ordered:
        assert norm_got == norm_exp
    else:
        missing = Counter(norm_exp) - Counter(norm_got)
        extra = Counter(norm_got) - Counter(norm_exp)
        assert not missing and not extra, (
            f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; "
            f"extra {list(extra.items())[:5]}")
