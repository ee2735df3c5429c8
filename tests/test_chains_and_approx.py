"""Upgrade chains against a plain-Python walk, and the approximate queries
against exact answers within their stated error bounds."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from enrollkit.operators import chains, orders_sql
from enrollkit.plans import jobs
from enrollkit.schema import ORDER_FACT
from tests.conftest import tables


def walk(links: dict[str, str | None]) -> dict[str, tuple]:
    """Follow each link one step at a time (the obvious single-machine way)."""
    out = {}
    for start, link in links.items():
        if link is None or link == "":
            continue
        seen, node, depth = {start}, start, 0
        while True:
            nxt = links[node] if node in links else None
            nxt = None if nxt == "" else nxt
            if nxt is None:
                out[start] = (node, depth, False, False)
                break
            if nxt not in links:
                out[start] = (node, depth, True, False)
                break
            if nxt in seen:
                out[start] = (None, None, False, True)
                break
            seen.add(nxt)
            node, depth = nxt, depth + 1
    return out


def _links_of(location):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_fact AS SELECT * FROM "
                f"read_parquet('{os.path.join(location, 'order_fact.parquet')}')")
    return dict(con.execute(f"SELECT orderid, upgradedfrom FROM ({orders_sql.CURRENT_ORDERS_SQL})").fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chain_roots_match_plain_walk(spark, scale):
    got = {r["orderid"]: (r["root_orderid"], r["depth"], r["broken"], r["cyclic"])
           for r in jobs.upgrade_chain_roots(spark, tables(scale)).collect()}
    assert got == walk(_links_of(tables(scale)))


def test_hand_built_chains(spark):
    links = {"a": None, "b": "a", "c": "b", "d": "c", "e": "missing", "f": "e",
             "x": "y", "y": "x", "s": "s", "t": "x", "u": ""}
    now = datetime(2025, 5, 1)
    rows = [(k, None, None, None, now, None, None, None, None, None, v, None, None,
             None, None, None, None, None, None, None, now) for k, v in links.items()]
    got = {r["orderid"]: (r["root_orderid"], r["depth"], r["broken"], r["cyclic"])
           for r in chains.upgrade_chain_roots(spark.createDataFrame(rows, ORDER_FACT)).collect()}
    assert got == walk(links)
    assert got["d"] == ("a", 3, False, False)
    assert got["e"] == ("e", 0, True, False) and got["f"] == ("e", 1, True, False)
    assert got["x"][3] and got["t"][3] and got["s"][3]
    assert "u" not in got and "a" not in got


def test_long_chain_resolves(spark):
    n = 300
    links = {f"o{i}": (f"o{i - 1}" if i else None) for i in range(n)}
    now = datetime(2025, 5, 1)
    rows = [(k, None, None, None, now, None, None, None, None, None, v, None, None,
             None, None, None, None, None, None, None, now) for k, v in links.items()]
    got = chains.upgrade_chain_roots(spark.createDataFrame(rows, ORDER_FACT))
    deepest = got.filter(F.col("orderid") == f"o{n - 1}").first()
    assert (deepest["root_orderid"], deepest["depth"]) == ("o0", n - 1)


def _exact(location, sql):
    con = duckdb.connect()
    for name in ("order_fact", "store_orders", "batches", "batch_plans", "video_stats"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(location, name + '.parquet')}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_viewers_within_five_percent(spark, scale):
    exact = dict(_exact(tables(scale), "SELECT CAST(session_date AS DATE), count(DISTINCT user_id) "
                                       "FROM video_stats WHERE session_date IS NOT NULL GROUP BY 1"))
    got = {r["date"]: r["viewers"] for r in jobs.approx_daily_distinct_viewers(spark, tables(scale)).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert got[day] >= 1 and abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_value_quantiles_within_rank_bound(spark, scale):
    values = {}
    for exam, amount in jobs.enrollment_detail(spark, tables(scale)).select("Exam_2", "net_amount").collect():
        values.setdefault(exam, []).append(amount)
    got = {r["Exam_2"]: r for r in jobs.approx_order_value_quantiles(spark, tables(scale)).collect()}
    assert set(got) == set(values)
    for exam, amounts in values.items():
        amounts.sort()
        n = len(amounts)
        assert got[exam]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == got[exam][col]]
            assert any(abs(r - target) <= 0.01 * n for r in ranks), (exam, col)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_viewed_batches_bounds(spark, scale):
    exact = dict(_exact(tables(scale), "SELECT batch_id, count(*) FROM video_stats GROUP BY 1"))
    total = sum(exact.values())
    got = {r["batch_id"]: r["records"] for r in jobs.approx_top_viewed_batches(spark, tables(scale)).collect()}
    assert {b for b, n in exact.items() if n >= 0.01 * total} <= set(got)
    for b, n in got.items():
        assert exact[b] >= 0.009 * total and abs(n - exact[b]) <= 0.001 * total


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(links=st.dictionaries(st.sampled_from([f"o{i}" for i in range(14)]),
                             st.one_of(st.none(), st.just(""),
                                       st.sampled_from([f"o{i}" for i in range(17)])),
                             min_size=1, max_size=14))
def test_random_link_graphs_match_plain_walk(spark, links):
    now = datetime(2025, 5, 1)
    rows = [(k, None, None, None, now, None, None, None, None, None, v, None, None,
             None, None, None, None, None, None, None, now) for k, v in links.items()]
    got = {r["orderid"]: (r["root_orderid"], r["depth"], r["broken"], r["cyclic"])
           for r in chains.upgrade_chain_roots(spark.createDataFrame(rows, ORDER_FACT)).collect()}
    assert got == walk(links)
