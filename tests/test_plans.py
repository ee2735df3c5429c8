"""Plan-level checks: the salted join path gives the same rows as the broadcast
path, results do not depend on partitioning, no Python runs in the hot path, the
combined dashboard agrees with the single panels, and scans are pruned."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from enrollkit.config import FilterState, ReportConfig
from enrollkit.operators import dashboard, enrich, metrics_panel
from enrollkit.plans import jobs
from enrollkit.sources.tables import OrderSources, scan_sources
from tests.conftest import tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_salted_join_matches_broadcast_join(spark):
    sources = scan_sources(spark, tables("odd"))
    broadcast = enrich.enrollment_detail(sources, ReportConfig())
    salted_cfg = replace(ReportConfig(), broadcast_row_limit=0, join_salt_buckets=7)
    salted = enrich.enrollment_detail(sources, salted_cfg)
    assert "Generate" in _plan(salted) and "Generate" not in _plan(broadcast)
    assert _rows(salted) == _rows(broadcast)


def test_results_do_not_depend_on_partitioning(spark):
    sources = scan_sources(spark, tables("odd"))
    shuffled = OrderSources(sources.order_fact.repartition(13, "updatedat"), sources.store_orders.repartition(5),
                            sources.batch_plans.repartition(3), sources.batches.repartition(2))
    assert _rows(enrich.enrollment_summary_report(shuffled)) == _rows(enrich.enrollment_summary_report(sources))


@pytest.mark.parametrize("job", [jobs.enrollment_summary_report, jobs.dashboard_metrics,
                                 jobs.load_enrollments, jobs.daily_active_viewers, jobs.batch_summary])
def test_no_python_evaluation_in_plans(spark, job):
    plan = _plan(job(spark, tables("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_detail_runs_without_codegen_fallback(spark):
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        assert jobs.enrollment_summary_report(spark, tables("sf0.01")).count() > 0
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.enrollment_summary_report(spark, tables("sf0.001")))
    store_scan = [line for line in plan.splitlines() if "store_orders" in line][0]
    assert "product_title" not in store_scan and "quantity" not in store_scan
    usage_plan = _plan(jobs.sessions_per_user(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(session_date), GreaterThanOrEqual(session_date" in usage_plan


@pytest.mark.parametrize("state", [FilterState(), FilterState(exams=("NEET", "IIT-JEE")),
                                   FilterState(end=date(2025, 6, 30))])
def test_dashboard_panels_agree_with_single_queries(spark, state):
    detail = enrich.enrollment_detail(scan_sources(spark, tables("sf0.01")))
    long = metrics_panel.dashboard_metrics(detail, state)
    filtered = dashboard.filter_enrollments(detail, state)
    panel = {}
    for r in long.collect():
        panel.setdefault(r["panel"], []).append(r)
    cards = dashboard.kpi_cards(filtered, state.end).first()
    got_cards = {r["key"]: r for r in panel["cards"]}
    assert got_cards["total_enrollments"]["enrollments"] == cards["total_enrollments"]
    assert got_cards["last7_enrollments"]["enrollments"] == cards["last7_enrollments"]
    assert got_cards["revenue_cr"]["revenue_cr"] == pytest.approx(cards["revenue_cr"])
    top = [(r["name"], r["enrollments"], r["rank"]) for r in dashboard.top_batches(filtered).collect()]
    got_top = [(r["key"], r["enrollments"], r["position"])
               for r in sorted(panel["top_batches"], key=lambda r: r["position"])]
    assert got_top == sorted(top, key=lambda t: t[2])
    daily = [(r["converteddate"].isoformat(), r["enrollments"]) for r in dashboard.daily_enrollment(filtered, state.end).collect()]
    assert sorted((r["key"], r["enrollments"]) for r in panel.get("daily_enrollment", [])) == sorted(daily)
    table = dashboard.batch_summary(filtered).collect()
    got_table = sorted(panel.get("batch_table", []), key=lambda r: r["position"])
    assert [r["key"] for r in got_table] == [r["name"] for r in table]
    assert [r["text"].split(" | ")[0] or None for r in got_table] == [r["exam"] for r in table]
    footer = dashboard.summary_totals(filtered).first()
    assert panel["batch_table_footer"][0]["enrollments"] == footer["total_enrollments"]
    assert panel["batch_table_footer"][0]["text"] == f"{footer['batches']} batches"


@pytest.mark.parametrize("job,sql", [
    (jobs.enrollment_summary_report, "ENROLLMENT_SUMMARY_SQL"),
    (jobs.late_order_arrivals, "LATE_ORDER_ARRIVALS_SQL"),
    (jobs.sessions_per_user, "SESSIONS_PER_USER_SQL"),
])
def test_results_do_not_depend_on_the_session_time_zone(spark, job, sql):
    from enrollkit.operators import analysis_sql, usage_sql
    from tests.oracle import assert_same
    text = next(getattr(m, sql) for m in (analysis_sql, usage_sql) if hasattr(m, sql))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same(job(spark, tables("sf0.01")), tables("sf0.01"), text)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job", [jobs.kpi_cards, jobs.daily_enrollment, jobs.daily_revenue, jobs.daily_enrollment_by_batch])
def test_trailing_week_scans_the_orders_once(spark, job):
    detail = enrich.enrollment_detail(scan_sources(spark, tables("sf0.001")))
    report = getattr(dashboard, job.__name__)(detail)
    plan = _plan(report)
    # Counts per date and batch are stored first, so the report itself reads no orders at all.
    assert plan.count("order_fact.parquet") == (0 if job is jobs.daily_enrollment_by_batch else 1)
