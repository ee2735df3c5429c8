"""Publishing, exports and snapshots: written outputs read back exactly,
replacement and resume semantics, nothing deleted."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from enrollkit.operators import enrich, sizing
from enrollkit.functions.dates import resolve_report_date
from enrollkit.plans import publishing
from enrollkit.schema import DETAIL
from enrollkit.sinks import exports
from enrollkit.sinks.publish import Output, read_current
from enrollkit.sinks.snapshot import cached_snapshot
from enrollkit.sources.tables import scan_sources
from tests.conftest import tables

NOW = datetime(2025, 11, 7, 9, 0, 0)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _odd_detail(spark):
    # Invented rows with text that CSV and JSON must carry unchanged.
    texts = ['comma, inside', 'quote " inside', 'line\nbreak', '  padded  ', '', None, 'हिंदी पाठ']
    rows = []
    for i, t in enumerate(texts):
        rows.append((f"o{i}", t, t, date(2025, 3, 1 + i), t, Decimal("1234.50"), None, t, None,
                     Decimal("0.00"), "NEET", "PRIMARY", None, None, Decimal("199.00") if i % 2 else None,
                     "OWNER_D", "BATCH"))
    return spark.createDataFrame(rows, DETAIL)


def test_csv_export_round_trip(spark, scratch):
    detail = _odd_detail(spark)
    path = exports.export_csv(detail, scratch, "full_data", NOW, max_records_per_file=2)
    assert os.path.basename(path).startswith("full_data_20251107_090000")
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) >= 3
    assert _rows(exports.read_csv_export(spark, path, DETAIL)) == _rows(detail)


def test_empty_export_writes_nothing(spark, scratch):
    empty = spark.createDataFrame([], DETAIL)
    assert exports.export_csv(empty, scratch, "x", NOW, skip_empty=True) is None
    assert os.listdir(scratch) == []


def test_json_snapshot_round_trip(spark, scratch):
    detail = _odd_detail(spark)
    path = exports.write_json_snapshot(detail, scratch, NOW)
    first = open(os.path.join(path, [f for f in os.listdir(path) if f.endswith(".json")][0])).readline()
    assert '"converteddate":"2025-03-0' in first
    assert _rows(exports.read_json_snapshot(spark, path, DETAIL)) == _rows(detail)


def test_monthly_publish_replaces_only_months_present(spark, scratch):
    detail = enrich.enrollment_detail(scan_sources(spark, tables("sf0.01")))
    first = publishing.publish_monthly_detail(detail, scratch, NOW).collect()
    months = {r["year_month"]: r["rows"] for r in first}
    assert first[-1]["running_rows"] == first[-1]["total_rows"] == sum(months.values())
    march = detail.filter(F.date_format("converteddate", "yyyy-MM") == "2025-03").limit(5)
    publishing.publish_monthly_detail(march, scratch, NOW + timedelta(days=1))
    current = {m["part"]: m["rows"] for m in Output(scratch, publishing.MONTHLY_OUTPUT).current(spark)}
    assert current["2025-03"] == 5
    assert {k: v for k, v in current.items() if k != "2025-03"} == \
        {k: v for k, v in months.items() if k != "2025-03"}
    written = read_current(spark, Output(scratch, publishing.MONTHLY_OUTPUT), DETAIL)
    assert "year_month" not in written.columns
    assert written.count() == sum(months.values()) - months["2025-03"] + 5


def test_dated_publish_keeps_old_output_when_empty(spark, scratch):
    detail = enrich.enrollment_detail(scan_sources(spark, tables("sf0.001")))
    row = publishing.publish_dated_detail(detail, scratch, date(2025, 11, 7), NOW).first()
    n = detail.count()
    assert (row["rows"], row["columns"], row["cells"]) == (n, 17, (n + 6) * 17)
    empty = detail.filter(F.lit(False))
    row = publishing.publish_dated_detail(empty, scratch, date(2025, 11, 8), NOW + timedelta(days=1)).first()
    assert row["rows"] == 0
    out = Output(scratch, publishing.DETAIL_OUTPUT)
    assert len(out.current(spark)) == 1 and out.current(spark)[0]["label"] == "2025-11-07"
    assert read_current(spark, out, DETAIL).count() == n


def test_cell_budget_matches_worked_example(spark):
    df = spark.createDataFrame([(2_004_530,)], "rows bigint")
    cells, over = sizing.cell_budget(F.col("rows"), 17)
    assert tuple(df.select(cells, over).first()) == (34_077_112, 24_077_112)


def test_report_date_modes():
    assert resolve_report_date("today", NOW) == date(2025, 11, 7)
    assert resolve_report_date("days_back", NOW, 3) == date(2025, 11, 4)
    assert resolve_report_date("specific", NOW, specific=date(2025, 1, 2)) == date(2025, 1, 2)
    with pytest.raises(ValueError):
        resolve_report_date("yesterday", NOW)


def test_summary_publish_reads_back_in_order(spark, scratch):
    summary = enrich.enrollment_summary_report(scan_sources(spark, tables("sf0.001")))
    row = publishing.publish_summary(summary, scratch, NOW).first()
    total = summary.agg(F.sum("total_orders")).first()[0]
    assert (row["rows"], row["total_orders"]) == (summary.count(), total)
    manifest = Output(scratch, publishing.SUMMARY_OUTPUT).current(spark)[0]
    assert manifest["total_orders"] == total and manifest["title"] == "Enrollment Summary"
    back = read_current(spark, Output(scratch, publishing.SUMMARY_OUTPUT), summary.schema)
    assert _rows(back) == _rows(summary)


def test_daily_refresh_resumes_without_rewriting(spark, scratch):
    sources = scan_sources(spark, tables("sf0.001"))
    whole = {tuple(r) for r in publishing.daily_refresh(sources, f"{scratch}/a", NOW).collect()}
    # A run stopped after its detail snapshot and dated detail, then restarted.
    root = f"{scratch}/b"
    run_id = publishing._open_run(spark, root, date(2025, 11, 7))
    detail = publishing._snapshot_detail(sources, root, run_id, NOW, enrich.ReportConfig())
    publishing.publish_dated_detail(detail, root, date(2025, 11, 7), NOW, run_id)
    later = NOW + timedelta(hours=3)
    resumed = {tuple(r) for r in publishing.daily_refresh(sources, root, later).collect()}
    assert resumed == whole
    assert len(Output(root, publishing.DETAIL_OUTPUT).committed(spark, run_id)) == 1
    publishing.daily_refresh(sources, root, later)  # nothing is open now: a run of its own
    assert len(Output(root, publishing.DETAIL_OUTPUT).manifest_rows(spark)) == 2
    months = sum(n for name, n in whole if name.startswith("month "))
    assert months == dict(whole)["detail"]


def test_snapshot_is_reused_while_fresh(spark, scratch):
    out = Output(scratch, "snap")
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "n int")

    schema = spark.createDataFrame([], "n int").schema
    first = cached_snapshot(spark, build, out, schema, now=NOW)
    calls.clear()
    assert first.first()[0] == 1
    again = cached_snapshot(spark, build, out, first.schema, now=NOW + timedelta(seconds=299))
    assert again.first()[0] == 1 and not calls
    forced = cached_snapshot(spark, build, out, first.schema, now=NOW + timedelta(seconds=10), force=True)
    assert forced.first()[0] == 1 and calls == [1]
    stale = cached_snapshot(spark, build, out, first.schema, now=NOW + timedelta(seconds=700))
    assert stale.first()[0] == 2


def test_empty_or_failed_build_is_not_stored(spark, scratch):
    out = Output(scratch, "snap")
    schema = "n int"
    empty = cached_snapshot(spark, lambda: spark.createDataFrame([], schema), out,
                            spark.createDataFrame([], schema).schema, now=NOW)
    assert empty.count() == 0 and out.current(spark) == []
    good = cached_snapshot(spark, lambda: spark.createDataFrame([(5,)], schema), out, empty.schema, now=NOW)
    assert good.first()[0] == 5

    def failing():
        raise RuntimeError("source unavailable")

    served = cached_snapshot(spark, failing, out, empty.schema, now=NOW + timedelta(hours=1))
    assert served.first()[0] == 5


def test_publishing_refuses_repeated_batch_ids(spark):
    from enrollkit.sources.tables import OrderSources
    sources = scan_sources(spark, tables("sf0.001"))
    doubled = OrderSources(sources.order_fact, sources.store_orders, sources.batch_plans,
                           sources.batches.unionByName(sources.batches.limit(1)))
    with pytest.raises(ValueError):
        publishing.require_unique_batches(doubled)
    publishing.require_unique_batches(sources)


def test_current_orders_takes_in_a_grown_feed(spark, scratch):
    from enrollkit.plans import jobs
    from tests.conftest import tables

    feed = spark.read.parquet(f"{tables('sf0.001')}/order_fact.parquet").dropDuplicates(["orderid"])
    few = feed.orderBy("orderid").limit(20)
    few.write.parquet(f"{scratch}/order_fact.parquet")
    assert jobs.current_orders(spark, scratch).count() == 20
    feed.join(few.select("orderid"), "orderid", "left_anti").select(feed.columns).write.mode("append").parquet(f"{scratch}/order_fact.parquet")
    assert jobs.current_orders(spark, scratch).count() == feed.count()
    assert jobs.current_orders(spark, scratch).count() == feed.count()


@pytest.mark.parametrize("shift", [timedelta(0), timedelta(days=-1)])
def test_what_is_published_last_is_current(spark, scratch, shift):
    """Whatever generation time the caller states."""
    detail = enrich.enrollment_detail(scan_sources(spark, tables("sf0.001")))
    for rows, now in ((9, NOW), (4, NOW + shift)):
        some = detail.limit(rows)
        assert publishing.publish_dated_detail(some, scratch, date(2025, 11, 7), now).first()["rows"] == rows
        assert read_current(spark, Output(scratch, publishing.DETAIL_OUTPUT), DETAIL).count() == rows
        publishing.publish_monthly_detail(some.withColumn("converteddate", F.lit(date(2025, 3, 1))), scratch, now)
        assert read_current(spark, Output(scratch, publishing.MONTHLY_OUTPUT), DETAIL).count() == rows
        summary = enrich.enrollment_summary(some)
        assert publishing.publish_summary(summary, scratch, now).first()["total_orders"] == rows
