"""A caller's SQL run for a resolved report date, and display layouts."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from enrollkit.config import EXPORT_LABELS, TABLE_LABELS
from enrollkit.functions.labels import report_layout
from enrollkit.operators import dashboard, usage
from enrollkit.plans import jobs
from enrollkit.sources.sql import dated_sql_report, register_tables
from enrollkit.sources.tables import read_table
from tests.conftest import tables

EXTRACT_SQL = """
SELECT glob_unique_id, batch_id, type_id, user_id, time_watched_in_sec_timestamp
FROM video_stats WHERE CAST(session_date AS DATE) = :report_date
"""


def test_dated_sql_binds_the_report_date(spark):
    register_tables(spark, tables("sf0.01"))
    now = datetime(2025, 6, 16, 8, 0)
    got = dated_sql_report(spark, EXTRACT_SQL, "days_back", now, days_back=1)
    expected = usage.day_extract(read_table(spark, tables("sf0.01"), "video_stats"), date(2025, 6, 15))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    with pytest.raises(ValueError):
        dated_sql_report(spark, EXTRACT_SQL, "last_week", now)


def test_report_layout_orders_and_labels_present_columns(spark):
    export = jobs.batch_summary_export(spark, tables("sf0.001"))
    laid = report_layout(export, EXPORT_LABELS)
    assert laid.columns == ["Batch Name", "Total Enrollments", "Exam Category", "Total Revenue (₹ Cr)",
                            "Primary Orders", "Upgrade Orders", "Leader"]
    assert laid.filter("`Batch Name` = 'TOTAL'").count() == 1
    table = report_layout(dashboard.batch_summary(jobs.filter_enrollments(spark, tables("sf0.001"))),
                          TABLE_LABELS)
    assert table.columns == ["Batch Name", "Exam Category", "Total Revenue (₹ Cr)", "Order Types", "Leader",
                             "Total Enrollments"]
    partial = report_layout(export.select("batch_name", "leader"), EXPORT_LABELS)
    assert partial.columns == ["Batch Name", "Leader"]
