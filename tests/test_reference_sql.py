"""Every job that has reference SQL, compared with DuckDB on each table set."""

from __future__ import annotations

import pytest

from enrollkit.operators import analysis_sql, buyers_sql, dashboard_sql, orders_sql, usage_sql
from enrollkit.plans import jobs, publishing_sql
from enrollkit.streaming import jobs as streaming_jobs
from tests.conftest import tables
from tests.oracle import assert_same

UNORDERED = [
    (jobs.filter_enrollments, dashboard_sql.FILTER_ENROLLMENTS_SQL),
    (jobs.kpi_cards, dashboard_sql.KPI_CARDS_SQL),
    (jobs.daily_enrollment_by_batch, dashboard_sql.DAILY_ENROLLMENT_BY_BATCH_SQL),
    (jobs.average_order_value, dashboard_sql.AVERAGE_ORDER_VALUE_SQL),
    (jobs.summary_totals, dashboard_sql.SUMMARY_TOTALS_SQL),
    (jobs.upgrade_share_by_exam, analysis_sql.UPGRADE_SHARE_BY_EXAM_SQL),
    (jobs.addon_attach_rate_by_batch, analysis_sql.ADDON_ATTACH_RATE_BY_BATCH_SQL),
    (jobs.coupon_usage, analysis_sql.COUPON_USAGE_SQL),
    (jobs.enrollment_lead_days, analysis_sql.ENROLLMENT_LEAD_DAYS_SQL),
    (jobs.tier_mix_by_batch, analysis_sql.TIER_MIX_BY_BATCH_SQL),
    (jobs.labeled_daily_revenue, analysis_sql.LABELED_DAILY_REVENUE_SQL),
    (jobs.category_revision_impact, analysis_sql.CATEGORY_REVISION_IMPACT_SQL),
    (jobs.owner_monthly_revenue, analysis_sql.OWNER_MONTHLY_REVENUE_SQL),
    (jobs.late_order_arrivals, analysis_sql.LATE_ORDER_ARRIVALS_SQL),
    (jobs.source_validation, analysis_sql.SOURCE_VALIDATION_SQL),
    (jobs.report_reconciliation, analysis_sql.REPORT_RECONCILIATION_SQL),
    (jobs.batch_engagement, analysis_sql.BATCH_ENGAGEMENT_SQL),
    (jobs.plan_price_realisation, analysis_sql.PLAN_PRICE_REALISATION_SQL),
    (jobs.buyer_retention, buyers_sql.BUYER_RETENTION_SQL),
    (jobs.viewer_conversion, buyers_sql.VIEWER_CONVERSION_SQL),
    (jobs.month_restatement, publishing_sql.MONTH_RESTATEMENT_SQL),
    (jobs.clean_video_stats, usage_sql.CLEAN_VIDEO_STATS_SQL),
    (jobs.daily_usage_series, usage_sql.DAILY_USAGE_SERIES_SQL),
    (jobs.batch_watch_time, usage_sql.BATCH_WATCH_TIME_SQL),
    (jobs.batch_viewing_by_week, usage_sql.BATCH_VIEWING_BY_WEEK_SQL),
    (jobs.platform_daily_sessions, usage_sql.PLATFORM_DAILY_SESSIONS_SQL),
    (jobs.daily_active_viewers, usage_sql.DAILY_ACTIVE_VIEWERS_SQL),
    (jobs.sessions_per_user, usage_sql.SESSIONS_PER_USER_SQL),
    (jobs.daily_usage_metrics, usage_sql.DAILY_USAGE_METRICS_SQL),
    (jobs.video_day_extract, usage_sql.VIDEO_DAY_EXTRACT_SQL),
    (jobs.approx_top_viewed_batches, usage_sql.APPROX_TOP_VIEWED_BATCHES_SQL),
    (jobs.summary_report_publish, publishing_sql.SUMMARY_REPORT_PUBLISH_SQL),
    (jobs.monthly_detail_publish, publishing_sql.MONTHLY_DETAIL_PUBLISH_SQL),
    (jobs.daily_refresh, publishing_sql.DAILY_REFRESH_SQL),
    (jobs.json_snapshot, dashboard_sql.FILTER_ENROLLMENTS_SQL),
    (jobs.export_full_data, dashboard_sql.FILTER_ENROLLMENTS_SQL),
    (streaming_jobs.streaming_order_upsert, orders_sql.CURRENT_ORDERS_SQL),
    (streaming_jobs.streaming_daily_watch_time, usage_sql.DAILY_USAGE_SERIES_SQL),
    (streaming_jobs.streaming_enrollment_summary, analysis_sql.ENROLLMENT_SUMMARY_SQL),
]

ORDERED = [
    (jobs.top_batches, dashboard_sql.TOP_BATCHES_SQL),
    (jobs.daily_enrollment, dashboard_sql.DAILY_ENROLLMENT_SQL),
    (jobs.daily_revenue, dashboard_sql.DAILY_REVENUE_SQL),
    (jobs.exam_distribution, dashboard_sql.EXAM_DISTRIBUTION_SQL),
    (jobs.eligibility_distribution, dashboard_sql.ELIGIBILITY_DISTRIBUTION_SQL),
    (jobs.revenue_by_exam, dashboard_sql.REVENUE_BY_EXAM_SQL),
    (jobs.top_exams_by_revenue, dashboard_sql.TOP_EXAMS_BY_REVENUE_SQL),
    (jobs.enrollment_by_batch, dashboard_sql.ENROLLMENT_BY_BATCH_SQL),
    (jobs.batch_summary, dashboard_sql.BATCH_SUMMARY_SQL),
    (jobs.batch_summary_export, dashboard_sql.BATCH_SUMMARY_EXPORT_SQL),
    (jobs.facet_values, dashboard_sql.FACET_VALUES_SQL),
    (jobs.detail_preview, dashboard_sql.DETAIL_PREVIEW_SQL),
    (jobs.unmapped_categories, analysis_sql.UNMAPPED_CATEGORIES_SQL),
    (jobs.dated_sql_report, analysis_sql.ADDON_PURCHASES_SQL),
    (jobs.count_by_keys, usage_sql.COUNT_BY_KEYS_SQL),
]

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", UNORDERED, ids=[c[0].__name__ for c in UNORDERED])
def test_rows_match(spark, scale, job, sql):
    assert_same(job(spark, tables(scale)), tables(scale), sql)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", ORDERED, ids=[c[0].__name__ for c in ORDERED])
def test_rows_match_in_order(spark, scale, job, sql):
    assert_same(job(spark, tables(scale)), tables(scale), sql, ordered=True)
