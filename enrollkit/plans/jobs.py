"""Runnable jobs: each takes a session and the folder holding the source tables
and returns the job's result as a DataFrame.

These are the packaged report queries with their default parameters (no
dashboard filter, report date 2025-06-15 for the usage reports, the current
time as the clock). Each composes the operators of ``enrollkit.operators``;
the operator functions take the parameters for other settings.

Jobs that publish or export write under ``output_root(spark)``, in a folder per
source location, and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib
import re
from datetime import date, datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.config import EXPORT_LABELS, FilterState, ReportConfig
from enrollkit.functions.labels import report_layout
from enrollkit.operators import (analysis, buyers, chains, dashboard, enrich, metrics_panel, orders,
                                 profile, quality, usage)
from enrollkit.functions.dates import resolve_report_date
from enrollkit.plans import publishing
from enrollkit.schema import DETAIL, LOADED_DETAIL
from enrollkit.session import output_root
from enrollkit.sinks import exports
from enrollkit.sinks.publish import Output, publish, read_current
from enrollkit.sinks.snapshot import cached_snapshot
from enrollkit.sources.report_grid import load_enrollments as load_tabs
from enrollkit.sources.report_grid import tab_import_report as import_report
from enrollkit.sources.report_grid import tab_records
from enrollkit.sources.sql import register_tables
from enrollkit.sources.tables import read_table, scan_sources

USAGE_DAY = date(2025, 6, 15)
LAST_PUBLISHED = datetime(2025, 11, 7, 9)
ADDON_DAY = date(2025, 11, 4)
ADDON_PURCHASES = """
SELECT product_title, quantity, count(*) AS total
FROM store_orders WHERE CAST(createdat AS DATE) = :report_date
GROUP BY product_title, quantity
"""


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _root(spark: SparkSession, location: str) -> str:
    """Output folder for one source location."""
    tail = re.sub(r"[^A-Za-z0-9_.-]+", "_", location.rstrip("/").split("/")[-1])
    digest = hashlib.sha1(location.encode()).hexdigest()[:8]
    return f"{output_root(spark)}/{tail}-{digest}"


def _exports(spark: SparkSession, location: str) -> str:
    return f"{_root(spark, location)}/exports"


def _exported(result: DataFrame, spark: SparkSession, location: str, name: str,
              skip_empty: bool = False) -> DataFrame:
    """Export a small aggregated result as CSV and return it. The result is kept
    in memory (spilling to disk) so the export and the caller share one computation."""
    result = result.persist(StorageLevel.MEMORY_AND_DISK)
    exports.export_csv(result, _exports(spark, location), name, _now(), skip_empty=skip_empty)
    return result


# Orders ---------------------------------------------------------------------

def current_orders(spark: SparkSession, location: str) -> DataFrame:
    """Merge the order feed into the stored current-orders table and return the table.

    An order's row is replaced only by a newer version, so feeds may come again or in any order."""
    out = Output(_root(spark, location), "current_orders")
    return publishing.merge_orders(read_table(spark, location, "order_fact"), out, _now())


def qualifying_orders(spark: SparkSession, location: str) -> DataFrame:
    """Current orders that pass the report's eligibility tests."""
    cur = orders.current_orders(read_table(spark, location, "order_fact"))
    return orders.qualifying_orders(cur, ReportConfig())


def exam_category_mapping(spark: SparkSession, location: str) -> DataFrame:
    """Normalised exam category and owner of every current order."""
    cur = orders.current_orders(read_table(spark, location, "order_fact"))
    return orders.exam_category_mapping(cur, ReportConfig())


def unmapped_categories(spark: SparkSession, location: str) -> DataFrame:
    """Exam categories of qualifying orders that no owner covers."""
    return analysis.unmapped_categories(orders.current_orders(read_table(spark, location, "order_fact")))


def owner_monthly_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Orders, upgrades and revenue per month, owner and exam category."""
    return analysis.owner_monthly_revenue(orders.current_orders(read_table(spark, location, "order_fact")))


def upgrade_chain_roots(spark: SparkSession, location: str) -> DataFrame:
    """Root purchase of every upgrade chain."""
    return chains.upgrade_chain_roots(orders.current_orders(read_table(spark, location, "order_fact")))


def late_order_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Late and revised order rows per month of order time."""
    return quality.late_order_arrivals(read_table(spark, location, "order_fact"))


def source_validation(spark: SparkSession, location: str) -> DataFrame:
    """Rows of the order sources that break the enrichment's assumptions."""
    sources = scan_sources(spark, location)
    return quality.source_validation(sources, orders.current_orders(sources.order_fact))


def report_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Consistency checks between the detail, its summary and its months."""
    detail = _detail(spark, location)
    return quality.report_reconciliation(detail, enrich.enrollment_summary(detail))


def addon_totals(spark: SparkSession, location: str) -> DataFrame:
    """Add-on store spend per parent order."""
    return enrich.addon_totals(read_table(spark, location, "store_orders"))


def plan_eligibility(spark: SparkSession, location: str) -> DataFrame:
    """Active plan slots and eligibility label per batch."""
    return enrich.plan_eligibility(read_table(spark, location, "batch_plans"),
                                   read_table(spark, location, "batches"))


# Enrollment report ----------------------------------------------------------

def _detail(spark: SparkSession, location: str) -> DataFrame:
    return enrich.enrollment_detail(scan_sources(spark, location), ReportConfig())


def enrollment_detail(spark: SparkSession, location: str) -> DataFrame:
    """Build the 17-column detail, store it as a table and return the stored rows."""
    sources = scan_sources(spark, location)
    publishing.require_unique_batches(sources)
    out = Output(_root(spark, location), "enrollment_detail_table")
    publish(enrich.enrollment_detail(sources, ReportConfig()), out, title="Enrollment Detail",
            label="all", now=_now())
    return read_current(spark, out, DETAIL)


def enrollment_summary_report(spark: SparkSession, location: str) -> DataFrame:
    """The flagship enrollment summary, sorted."""
    return enrich.enrollment_summary_report(scan_sources(spark, location), ReportConfig())


def category_revision_impact(spark: SparkSession, location: str) -> DataFrame:
    """Daily detail rows and revenue at current versus first order versions."""
    sources = scan_sources(spark, location)
    cfg = ReportConfig()
    args = (sources.store_orders, sources.batch_plans, sources.batches, cfg)
    classified = orders.with_exam_category(sources.order_fact, cfg).drop("financeexamcategory", "exam")
    versions = orders.first_and_current_versions(classified)
    current = enrich.detail_from_orders(versions.filter("is_current").drop("is_first", "is_current"), *args)
    first = enrich.detail_from_orders(versions.filter("is_first").drop("is_first", "is_current"), *args)
    return analysis.category_revision_impact(current, first)


def upgrade_share_by_exam(spark: SparkSession, location: str) -> DataFrame:
    """Primary and upgrade enrollments and the upgrade share per month and exam category."""
    return analysis.upgrade_share_by_exam(_detail(spark, location))


def addon_attach_rate_by_batch(spark: SparkSession, location: str) -> DataFrame:
    """Per batch name, enrollments with add-ons, attach rate and add-on spend against course revenue."""
    return analysis.addon_attach_rate_by_batch(_detail(spark, location))


def coupon_usage(spark: SparkSession, location: str) -> DataFrame:
    """Per coupon code (case and padding merged), enrollments, discount, revenue and coupon ids."""
    return analysis.coupon_usage(_detail(spark, location))


def enrollment_lead_days(spark: SparkSession, location: str) -> DataFrame:
    """Per batch name, enrollments before the start, in the first week, later, or with no start date."""
    return analysis.enrollment_lead_days(_detail(spark, location))


def tier_mix_by_batch(spark: SparkSession, location: str) -> DataFrame:
    """Per batch name and purchased tier, enrollments, revenue and the tier's share of the batch."""
    return analysis.tier_mix_by_batch(_detail(spark, location))


def labeled_daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Daily enrollments and revenue with display labels (date texts, month key, crore text)."""
    return analysis.labeled_daily_revenue(_detail(spark, location))


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Per exam category, exact order count and approximate median, p90 and p99 order value."""
    return analysis.approx_order_value_quantiles(_detail(spark, location))


def detail_preview(spark: SparkSession, location: str) -> DataFrame:
    """The newest 50 detail rows, for a quick look."""
    return dashboard.detail_preview(_detail(spark, location))


def batch_engagement(spark: SparkSession, location: str) -> DataFrame:
    """Enrollments and revenue per batch beside its viewers and watch time."""
    clean, _ = usage.clean_video_stats(read_table(spark, location, "video_stats"))
    return analysis.batch_engagement(_detail(spark, location), clean)


def plan_price_realisation(spark: SparkSession, location: str) -> DataFrame:
    """Listed plan price beside the mean realised order value and discount, per batch and tier."""
    sources = scan_sources(spark, location)
    return analysis.plan_price_realisation(enrich.enrollment_detail(sources), sources.batch_plans, sources.batches)


def buyer_retention(spark: SparkSession, location: str) -> DataFrame:
    """How many buyers still watch in each week after their first enrollment, per month of it."""
    return buyers.buyer_retention(_detail(spark, location), read_table(spark, location, "order_buyers"),
                                  _clean_views(spark, location))


def viewer_conversion(spark: SparkSession, location: str) -> DataFrame:
    """How many viewers went on to enroll, per month of their first viewing."""
    return buyers.viewer_conversion(_detail(spark, location), read_table(spark, location, "order_buyers"),
                                    _clean_views(spark, location))


# Publishing -----------------------------------------------------------------

def month_restatement(spark: SparkSession, location: str, published: datetime = LAST_PUBLISHED) -> DataFrame:
    """Republish only the months of the detail that orders changed since the last publication; returns the changes per month."""
    sources = scan_sources(spark, location)
    publishing.require_unique_batches(sources)
    return publishing.restate_months(sources, _root(spark, location), published, _now())


def dated_sql_report(spark: SparkSession, location: str, sql: str = ADDON_PURCHASES, name: str = "addon_purchases",
                     mode: str = "specific", days_back: int = 1, specific: date = ADDON_DAY) -> DataFrame:
    """Run SQL over the source tables for a report date and publish its rows as the output ``name``.

    By default it counts the add-on purchases of one date per product and quantity. Rows are returned
    sorted by their last column, largest first, then by the others."""
    register_tables(spark, location)
    rows = publishing.publish_sql_report(spark, sql, Output(_root(spark, location), f"reports/{name}"), name, _now(),
                                         mode, days_back, specific)
    *keys, measure = rows.columns
    return rows.orderBy(F.col(measure).desc_nulls_last(), *[F.col(key).asc_nulls_last() for key in keys])



def summary_report_publish(spark: SparkSession, location: str) -> DataFrame:
    """Publish the sorted summary as a fully replaced output with a manifest; returns rows and orders written."""
    sources = scan_sources(spark, location)
    publishing.require_unique_batches(sources)
    summary = enrich.enrollment_summary_report(sources, ReportConfig())
    return publishing.publish_summary(summary, _root(spark, location), _now())


def monthly_detail_publish(spark: SparkSession, location: str) -> DataFrame:
    """Publish the detail split by month, replacing only months present; returns per-month sizes and running totals."""
    sources = scan_sources(spark, location)
    publishing.require_unique_batches(sources)
    return publishing.publish_monthly_detail(enrich.enrollment_detail(sources, ReportConfig()),
                                             _root(spark, location), _now())


def dated_detail_publish(spark: SparkSession, location: str) -> DataFrame:
    """Publish the detail labelled with today's report date unless empty; returns its size against the cell limit."""
    now = _now()
    sources = scan_sources(spark, location)
    publishing.require_unique_batches(sources)
    report_date = resolve_report_date("today", now)
    return publishing.publish_dated_detail(enrich.enrollment_detail(sources), _root(spark, location),
                                           report_date, now)


def daily_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Dated detail, monthly detail and summary from one read of the sources, resumable; returns rows per output."""
    return publishing.daily_refresh(scan_sources(spark, location), _root(spark, location), _now())


def video_day_extract(spark: SparkSession, location: str) -> DataFrame:
    """Publish one report date's viewing records as a replaced output; returns the published rows."""
    return publishing.publish_video_day(read_table(spark, location, "video_stats"),
                                        _root(spark, location), _usage_day(), _now())


# Dashboard ------------------------------------------------------------------

def _filtered(spark: SparkSession, location: str, state: FilterState = FilterState()) -> DataFrame:
    return dashboard.filter_enrollments(_detail(spark, location), state)


def filter_enrollments(spark: SparkSession, location: str) -> DataFrame:
    """Detail rows kept by the default filter state (no bounds, empty lists: every row)."""
    return _filtered(spark, location)


def kpi_cards(spark: SparkSession, location: str) -> DataFrame:
    """Headline cards: enrollments, trailing-week enrollments and revenue in crores."""
    return dashboard.kpi_cards(_filtered(spark, location))


def top_batches(spark: SparkSession, location: str) -> DataFrame:
    """The 15 batch names with most enrollments, ranked."""
    return dashboard.top_batches(_filtered(spark, location))


def daily_enrollment(spark: SparkSession, location: str) -> DataFrame:
    """Enrollments per date of the trailing week; exported as CSV when not empty."""
    return _exported(dashboard.daily_enrollment(_filtered(spark, location)), spark, location,
                     "last_7_days", skip_empty=True)


def daily_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Revenue in crores per date of the trailing week; exported as CSV when not empty."""
    return _exported(dashboard.daily_revenue(_filtered(spark, location)), spark, location,
                     "revenue_trend", skip_empty=True)


def daily_enrollment_by_batch(spark: SparkSession, location: str) -> DataFrame:
    """Enrollments per date and batch name over the trailing week."""
    return dashboard.daily_enrollment_by_batch(_filtered(spark, location))


def exam_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Enrollments and share per exam category; exported as CSV when not empty."""
    return _exported(dashboard.exam_distribution(_filtered(spark, location)), spark, location,
                     "exam_distribution", skip_empty=True)


def eligibility_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Enrollments and share per batch eligibility label."""
    return dashboard.eligibility_distribution(_filtered(spark, location))


def average_order_value(spark: SparkSession, location: str) -> DataFrame:
    """Enrollments and mean order value of the filtered rows."""
    return dashboard.average_order_value(_filtered(spark, location))


def top_exams_by_revenue(spark: SparkSession, location: str) -> DataFrame:
    """The 10 exam categories with most revenue in crores, ranked."""
    return dashboard.top_exams_by_revenue(_filtered(spark, location))


def revenue_by_exam(spark: SparkSession, location: str) -> DataFrame:
    """Revenue in crores for every exam category, largest first; exported as CSV when not empty."""
    return _exported(dashboard.revenue_by_exam(_filtered(spark, location)), spark, location,
                     "revenue_by_exam", skip_empty=True)


def enrollment_by_batch(spark: SparkSession, location: str) -> DataFrame:
    """Enrollments for every batch name, largest first; exported as CSV."""
    return _exported(dashboard.enrollment_by_batch(_filtered(spark, location)), spark, location,
                     "overall_enrollment")


def batch_summary(spark: SparkSession, location: str) -> DataFrame:
    """Dashboard batch table: first exam, revenue, order mix, first leader and enrollments per batch."""
    return dashboard.batch_summary(_filtered(spark, location))


def summary_totals(spark: SparkSession, location: str) -> DataFrame:
    """Footer of the batch table: enrollments, revenue in crores and number of batches."""
    return dashboard.summary_totals(_filtered(spark, location))


def batch_summary_export(spark: SparkSession, location: str) -> DataFrame:
    """Per-batch export table; the CSV export carries the display labels."""
    result = dashboard.batch_summary_export(_filtered(spark, location)).persist(StorageLevel.MEMORY_AND_DISK)
    exports.export_csv(report_layout(result, EXPORT_LABELS), _exports(spark, location), "batch_summary", _now())
    return result


def facet_values(spark: SparkSession, location: str) -> DataFrame:
    """Batch-name options (no search term)."""
    return dashboard.facet_values(_detail(spark, location), "name", "")


def dashboard_metrics(spark: SparkSession, location: str) -> DataFrame:
    """All seven dashboard panels for the default filter, in long format."""
    return metrics_panel.dashboard_metrics(_detail(spark, location), FilterState())


def json_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Filtered rows saved as JSON lines and read back."""
    path = exports.write_json_snapshot(_filtered(spark, location), _exports(spark, location), _now())
    return exports.read_json_snapshot(spark, path, DETAIL)


def export_full_data(spark: SparkSession, location: str) -> DataFrame:
    """Every filtered row exported as CSV, read back and typed again."""
    path = exports.export_csv(_filtered(spark, location), _exports(spark, location), "full_data", _now())
    return exports.read_csv_export(spark, path, DETAIL)


# Report tabs ----------------------------------------------------------------

def load_enrollments(spark: SparkSession, location: str) -> DataFrame:
    """Exported report tabs loaded into the typed 17-column table."""
    return load_tabs(read_table(spark, location, "report_lines")).rows


def tab_import_report(spark: SparkSession, location: str, wanted: list[str] | None = None) -> DataFrame:
    """Import report tabs (by default all) into one stored table and report per tab what was kept and dropped.

    The table ``imported_tabs`` is split by outcome: ``outcome=loaded`` holds the enrollments of all tabs, the
    other parts the dropped records with their tab and line number."""
    lines = read_table(spark, location, "report_lines")
    if wanted is not None:
        lines = lines.filter(F.col("sheet").isin(wanted))
    out = Output(_root(spark, location), "imported_tabs")
    records = tab_records(lines.select("sheet", F.col("line_no").alias("pos"), "line"))
    manifest = publish(records, out, title="Imported tabs", label="all", now=_now(), partition_by=["outcome"])
    stored = spark.read.schema(records.schema).parquet(manifest["data_path"])
    return import_report(stored, lines, wanted)


def report_header_detection(spark: SparkSession, location: str) -> DataFrame:
    """Header line, its text and the number of data lines of every report tab."""
    from enrollkit.sources.report_grid import report_header_detection as detect
    return detect(read_table(spark, location, "report_lines"))


def dataset_profile(spark: SparkSession, location: str) -> DataFrame:
    """Rows, first and last date, distinct batches and exams of the loaded tabs."""
    return profile.dataset_profile(load_enrollments(spark, location))


def cardinality_profile(spark: SparkSession, location: str) -> DataFrame:
    """Distinct-value counts and low-cardinality flags of nine loaded columns."""
    return profile.cardinality_profile(load_enrollments(spark, location))


def cached_enrollment_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """The cleaned tab table, served from a snapshot younger than 300 seconds."""
    out = Output(_root(spark, location), "enrollment_snapshot")
    return cached_snapshot(spark, lambda: load_enrollments(spark, location), out, LOADED_DETAIL,
                           now=_now())


# Usage ----------------------------------------------------------------------

def clean_video_stats(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate viewing records; store clean and quarantined records; return the clean ones."""
    clean, quarantined = usage.clean_video_stats(read_table(spark, location, "video_stats"))
    root, now = _root(spark, location), _now()
    publish(quarantined, Output(root, "video_stats_quarantine"), title="quarantine", label="all", now=now)
    out = Output(root, "video_stats_clean")
    publish(clean, out, title="clean video stats", label="all", now=now)
    return read_current(spark, out, clean.schema)


def _clean_views(spark: SparkSession, location: str) -> DataFrame:
    return usage.clean_video_stats(read_table(spark, location, "video_stats"))[0]


def batch_viewing_by_week(spark: SparkSession, location: str) -> DataFrame:
    """Viewers and watch time per batch and week since the batch started."""
    return usage.batch_viewing_by_week(_clean_views(spark, location), read_table(spark, location, "batches"))


def daily_usage_series(spark: SparkSession, location: str) -> DataFrame:
    """Records, distinct viewers and watch time per date of clean viewing records."""
    return usage.daily_usage_series(_clean_views(spark, location))


def batch_watch_time(spark: SparkSession, location: str) -> DataFrame:
    """Viewers, records, watch time and first/last session per batch of clean viewing records."""
    return usage.batch_watch_time(_clean_views(spark, location))


def platform_daily_sessions(spark: SparkSession, location: str) -> DataFrame:
    """App sessions, users and session seconds per date and normalised platform."""
    return usage.platform_daily_sessions(read_table(spark, location, "user_activity"))


def daily_active_viewers(spark: SparkSession, location: str) -> DataFrame:
    """Per date, app users, viewers and users who did both."""
    return usage.daily_active_viewers(read_table(spark, location, "user_activity"),
                                      read_table(spark, location, "video_stats"))


def _usage_day(mode: str = "specific", days_back: int = 1) -> date:
    """The usage report date: today, N days back or the default date."""
    return resolve_report_date(mode, _now(), days_back, USAGE_DAY)


def sessions_per_user(spark: SparkSession, location: str) -> DataFrame:
    """App sessions per user on the usage report date."""
    return usage.sessions_per_user(read_table(spark, location, "user_activity"), _usage_day())


def daily_usage_metrics(spark: SparkSession, location: str) -> DataFrame:
    """Distinct viewers and total watch time on the usage report date."""
    return usage.daily_usage_metrics(read_table(spark, location, "video_stats"), _usage_day())


def count_by_keys(spark: SparkSession, location: str) -> DataFrame:
    """Viewing records per batch and content type on the usage report date, largest first."""
    return usage.count_by_keys(read_table(spark, location, "video_stats"), _usage_day())


def approx_daily_distinct_viewers(spark: SparkSession, location: str) -> DataFrame:
    """Approximate distinct viewers per date (HyperLogLog++)."""
    return usage.approx_daily_distinct_viewers(read_table(spark, location, "video_stats"))


def approx_top_viewed_batches(spark: SparkSession, location: str) -> DataFrame:
    """Batches holding at least one percent of viewing records, with their counts."""
    return usage.approx_top_viewed_batches(read_table(spark, location, "video_stats"))
