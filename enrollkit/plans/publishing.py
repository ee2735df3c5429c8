"""Publishing the enrollment report: detail for a report date, detail by month,
summary, and the daily refresh that runs all three on one read of the sources.

Outputs are versioned (see ``enrollkit.sinks.publish``): a new version becomes
current only once completely written, nothing is deleted, and each output's
manifest carries the run id, so a restarted run skips what it already finished.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.config import ReportConfig
from enrollkit.functions.dates import resolve_report_date
from enrollkit.functions.labels import month_key
from enrollkit.operators import enrich, quality, restatement, usage
from enrollkit.operators.orders import current_orders
from enrollkit.operators.sizing import cell_budget, monthly_partition_sizes, monthly_running_total
from enrollkit.schema import DETAIL, DETAIL_COLUMNS, ORDER_FACT
from enrollkit.sinks.publish import Output, publish, publish_by_month, read_current, write_manifest
from enrollkit.sources.sql import dated_sql_report
from enrollkit.sources.tables import OrderSources

DETAIL_OUTPUT = "enrollment_detail"
MONTHLY_OUTPUT = "enrollment_detail_monthly"
SUMMARY_OUTPUT = "enrollment_summary"
VIDEO_OUTPUT = "video_day_extract"
RESTATED_OUTPUT = "enrollment_detail_restated"


def require_unique_batches(sources: OrderSources) -> None:
    """Stop when a batch id repeats: the plan join would multiply orders."""
    dupes = quality.duplicate_batch_ids(sources.batches)
    if dupes:
        raise ValueError(f"{dupes} duplicate batch id rows; refusing to publish the enrollment report")


def merge_orders(feed: DataFrame, out: Output, now: datetime) -> DataFrame:
    """Replaces ``out`` by the newest version of each order among its stored rows and those of
    ``feed``; returns the stored table."""
    spark, rows = feed.sparkSession, feed.select(*ORDER_FACT.names)
    stored = read_current(spark, out, ORDER_FACT)
    publish(current_orders(rows if stored is None else stored.union(rows)), out, title="Current orders", label="all", now=now)
    return read_current(spark, out, ORDER_FACT)


def publish_dated_detail(detail: DataFrame, root: str, report_date: date, now: datetime,
                         run_id: str = "") -> DataFrame:
    """Replace the detail output for a report date (the date only labels it);
    an empty detail writes nothing. Returns the size row: report_date, rows,
    columns, cells, over_limit."""
    spark = detail.sparkSession
    out = Output(root, DETAIL_OUTPUT)
    done = out.committed(spark, run_id) if run_id else []
    if not done:
        manifest = publish(detail, out, title="Enrollment Detail", label=report_date.isoformat(),
                           now=now, run_id=run_id, commit_if_empty=False)
        done = [manifest] if manifest else []
    if done:
        counted = spark.read.schema(DETAIL).parquet(done[0]["data_path"]).agg(F.count(F.lit(1)).alias("rows"))
    else:
        counted = spark.createDataFrame([(0,)], "rows bigint")
    cells, over = cell_budget(F.col("rows"), len(DETAIL_COLUMNS))
    return counted.select(F.lit(report_date).alias("report_date"), "rows",
                          F.lit(len(DETAIL_COLUMNS)).alias("columns"),
                          cells.alias("cells"), over.alias("over_limit"))


def publish_monthly_detail(detail: DataFrame, root: str, now: datetime, run_id: str = "") -> DataFrame:
    """Replace the months present in ``detail`` (others are kept) and return per
    month written: rows, cells, running rows in month order and the total."""
    spark = detail.sparkSession
    out = Output(root, MONTHLY_OUTPUT)
    manifests = out.committed(spark, run_id) if run_id else []
    if not manifests:
        monthly = detail.withColumn("year_month", month_key(F.col("converteddate")))
        manifests = publish_by_month(monthly, out, "year_month", title="Enrollment Detail",
                                     now=now, run_id=run_id)
    paths = [m["data_path"] for m in manifests]
    if not paths:
        return spark.createDataFrame([], "year_month string, rows bigint, cells bigint, "
                                         "running_rows bigint, total_rows bigint")
    written = spark.read.schema(DETAIL).parquet(*paths)
    sizes = monthly_partition_sizes(written, len(DETAIL_COLUMNS))
    return monthly_running_total(sizes).select("year_month", "rows", "cells", "running_rows",
                                                "total_rows")


def restate_months(sources: OrderSources, root: str, until: datetime, now: datetime,
                   cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Brings the monthly outputs published at ``until`` up to date by writing only the months
    that orders arriving or revised since then have changed. Returns what changed per month.

    The months of the earlier state are published first if none are stored yet. A month that
    has lost all its rows is replaced by an empty output. A run that was stopped can be
    repeated: it writes the same rows again.
    """
    spark, out = sources.order_fact.sparkSession, Output(root, RESTATED_OUTPUT)
    compared = Output(root, f"{RESTATED_OUTPUT}_states")
    publish(restatement.detail_before_and_after(sources, until, cfg), compared, title="Compared detail",
            label=until.isoformat(), now=now)
    states = read_current(spark, compared)
    report = restatement.month_restatement(states)
    title = "Enrollment Detail"
    if not out.current(spark):
        publish_by_month(states.filter("in_before").select(*DETAIL_COLUMNS, "year_month"), out, "year_month",
                         title=title, now=until)
    # One row per calendar month.
    changed = {row["year_month"]: row["after_rows"] for row in report.filter("restated").collect()}
    after = states.filter(F.col("in_after") & F.col("year_month").isin(list(changed)))
    if any(changed.values()):
        publish_by_month(after.select(*DETAIL_COLUMNS, "year_month"), out, "year_month", title=title, now=now)
    for month in [month for month, rows in changed.items() if not rows]:
        publish(spark.createDataFrame([], DETAIL), out, title=title, label=month, now=now, part=month)
    return report


def publish_sql_report(spark: SparkSession, sql: str, out: Output, title: str, now: datetime, mode: str = "today",
                       days_back: int = 1, specific: date | None = None) -> DataFrame:
    """Runs a caller's SQL for a report date (see ``dated_sql_report``) and replaces ``out`` with its
    rows, whatever their columns. Returns the published rows, in no particular order.

    Without rows nothing is written: the earlier output stays current, and the empty result is
    returned. Columns of untyped NULLs are stored as strings, as Parquet has no type for them.
    """
    report_date = resolve_report_date(mode, now, days_back, specific)
    found = dated_sql_report(spark, sql, mode, now, days_back, specific)
    untyped = {name: F.col(f"`{name}`").cast("string") for name, kind in found.dtypes if kind == "void"}
    found = found.withColumns(untyped) if untyped else found
    manifest = publish(found, out, title=title, label=report_date.isoformat(), now=now, commit_if_empty=False)
    return spark.read.schema(found.schema).parquet(manifest["data_path"]) if manifest else spark.createDataFrame([], found.schema)


def publish_summary(summary: DataFrame, root: str, now: datetime, run_id: str = "") -> DataFrame:
    """Replace the summary output (even when empty) with its manifest; returns
    rows written and the sum of their total_orders."""
    spark = summary.sparkSession
    out = Output(root, SUMMARY_OUTPUT)
    if not (run_id and out.committed(spark, run_id)):
        publish(summary, out, title="Enrollment Summary", label="summary", now=now, run_id=run_id)
    written = read_current(spark, out, summary.schema)
    return written.agg(F.count(F.lit(1)).alias("rows"),
                       F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"))


def publish_video_day(video_stats: DataFrame, root: str, report_date: date, now: datetime) -> DataFrame:
    """Replace the daily viewing extract for a report date; returns the published rows."""
    extract = usage.day_extract(video_stats, report_date)
    out = Output(root, VIDEO_OUTPUT)
    publish(extract, out, title="Video Stats Extract", label=report_date.isoformat(), now=now)
    return read_current(extract.sparkSession, out, extract.schema)


def _open_run(spark: SparkSession, root: str, report_date: date) -> str:
    """The id of the report date's run that was begun and not finished; that of a new run if there is none."""
    begun = Output(root, f"runs/{report_date}")
    notes = begun.manifest_rows(spark)
    finished = {m["run_id"] for m in notes if m["label"] == "finished"}
    open_ = [m for m in notes if m["run_id"] not in finished]
    if open_:
        return max(open_, key=lambda m: m["committed_at"])["run_id"]
    run_id = f"refresh-{report_date}-{uuid.uuid4().hex[:12]}"
    _note(spark, root, report_date, run_id, "begun")
    return run_id


def _note(spark: SparkSession, root: str, report_date: date, run_id: str, label: str) -> None:
    write_manifest(spark, Output(root, f"runs/{report_date}"), f"{run_id}-{label}", [{"run_id": run_id, "label": label}])


def _snapshot_detail(sources: OrderSources, root: str, run_id: str, now: datetime,
                     cfg: ReportConfig) -> DataFrame:
    """The run's detail, computed once and stored, so every output of the run
    reads the same rows and a restart does not recompute it."""
    spark = sources.order_fact.sparkSession
    out = Output(root, f"runs/{run_id}/detail")
    if not out.committed(spark, run_id):
        publish(enrich.enrollment_detail(sources, cfg), out, title="run detail", label=run_id,
                now=now, run_id=run_id)
    return read_current(spark, out, DETAIL)


def daily_refresh(sources: OrderSources, root: str, now: datetime, mode: str = "today",
                  days_back: int = 1, specific: date | None = None,
                  cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Rebuild and republish the dated detail, the monthly detail and the summary
    from one read of the sources. A run that was stopped is taken up by the next one for
    the same report date, however much later: finished outputs are not written again. Returns one row per
    output written: 'detail' (absent when the detail is empty), 'month yyyy-MM'
    per month, and 'summary', with their data rows."""
    spark = sources.order_fact.sparkSession
    report_date = resolve_report_date(mode, now, days_back, specific)
    require_unique_batches(sources)
    run_id = _open_run(spark, root, report_date)
    detail = _snapshot_detail(sources, root, run_id, now, cfg)
    publish_dated_detail(detail, root, report_date, now, run_id)
    publish_monthly_detail(detail, root, now, run_id)
    publish_summary(enrich.sort_summary(enrich.enrollment_summary(detail)), root, now, run_id)
    rows = []
    for name, output in (("detail", DETAIL_OUTPUT), ("month", MONTHLY_OUTPUT),
                         ("summary", SUMMARY_OUTPUT)):
        for m in Output(root, output).committed(spark, run_id):
            label = f"month {m['part']}" if name == "month" else name
            rows.append((label, m["rows"]))
    _note(spark, root, report_date, run_id, "finished")
    return spark.createDataFrame(rows, "output string, rows bigint")
