"""Dashboard metrics over the enrollment detail under one filter state.

An enrollment is a detail row; nothing is deduplicated. Group keys keep NULL as
a group of its own and compare exactly (case and spaces count). Every panel is
an aggregate. Reports over the trailing week aggregate per date first: when the filter has
no end date, the week's last date is read from that small result, not from the detail.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollkit.config import TOP_BATCHES, TOP_EXAMS, TRAILING_DAYS, FilterState
from enrollkit.functions.labels import to_crores
from enrollkit.functions.text import strip_ws
from enrollkit.operators.ranking import global_position
from enrollkit.session import work_dir


def filter_predicate(state: FilterState) -> Column:
    """Inclusive date range (a missing bound is open); OR within a list, AND
    across lists; an empty list means no condition. NULL never matches a list."""
    cond = F.lit(True)
    if state.start is not None:
        cond = cond & (F.col("converteddate") >= F.lit(state.start))
    if state.end is not None:
        cond = cond & (F.col("converteddate") <= F.lit(state.end))
    for column, values in (("name", state.batches), ("Exam_2", state.exams), ("plan", state.plans)):
        if values:
            cond = cond & F.col(column).isin(*values)
    return cond


def filter_enrollments(detail: DataFrame, state: FilterState = FilterState()) -> DataFrame:
    """Detail rows kept by one filter state, all columns unchanged."""
    return detail.filter(filter_predicate(state))


def trailing_anchor(filtered: DataFrame, state: FilterState) -> date | None:
    """The filter's end date, else the latest date of the filtered rows (one scalar)."""
    if state.end is not None:
        return state.end
    return filtered.agg(F.max("converteddate")).first()[0]


def _per_date(filtered: DataFrame, end: date | None) -> DataFrame:
    """Enrollments and revenue per date, and whether the date lies in the week that ends at ``end``, by
    default at the latest date. There is one row per calendar date, so the window over all of them is small."""
    days = filtered.groupBy("converteddate").agg(
        F.count(F.lit(1)).alias("enrollments"), F.sum("net_amount").alias("revenue"))
    last = F.lit(end) if end is not None else F.max("converteddate").over(Window.partitionBy())
    return days.withColumn("recent", F.col("converteddate").between(F.date_sub(last, TRAILING_DAYS), last))


def kpi_cards(filtered: DataFrame, end: date | None = None) -> DataFrame:
    """One row, even without rows: total enrollments, enrollments in the trailing
    week, revenue in crores (0 when empty)."""
    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return _per_date(filtered, end).agg(
        total(F.col("enrollments")).alias("total_enrollments"),
        total(F.when(F.col("recent"), F.col("enrollments"))).alias("last7_enrollments"),
        F.coalesce(to_crores(F.sum("revenue")), F.lit(0.0)).alias("revenue_cr"))


def enrollment_by_batch(filtered: DataFrame) -> DataFrame:
    """Enrollments for every batch name, largest first, ties by name, NULL last."""
    return (filtered.groupBy("name").agg(F.count(F.lit(1)).alias("enrollments"))
            .orderBy(F.col("enrollments").desc(), F.col("name").asc_nulls_last()))


def _ranked_top(grouped: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` groups in ``order`` with a 1-based rank (k rows at most,
    so the ranking window runs over a bounded set)."""
    top = grouped.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_batches(filtered: DataFrame, k: int = TOP_BATCHES) -> DataFrame:
    """The ``k`` batch names with most enrollments; rank 1 is the largest."""
    grouped = filtered.groupBy("name").agg(F.count(F.lit(1)).alias("enrollments"))
    return _ranked_top(grouped, [F.col("enrollments").desc(), F.col("name").asc_nulls_last()], k)


def daily_enrollment(filtered: DataFrame, end: date | None = None) -> DataFrame:
    """Enrollments per date of the trailing week, oldest first; dates without rows are absent."""
    return _per_date(filtered, end).filter("recent").select("converteddate", "enrollments").orderBy("converteddate")


def daily_revenue(filtered: DataFrame, end: date | None = None) -> DataFrame:
    """Revenue in crores per date of the trailing week, oldest first."""
    return _per_date(filtered, end).filter("recent").select(
        "converteddate", to_crores(F.col("revenue")).alias("revenue_cr")).orderBy("converteddate")


def daily_enrollment_by_batch(filtered: DataFrame, end: date | None = None) -> DataFrame:
    """Enrollments per (date, batch name) of the trailing week.

    Without ``end``, the counts of all dates are stored once, in the session's checkpoint folder,
    and both the latest date and its week are read from there."""
    groups = filtered.groupBy("converteddate", "name").agg(F.count(F.lit(1)).alias("enrollments"))
    if end is None:
        work_dir(filtered.sparkSession)
        groups = groups.checkpoint()
        end = groups.agg(F.max("converteddate")).first()[0]
    recent = F.col("converteddate").between(F.date_sub(F.lit(end), TRAILING_DAYS), F.lit(end))
    return groups.filter(recent).orderBy("converteddate", F.col("name").asc_nulls_last())


def _shares(grouped: DataFrame, key: str) -> DataFrame:
    """Adds each group's share of all rows. The grouped frame has one row per
    label of a small vocabulary (exam categories, eligibility labels), so the
    total is a window over that small result."""
    total = F.sum("enrollments").over(Window.partitionBy())
    return grouped.withColumn("share", F.col("enrollments") / total).orderBy(
        F.col("enrollments").desc(), F.col(key).asc_nulls_last())


def exam_distribution(filtered: DataFrame) -> DataFrame:
    """Enrollments per observed exam category and its share of all filtered enrollments."""
    grouped = filtered.groupBy("Exam_2").agg(F.count(F.lit(1)).alias("enrollments"))
    return _shares(grouped, "Exam_2")


def eligibility_distribution(filtered: DataFrame) -> DataFrame:
    """Enrollments per batch eligibility label (NULL: no active plan) and share."""
    grouped = filtered.groupBy("batch_eligibility").agg(F.count(F.lit(1)).alias("enrollments"))
    return _shares(grouped, "batch_eligibility")


def revenue_by_exam(filtered: DataFrame) -> DataFrame:
    """Revenue in crores for every exam category, largest first."""
    return (filtered.groupBy("Exam_2").agg(F.sum("net_amount").alias("_revenue"))
            .orderBy(F.col("_revenue").desc_nulls_last(), F.col("Exam_2").asc_nulls_last())
            .select("Exam_2", to_crores(F.col("_revenue")).alias("revenue_cr")))


def top_exams_by_revenue(filtered: DataFrame, k: int = TOP_EXAMS) -> DataFrame:
    """The ``k`` exam categories with most revenue, in crores; rank 1 is the largest."""
    grouped = filtered.groupBy("Exam_2").agg(F.sum("net_amount").alias("_revenue"))
    top = _ranked_top(grouped, [F.col("_revenue").desc_nulls_last(),
                                F.col("Exam_2").asc_nulls_last()], k)
    return top.select("Exam_2", to_crores(F.col("_revenue")).alias("revenue_cr"), "rank")


def average_order_value(filtered: DataFrame) -> DataFrame:
    """One row: enrollments and mean order value (NULL without rows)."""
    return filtered.agg(F.count(F.lit(1)).alias("enrollments"),
                        F.try_divide(F.sum("net_amount").cast("double"),
                                     F.count(F.lit(1))).alias("avg_order_value"))


def first_by_order(value: str) -> Column:
    """The value of the first row by (converteddate, _id) among rows where it is
    not NULL. Masking the ordering key makes NULL values lose."""
    key = F.when(F.col(value).isNotNull(), F.struct("converteddate", "_id"))
    return F.min_by(F.col(value), key)


def _count_type(kind: str) -> Column:
    return F.count_if(F.col("order_type") == F.lit(kind)).cast("bigint")


def batch_summary(filtered: DataFrame) -> DataFrame:
    """Per batch name: first exam, revenue in crores, order-mix text, first
    leader and enrollments; most enrollments first."""
    grouped = filtered.groupBy("name").agg(
        first_by_order("Exam_2").alias("exam"),
        to_crores(F.sum("net_amount")).alias("revenue_cr"),
        F.format_string("%d Primary, %d Upgrade", _count_type("PRIMARY"),
                        _count_type("UPGRADE")).alias("order_mix"),
        first_by_order("leader_fin").alias("leader"),
        F.count(F.lit(1)).alias("enrollments"))
    return grouped.orderBy(F.col("enrollments").desc(), F.col("name").asc_nulls_last())


def summary_totals(filtered: DataFrame) -> DataFrame:
    """Footer of the batch table: rows, revenue in crores (0 when empty) and the
    number of batch groups, a NULL name counting as one."""
    null_group = F.coalesce(F.max(F.when(F.col("name").isNull(), F.lit(1))), F.lit(0))
    return filtered.agg(
        F.count(F.lit(1)).alias("total_enrollments"),
        F.coalesce(to_crores(F.sum("net_amount")), F.lit(0.0)).alias("revenue_cr"),
        (F.count_distinct("name") + null_group).cast("bigint").alias("batches"))


def batch_summary_export(filtered: DataFrame) -> DataFrame:
    """Per-batch export rows, most enrollments first, then one TOTAL row with
    the four measures summed over the batch rows."""
    rows = filtered.groupBy(F.col("name").alias("batch_name")).agg(
        F.count(F.lit(1)).alias("total_enrollments"),
        first_by_order("Exam_2").alias("exam_category"),
        to_crores(F.sum("net_amount")).alias("revenue_cr"),
        _count_type("PRIMARY").alias("primary_orders"),
        _count_type("UPGRADE").alias("upgrade_orders"),
        first_by_order("leader_fin").alias("leader"),
    ).withColumn("is_total", F.lit(False))
    total = rows.agg(
        F.lit("TOTAL").alias("batch_name"),
        F.coalesce(F.sum("total_enrollments"), F.lit(0)).cast("bigint").alias("total_enrollments"),
        F.lit(None).cast("string").alias("exam_category"),
        F.coalesce(F.sum("revenue_cr"), F.lit(0.0)).alias("revenue_cr"),
        F.coalesce(F.sum("primary_orders"), F.lit(0)).cast("bigint").alias("primary_orders"),
        F.coalesce(F.sum("upgrade_orders"), F.lit(0)).cast("bigint").alias("upgrade_orders"),
        F.lit(None).cast("string").alias("leader"),
        F.lit(True).alias("is_total"))
    return rows.unionByName(total).orderBy(
        "is_total", F.col("total_enrollments").desc(), F.col("batch_name").asc_nulls_last())


def facet_values(detail: DataFrame, facet: str, term: str = "") -> DataFrame:
    """Sorted distinct non-NULL values of a filter column (name, Exam_2 or plan),
    narrowed to those containing ``term`` literally, ignoring case. Plans also
    drop empty values and 'none' in any case."""
    if facet not in ("name", "Exam_2", "plan"):
        raise ValueError(f"unknown facet {facet!r}")
    values = detail.select(F.col(facet).alias("value")).filter(F.col("value").isNotNull())
    if facet == "plan":
        cleaned = F.lower(strip_ws(F.col("value")))
        values = values.filter(~cleaned.isin("", "none"))
    needle = term.strip().lower()
    if needle:
        values = values.filter(F.lower(F.col("value")).contains(F.lit(needle)))
    return global_position(values.distinct(), "value", "position")


def detail_preview(detail: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` detail rows, newest date first, then by order id."""
    return detail.orderBy(F.col("converteddate").desc(), F.col("_id").asc()).limit(n)
