"""All dashboard panels for one filter state, from one compact aggregate.

The filtered detail is aggregated once to (date, batch name, exam, order type,
owner) groups, with counts, revenue and the first order id per group for the
"first exam / first owner of a batch" columns. That aggregate is far smaller
than the detail and is persisted; each panel is a small aggregate of it. The
result is in long format, one row per panel entry:

``panel`` (cards, top_batches, daily_enrollment, daily_revenue, exam_shares,
top_exams, batch_table, batch_table_footer), ``position`` (1-based order within
the panel), ``key`` (batch name, exam, ISO date or card name), ``enrollments``,
``revenue_cr``, ``share`` and ``text`` (exam, order mix and leader of a batch
table row).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollkit.config import TOP_BATCHES, TOP_EXAMS, TRAILING_DAYS, FilterState
from enrollkit.functions.labels import to_crores
from enrollkit.operators.dashboard import filter_enrollments, trailing_anchor
from enrollkit.operators.ranking import global_position

PANEL_COLUMNS = ("panel", "position", "key", "enrollments", "revenue_cr", "share", "text")


def _panel(df: DataFrame, panel: str, **cols) -> DataFrame:
    defaults = {"position": F.lit(None).cast("int"), "key": F.lit(None).cast("string"),
                "enrollments": F.lit(None).cast("bigint"), "revenue_cr": F.lit(None).cast("double"),
                "share": F.lit(None).cast("double"), "text": F.lit(None).cast("string")}
    defaults.update(cols)
    return df.select(F.lit(panel).alias("panel"),
                     *[defaults[c].cast(t).alias(c) for c, t in
                       zip(PANEL_COLUMNS[1:], ("int", "string", "bigint", "double", "double", "string"))])


def _top(grouped: DataFrame, order: list, k: int) -> DataFrame:
    return grouped.orderBy(*order).limit(k).withColumn(
        "_pos", F.row_number().over(Window.orderBy(*order)))


def dashboard_metrics(detail: DataFrame, state: FilterState = FilterState()) -> DataFrame:
    filtered = filter_enrollments(detail, state)
    groups = filtered.groupBy("converteddate", "name", "Exam_2", "order_type", "leader_fin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("net_amount").alias("revenue"),
        F.min(F.when(F.col("Exam_2").isNotNull(), F.col("_id"))).alias("exam_id"),
        F.min(F.when(F.col("leader_fin").isNotNull(), F.col("_id"))).alias("leader_id"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    # The latest date, when the state has no end, comes from the persisted groups.
    anchor = trailing_anchor(groups, state)

    if anchor is not None:
        in_window = F.col("converteddate").between(
            F.lit(anchor - timedelta(days=TRAILING_DAYS)), F.lit(anchor))
    else:
        in_window = F.lit(False)
    totals = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
                        F.coalesce(F.sum(F.when(in_window, F.col("n"))), F.lit(0)).alias("recent"),
                        F.coalesce(to_crores(F.sum("revenue")), F.lit(0.0)).alias("revenue_cr"))
    cards = (_panel(totals, "cards", position=F.lit(1), key=F.lit("total_enrollments"),
                    enrollments=F.col("total"))
             .unionByName(_panel(totals, "cards", position=F.lit(2), key=F.lit("last7_enrollments"),
                                 enrollments=F.col("recent")))
             .unionByName(_panel(totals, "cards", position=F.lit(3), key=F.lit("revenue_cr"),
                                 revenue_cr=F.col("revenue_cr"))))

    per_batch = groups.groupBy("name").agg(F.sum("n").alias("n"))
    top_b = _top(per_batch, [F.col("n").desc(), F.col("name").asc_nulls_last()], TOP_BATCHES)
    top_batches = _panel(top_b, "top_batches", position=F.col("_pos"), key=F.col("name"),
                         enrollments=F.col("n"))

    daily = groups.filter(in_window).groupBy("converteddate").agg(
        F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    day_pos = F.row_number().over(Window.orderBy("converteddate"))  # eight dates at most
    daily_n = _panel(daily, "daily_enrollment", position=day_pos,
                     key=F.date_format("converteddate", "yyyy-MM-dd"), enrollments=F.col("n"))
    daily_r = _panel(daily, "daily_revenue", position=day_pos,
                     key=F.date_format("converteddate", "yyyy-MM-dd"),
                     revenue_cr=to_crores(F.col("revenue")))

    per_exam = groups.groupBy("Exam_2").agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    # One row per exam category, a small vocabulary: windows over it are cheap.
    shares = _panel(per_exam, "exam_shares",
                    position=F.row_number().over(Window.orderBy(F.col("n").desc(),
                                                                F.col("Exam_2").asc_nulls_last())),
                    key=F.col("Exam_2"), enrollments=F.col("n"),
                    share=F.col("n") / F.sum("n").over(Window.partitionBy()))
    top_e = _top(per_exam, [F.col("revenue").desc_nulls_last(), F.col("Exam_2").asc_nulls_last()],
                 TOP_EXAMS)
    top_exams = _panel(top_e, "top_exams", position=F.col("_pos"), key=F.col("Exam_2"),
                       revenue_cr=to_crores(F.col("revenue")))

    first_exam = F.min_by("Exam_2", F.when(F.col("Exam_2").isNotNull(),
                                           F.struct("converteddate", "exam_id")))
    first_leader = F.min_by("leader_fin", F.when(F.col("leader_fin").isNotNull(),
                                                 F.struct("converteddate", "leader_id")))
    table = groups.groupBy("name").agg(
        first_exam.alias("exam"), first_leader.alias("leader"),
        F.sum("n").alias("n"), F.sum("revenue").alias("revenue"),
        F.sum(F.when(F.col("order_type") == "PRIMARY", F.col("n")).otherwise(0)).alias("primary"),
        F.sum(F.when(F.col("order_type") == "UPGRADE", F.col("n")).otherwise(0)).alias("upgrade"))
    sort_key = F.struct((-F.col("n")).alias("a"), F.col("name").isNull().alias("b"),
                        F.col("name").alias("c"))
    positioned = global_position(table.withColumn("_key", sort_key), "_key", "_pos")
    text = F.concat_ws(" | ", F.coalesce(F.col("exam"), F.lit("")),
                       F.format_string("%d Primary, %d Upgrade", F.col("primary"), F.col("upgrade")),
                       F.coalesce(F.col("leader"), F.lit("")))
    batch_table = _panel(positioned, "batch_table", position=F.col("_pos"), key=F.col("name"),
                         enrollments=F.col("n"), revenue_cr=to_crores(F.col("revenue")), text=text)
    footer_src = table.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                           F.coalesce(to_crores(F.sum("revenue")), F.lit(0.0)).alias("r"),
                           F.count(F.lit(1)).alias("batches"))
    footer = _panel(footer_src, "batch_table_footer", position=F.lit(1), key=F.lit("total"),
                    enrollments=F.col("n"), revenue_cr=F.col("r"),
                    text=F.format_string("%d batches", F.col("batches")))

    result = cards
    for part in (top_batches, daily_n, daily_r, shares, top_exams, batch_table, footer):
        result = result.unionByName(part)
    return result
