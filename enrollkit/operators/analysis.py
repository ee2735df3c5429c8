"""Analyses of the enrollment detail and of the order feed around it.

All are grouped aggregations; NULL keys form their own groups and partial
(map-side) aggregation absorbs hot keys such as a dominant batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollkit.config import ReportConfig
from enrollkit.functions.labels import count_label, crore_label, display_date, iso_date, month_key
from enrollkit.functions.text import strip_ws
from enrollkit.operators.enrich import plan_slots
from enrollkit.operators.orders import qualifying_predicate, with_exam_category


def _rows():
    return F.count(F.lit(1))


def upgrade_share_by_exam(detail: DataFrame) -> DataFrame:
    """Per (month, exam category): primary and upgrade enrollments, the upgrade
    share and the upgrade revenue."""
    is_up = F.col("order_type") == F.lit("UPGRADE")
    grouped = detail.groupBy(month_key(F.col("converteddate")).alias("year_month"), "Exam_2").agg(
        F.count_if(F.col("order_type") == F.lit("PRIMARY")).cast("bigint").alias("primary_orders"),
        F.count_if(is_up).cast("bigint").alias("upgrade_orders"),
        F.sum(F.when(is_up, F.col("net_amount"))).alias("upgrade_revenue"))
    share = F.try_divide(F.col("upgrade_orders").cast("double"),
                         (F.col("primary_orders") + F.col("upgrade_orders")).cast("double"))
    return grouped.select("year_month", "Exam_2", "primary_orders", "upgrade_orders",
                          share.alias("upgrade_share"), "upgrade_revenue")


def addon_attach_rate_by_batch(detail: DataFrame) -> DataFrame:
    """Per batch name: enrollments, those with add-ons, the attach rate, add-on
    revenue and add-on revenue relative to course revenue."""
    grouped = detail.groupBy("name").agg(
        _rows().alias("enrollments"),
        F.count("ADD_ON_STORE").alias("with_addon"),
        F.sum("ADD_ON_STORE").alias("addon_revenue"),
        F.sum("net_amount").alias("_course"))
    return grouped.select(
        "name", "enrollments", "with_addon",
        (F.col("with_addon") / F.col("enrollments")).alias("attach_rate"),
        "addon_revenue",
        F.when(F.col("addon_revenue").isNotNull(),
               F.try_divide(F.col("addon_revenue").cast("double"),
                            F.col("_course").cast("double"))).alias("addon_to_course"))


def coupon_usage(detail: DataFrame) -> DataFrame:
    """Per coupon code, stripped and upper-cased so spelling variants merge:
    enrollments, discount, revenue and distinct coupon ids."""
    coded = detail.filter(F.col("couponcode").isNotNull()).withColumn(
        "code", F.upper(strip_ws(F.col("couponcode"))))
    return coded.groupBy("code").agg(
        _rows().alias("enrollments"),
        F.sum("coupondiscount").alias("discount"),
        F.sum("net_amount").alias("revenue"),
        F.count_distinct("couponid").alias("coupon_ids"))


def enrollment_lead_days(detail: DataFrame) -> DataFrame:
    """Per batch name: enrollments before the batch start, in its first week,
    later, or with an unknown start."""
    lead = F.datediff(F.col("converteddate"), F.col("startdate"))
    return detail.groupBy("name").agg(
        F.count_if(lead < 0).cast("bigint").alias("before_start"),
        F.count_if(lead.between(0, 6)).cast("bigint").alias("first_week"),
        F.count_if(lead >= 7).cast("bigint").alias("later"),
        F.count_if(F.col("startdate").isNull()).cast("bigint").alias("unknown_start"),
        _rows().alias("enrollments"))


def tier_mix_by_batch(detail: DataFrame) -> DataFrame:
    """Per (batch name, tier): enrollments, revenue and the tier's share of the
    batch's enrollments."""
    grouped = detail.groupBy("name", "type_2").agg(
        _rows().alias("enrollments"), F.sum("net_amount").alias("revenue"))
    per_name = F.sum("enrollments").over(Window.partitionBy("name"))
    return grouped.withColumn("share_of_batch", F.col("enrollments") / per_name)


def batch_engagement(detail: DataFrame, clean_views: DataFrame) -> DataFrame:
    """Per enrolled batch id: enrollments and revenue beside distinct viewers and
    watch time of that batch's clean viewing records."""
    enrolled = (detail.filter(F.col("batchid").isNotNull()).groupBy("batchid")
                .agg(_rows().alias("enrollments"), F.sum("net_amount").alias("revenue")))
    viewing = (clean_views.groupBy(F.col("batch_id").alias("batchid"))
               .agg(F.count_distinct("user_id").alias("viewers"),
                    F.sum("time_watched_in_sec").alias("watch_seconds")))
    return (enrolled.join(viewing, "batchid", "left")
            .select("batchid", "enrollments", "revenue",
                    F.coalesce(F.col("viewers"), F.lit(0)).alias("viewers"), "watch_seconds"))


def category_revision_impact(current_detail: DataFrame, first_detail: DataFrame) -> DataFrame:
    """Per date: detail rows and revenue when orders are taken at their current
    version versus their first version, and whether they differ."""
    def daily(detail: DataFrame, prefix: str) -> DataFrame:
        return detail.groupBy("converteddate").agg(
            _rows().alias(f"{prefix}_orders"), F.sum("net_amount").alias(f"{prefix}_revenue"))

    both = daily(current_detail, "current").join(daily(first_detail, "first"), "converteddate", "full")
    cur = F.coalesce(F.col("current_orders"), F.lit(0))
    first = F.coalesce(F.col("first_orders"), F.lit(0))
    changed = (cur != first) | ~F.col("current_revenue").eqNullSafe(F.col("first_revenue"))
    return both.select("converteddate", cur.alias("current_orders"), first.alias("first_orders"),
                       "current_revenue", "first_revenue", changed.alias("changed"))


def labeled_daily_revenue(detail: DataFrame) -> DataFrame:
    """Per date: display labels for the date, the enrollment count and the revenue."""
    daily = detail.groupBy("converteddate").agg(_rows().alias("_n"),
                                                F.sum("net_amount").alias("_revenue"))
    return daily.select(
        "converteddate",
        display_date(F.col("converteddate")).alias("display_date"),
        iso_date(F.col("converteddate")).alias("iso_date"),
        month_key(F.col("converteddate")).alias("month_key"),
        count_label(F.col("_n")).alias("enrollments_label"),
        crore_label(F.col("_revenue")).alias("revenue_label"))


def _classified_qualifying(current: DataFrame, cfg: ReportConfig) -> DataFrame:
    return with_exam_category(current.filter(qualifying_predicate(cfg)), cfg)


def unmapped_categories(current: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Exam categories of qualifying orders that no owner covers, with order
    counts and revenue, most orders first."""
    unowned = _classified_qualifying(current, cfg).filter(F.col("leader_fin") == F.lit("TBA"))
    return (unowned.groupBy("Exam_2")
            .agg(_rows().alias("orders"), F.sum("order_price").alias("revenue"))
            .orderBy(F.col("orders").desc(), F.col("Exam_2").asc_nulls_last()))


def owner_monthly_revenue(current: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Orders, upgrades and revenue per (month, owner, exam category) over all
    qualifying orders, whatever their owner."""
    classified = _classified_qualifying(current, cfg)
    return classified.groupBy(
        month_key(F.to_date("order_time")).alias("year_month"), "leader_fin", "Exam_2").agg(
        _rows().alias("orders"),
        F.count("upgradedfrom").alias("upgrades"),
        F.sum("order_price").alias("revenue"))


def approx_order_value_quantiles(detail: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per exam category: exact order count and approximate median, 90th and 99th
    percentile order value (rank error about 1/accuracy of the group)."""
    q = F.percentile_approx("net_amount", [0.5, 0.9, 0.99], accuracy)
    grouped = detail.groupBy("Exam_2").agg(_rows().alias("orders"), q.alias("_q"))
    return grouped.select("Exam_2", "orders", F.col("_q")[0].alias("p50"),
                          F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def plan_price_realisation(detail: DataFrame, batch_plans: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch id and purchased tier: the listed price of the plan that fills the tier's slot,
    the mean order value and discount, and how much of the listed price orders bring in.

    The detail is aggregated before the join, so a batch with most of the orders is a few rows.
    """
    slots = plan_slots(batch_plans, batches, "price")
    listed = slots.select("batchid", F.inline(F.array(*[
        F.struct(F.lit(tier).alias("tier"), F.col(slot)["price"].alias("list_price"))
        for tier, slot in (("BATCH", "base"), ("INFINITY", "infinity"), ("PRO", "pro"))])))
    sold = detail.groupBy("batchid", F.col("type_2").alias("tier")).agg(
        _rows().alias("orders"), F.sum("net_amount").alias("_value"), F.sum("coupondiscount").alias("_discount"))
    value = F.coalesce(F.col("_value"), F.lit(0)).cast("double") / F.col("orders")
    discount = F.coalesce(F.col("_discount"), F.lit(0)).cast("double") / F.col("orders")
    return sold.join(listed, ["batchid", "tier"], "left").select(
        "batchid", "tier", "list_price", "orders", value.alias("mean_order_value"), discount.alias("mean_discount"),
        F.try_divide(value, F.col("list_price").cast("double")).alias("realisation"))
