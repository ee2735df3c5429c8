"""The enrollment report: qualifying orders classified and enriched into the
17-column detail, and the detail summarised per day, batch, exam, order type,
tier, eligibility and owner.

Plan of the detail at scale: the order feed is shuffled once, by orderid, to
pick current versions. The add-on totals are aggregated by the same key, so the
add-on join reuses that partitioning. The per-batch plan table is joined by a
size-checked broadcast (salted shuffle beyond the limit), so hot batches never
concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.config import ReportConfig
from enrollkit.functions.rules import batch_eligibility, order_tier, order_type, plan_type
from enrollkit.operators.joins import join_dimension
from enrollkit.operators.orders import current_orders, qualifying_predicate, with_exam_category
from enrollkit.schema import DETAIL_COLUMNS
from enrollkit.sources.tables import OrderSources


def addon_totals(store_orders: DataFrame) -> DataFrame:
    """Add-on store spend per parent order id (exact id; '' is an id of its own).

    Negative amounts (returns) count; NULL amounts are ignored. Partial
    aggregation collapses a hot parent id inside each map task.
    """
    return (store_orders.filter(F.col("batch_order_id").isNotNull())
            .groupBy("batch_order_id")
            .agg(F.sum("net_price").alias("add_on_store")))


def active_plans(batch_plans: DataFrame) -> DataFrame:
    """Plans whose status is exactly 'Active'."""
    return batch_plans.filter(F.col("status") == F.lit("Active"))


def plan_slots(batch_plans: DataFrame, batches: DataFrame, *facts: str) -> DataFrame:
    """Per batch with an active plan: the plan of each slot (``base``, ``infinity``,
    ``pro``) as its _id and the columns named in ``facts``, NULL for an empty slot. The
    greatest id takes a slot; a base plan needs display order 1."""
    plans = active_plans(batch_plans).select(
        "batchid", "displayorder", plan_type(F.col("businessoffering")).alias("ptype"),
        F.struct("_id", *facts).alias("plan"))
    batch_rows = batches.select(F.col("_id").alias("batchid"), "name",
                                F.to_date("startdate").alias("startdate"))
    base = (F.col("displayorder") == 1) & (F.col("ptype") == "BATCH")
    return (plans.join(batch_rows, "batchid", "inner")
            .groupBy("batchid", "name", "startdate")
            .agg(F.max(F.when(base, F.col("plan"))).alias("base"),
                 F.max(F.when(F.col("ptype") == "INFINITY", F.col("plan"))).alias("infinity"),
                 F.max(F.when(F.col("ptype") == "PRO", F.col("plan"))).alias("pro")))


def plan_eligibility(batch_plans: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch with an active plan: the ids of its base, infinity and pro plan
    and the batch's eligibility label."""
    slots = plan_slots(batch_plans, batches).select(
        "batchid", "name", "startdate", F.col("base._id").alias("base_plan"),
        F.col("infinity._id").alias("infinity_plan"), F.col("pro._id").alias("pro_plan"))
    return slots.withColumn("batch_eligibility", batch_eligibility(
        F.col("base_plan"), F.col("infinity_plan"), F.col("pro_plan")))


def scoped_orders(orders: DataFrame, cfg: ReportConfig, carry: tuple[str, ...] = ()) -> DataFrame:
    """Qualifying orders, classified, kept when they fall in the report scope,
    projected to the detail's order columns and those named in ``carry``. Orders
    already classified (with ``Exam_2`` and ``leader_fin``) are not classified again."""
    if "Exam_2" not in orders.columns:
        orders = with_exam_category(orders, cfg)
    classified = orders.filter(qualifying_predicate(cfg))
    in_scope = classified.filter((F.col("leader_fin") == F.lit(cfg.scope_owner))
                                 & F.col("Exam_2").isin(*cfg.scope_categories))
    return in_scope.select(
        F.col("orderid").alias("_id"),
        F.col("productid").alias("batchid"),
        F.col("businessoffering").alias("plan"),
        F.to_date("order_time").alias("converteddate"),
        F.col("product_name").alias("name"),
        F.col("order_price").alias("net_amount"),
        F.col("order_coupondiscount").alias("coupondiscount"),
        F.col("coupon_code").alias("couponcode"),
        "couponid",
        F.col("order_donationamount").alias("donationamount"),
        "Exam_2",
        order_type(F.col("upgradedfrom")).alias("order_type"),
        "leader_fin",
        *carry,
    )


def detail_from_orders(orders: DataFrame, store_orders: DataFrame, batch_plans: DataFrame,
                       batches: DataFrame, cfg: ReportConfig = ReportConfig(),
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """The 17-column detail from already-current orders and the three other sources,
    followed by the order columns named in ``carry``."""
    base = scoped_orders(orders, cfg, carry)
    addons = addon_totals(store_orders).select(
        F.col("batch_order_id").alias("_id"), F.col("add_on_store").alias("ADD_ON_STORE"))
    with_addons = base.join(addons, "_id", "left")
    plans = plan_eligibility(batch_plans, batches).select("batchid", "batch_eligibility", "startdate")
    enriched = join_dimension(with_addons, plans, "batchid", "left",
                              row_limit=cfg.broadcast_row_limit,
                              salt_buckets=cfg.join_salt_buckets, salt_by="_id")
    tier = order_tier(F.col("plan"), F.col("leader_fin").isin(*cfg.pro_owners))
    return enriched.withColumn("type_2", tier).select(*DETAIL_COLUMNS, *carry)


def classified_current_orders(order_fact: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Current orders with their exam category and owner.

    A row's classification depends on that row alone, so it is computed while
    scanning, before current versions are picked. The scope filter then reads
    plain columns above the version window instead of re-evaluating the rule
    expressions that Catalyst would otherwise inline into a pushed-down filter.
    """
    return current_orders(with_exam_category(order_fact, cfg).drop("financeexamcategory", "exam"))


def enrollment_detail(sources: OrderSources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Four sources to the 17-column enrollment detail, one row per qualifying,
    in-scope current order. The joins never multiply rows."""
    return detail_from_orders(classified_current_orders(sources.order_fact, cfg), sources.store_orders,
                              sources.batch_plans, sources.batches, cfg)


SUMMARY_KEYS = ("converteddate", "batch_name", "Exam_2", "order_type", "plan_type",
                "batch_eligibility", "leader_fin")


def enrollment_summary(detail: DataFrame) -> DataFrame:
    """Orders and money per (date, batch name, exam, order type, tier,
    eligibility, owner). NULL keys form their own groups."""
    grouped = (detail
               .withColumnsRenamed({"name": "batch_name", "type_2": "plan_type"})
               .groupBy(*SUMMARY_KEYS)
               .agg(F.count(F.lit(1)).alias("total_orders"),
                    F.sum("net_amount").alias("total_revenue"),
                    F.sum("coupondiscount").alias("total_discount"),
                    F.sum("donationamount").alias("total_donation"),
                    F.sum("ADD_ON_STORE").alias("total_addon_store")))
    return grouped.withColumn(
        "avg_order_value", F.col("total_revenue").cast("double") / F.col("total_orders"))


def sort_summary(summary: DataFrame) -> DataFrame:
    """Newest date first, then batch name and the other keys ascending, NULLs last."""
    return summary.orderBy(F.col("converteddate").desc_nulls_last(),
                           *[F.col(k).asc_nulls_last() for k in SUMMARY_KEYS[1:]])


def enrollment_summary_report(sources: OrderSources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The flagship report: the detail summarised and sorted."""
    return sort_summary(enrollment_summary(enrollment_detail(sources, cfg)))
