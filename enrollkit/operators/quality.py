"""Checks of the order sources and of how late orders arrive.

The enrichment relies on a few assumptions about its inputs (one row per batch
id, add-ons naming real orders, ...). ``source_validation`` counts the rows that
break each one, so a run can stop before publishing wrong numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.functions.labels import month_key
from enrollkit.sources.tables import OrderSources


def _check(name: str, failing: DataFrame) -> DataFrame:
    return failing.select(F.lit(name).alias("check"), F.col("failing").cast("bigint"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failing"))


def source_validation(sources: OrderSources, current: DataFrame) -> DataFrame:
    """One row per check with the number of failing rows; all eight always present."""
    of, so, bp, bt = sources.order_fact, sources.store_orders, sources.batch_plans, sources.batches
    batch_ids = bt.select(F.col("_id").alias("productid")).distinct()
    order_ids = of.select(F.col("orderid").alias("batch_order_id")).distinct()
    copies = of.groupBy(*of.columns).agg(F.count(F.lit(1)).alias("n"))
    versions = of.groupBy("orderid").agg(F.count_distinct("updatedat").alias("v"))
    checks = [
        _check("repeated_order_rows",
               copies.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("failing"))),
        _check("revised_orders", _count(versions.filter(F.col("v") > 1))),
        _check("orders_without_time", _count(current.filter(F.col("order_time").isNull()))),
        _check("orders_unknown_batch", _count(
            current.filter(F.col("productid").isNotNull()).join(batch_ids, "productid", "left_anti"))),
        _check("orders_without_product", _count(current.filter(F.col("productid").isNull()))),
        _check("plans_unknown_batch", _count(
            bp.join(bt.select(F.col("_id").alias("batchid")), "batchid", "left_anti"))),
        _check("addons_unknown_order", _count(
            so.filter(F.col("batch_order_id").isNotNull()).join(order_ids, "batch_order_id",
                                                                 "left_anti"))),
        _check("duplicate_batch_ids", bt.groupBy("_id").agg(F.count(F.lit(1)).alias("n"))
               .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("failing"))),
    ]
    result = checks[0]
    for check in checks[1:]:
        result = result.unionByName(check)
    return result


def duplicate_batch_ids(batches: DataFrame) -> int:
    """Batch rows beyond the first per id (the enrichment requires 0)."""
    n = batches.agg(F.count(F.lit(1)), F.count_distinct("_id")).first()
    return int(n[0] - n[1])


def late_order_arrivals(order_fact: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per month of order time: distinct order rows, rows that arrived more than
    ``late_after_hours`` after the order time, and revised orders (orders with
    several versions, counted in every month one of their rows falls in)."""
    rows = order_fact.filter(F.col("order_time").isNotNull()).distinct()
    late = F.col("updatedat") > F.col("order_time") + F.make_dt_interval(
        hours=F.lit(late_after_hours))
    per_order_month = rows.groupBy("orderid", month_key(F.col("order_time")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"))
    versions = rows.groupBy("orderid").agg(F.count_distinct("updatedat").alias("v"))
    joined = per_order_month.join(versions, "orderid")
    return joined.groupBy("year_month").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("n_late").cast("bigint").alias("late_rows"),
        F.count_if(F.col("v") > 1).cast("bigint").alias("revised_orders"))


def report_reconciliation(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Checks that the report's numbers agree with each other, one row per check:
    summary orders and revenue against the detail, month counts against the
    whole, and primary plus upgrade orders against all orders. ``expected`` and
    ``actual`` are compared exactly (NULL sums compare equal)."""
    d = detail.agg(F.count(F.lit(1)).cast("decimal(38,2)").alias("rows"),
                   F.sum("net_amount").cast("decimal(38,2)").alias("revenue"),
                   F.count_if(F.col("order_type").isin("PRIMARY", "UPGRADE")).cast("decimal(38,2)").alias("typed"))
    s = summary.agg(F.coalesce(F.sum("total_orders"), F.lit(0)).cast("decimal(38,2)").alias("orders"),
                    F.sum("total_revenue").cast("decimal(38,2)").alias("s_revenue"))
    months = (detail.groupBy(month_key(F.col("converteddate")).alias("m"))
              .agg(F.count(F.lit(1)).alias("n"))
              .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("decimal(38,2)").alias("month_rows")))
    # Three one-row aggregates side by side: stacked, then folded into one row.
    stacked = d.unionByName(s, allowMissingColumns=True).unionByName(months, allowMissingColumns=True)
    names = ("rows", "revenue", "typed", "orders", "s_revenue", "month_rows")
    both = stacked.agg(*[F.max(c).alias(c) for c in names])
    checks = [("summary_orders_equal_detail_rows", "rows", "orders"),
              ("summary_revenue_equals_detail_revenue", "revenue", "s_revenue"),
              ("month_rows_add_up_to_detail_rows", "rows", "month_rows"),
              ("primary_plus_upgrade_equal_rows", "rows", "typed")]
    parts = [both.select(F.lit(name).alias("check"), F.col(e).alias("expected"), F.col(a).alias("actual"),
                         F.col(e).eqNullSafe(F.col(a)).alias("ok")) for name, e, a in checks]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
