"""Order-level operators: current versions, eligibility filter, classification.

The order feed holds several versions per order (later ones revise price,
category or attribution) and exact repeats. Every report reads the current
version only, so ``current_orders`` comes first and nothing about an order is
filtered before it: an older version may pass a test its current version fails.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollkit.config import ReportConfig
from enrollkit.functions.rules import assign_owner, category_fallback, normalize_category


def _versions_ranked(order_fact: DataFrame, newest_first: bool) -> DataFrame:
    order = F.col("updatedat").desc() if newest_first else F.col("updatedat").asc()
    w = Window.partitionBy("orderid").orderBy(order)
    return order_fact.withColumn("_version_rank", F.row_number().over(w))


def current_orders(order_fact: DataFrame) -> DataFrame:
    """One row per orderid: the version with the greatest ``updatedat``, all
    columns unchanged. Copies share (orderid, updatedat), so any of them will do.

    A ``row_number() = 1`` filter lets Spark keep only the best row per order
    inside each map task before the shuffle (a partial group limit), so repeats
    and old versions never cross the network.
    """
    return (_versions_ranked(order_fact, newest_first=True)
            .filter(F.col("_version_rank") == 1).drop("_version_rank"))


def first_orders(order_fact: DataFrame) -> DataFrame:
    """One row per orderid: the earliest version (as first reported)."""
    return (_versions_ranked(order_fact, newest_first=False)
            .filter(F.col("_version_rank") == 1).drop("_version_rank"))


def first_and_current_versions(order_fact: DataFrame) -> DataFrame:
    """Every order row flagged ``is_first`` (earliest version) and ``is_current``
    (latest version). Both rankings share one partitioning by orderid, so the
    feed is shuffled once for the two."""
    by_order = Window.partitionBy("orderid")
    return (order_fact
            .withColumn("_first", F.row_number().over(by_order.orderBy(F.col("updatedat").asc())))
            .withColumn("_current", F.row_number().over(by_order.orderBy(F.col("updatedat").desc())))
            .filter((F.col("_first") == 1) | (F.col("_current") == 1))
            .withColumn("is_first", F.col("_first") == 1)
            .withColumn("is_current", F.col("_current") == 1)
            .drop("_first", "_current"))


def local_window_bounds(cfg: ReportConfig) -> tuple[datetime, datetime]:
    """Half-open raw-timestamp range equivalent to the inclusive local-date range.

    Comparing the raw column with shifted literals (instead of shifting the
    column) keeps the predicate pushable into the Parquet scan.
    """
    shift = timedelta(minutes=cfg.offset_minutes)
    low = datetime.combine(cfg.start, time.min) - shift
    high = datetime.combine(cfg.end + timedelta(days=1), time.min) - shift
    return low, high


def _ntz(value: datetime) -> Column:
    """A zone-less timestamp literal, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def local_date(order_time: Column, offset_minutes: int) -> Column:
    return F.to_date(order_time + F.make_dt_interval(mins=F.lit(offset_minutes)))


def qualifying_predicate(cfg: ReportConfig) -> Column:
    """Order eligibility: flags, organisation, positive price, order type and the
    local-date window. A NULL in any tested column rejects the order."""
    low, high = local_window_bounds(cfg)
    return (
        (F.col("isattribution") == F.lit(False))
        & (F.col("isprimary") == F.lit(True))
        & (F.col("issat") == F.lit(False))
        & (F.col("isvidyapeeth") == F.lit(False))
        & (F.col("ispathshala") == F.lit(False))
        & F.col("organizationid").isin(*cfg.org_ids)
        & (F.col("order_price") > 0)
        & F.col("type").isin(*cfg.order_types)
        & (F.col("order_time") >= _ntz(low))
        & (F.col("order_time") < _ntz(high))
    )


def qualifying_orders(orders: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Current orders passing the eligibility tests, with their local and unshifted dates."""
    return (orders.filter(qualifying_predicate(cfg))
            .select("orderid", "order_time",
                    local_date(F.col("order_time"), cfg.offset_minutes).alias("local_date"),
                    F.to_date("order_time").alias("converteddate")))


def with_exam_category(orders: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Adds final_exam_category (stripped finance category, else exam), Exam_2
    (the normalised category) and leader_fin (its owner)."""
    return (orders
            .withColumn("final_exam_category",
                        category_fallback(F.col("financeexamcategory"), F.col("exam")))
            .withColumn("Exam_2", normalize_category(F.col("final_exam_category"),
                                                     cfg.category_rules))
            .withColumn("leader_fin", assign_owner(F.col("Exam_2"), cfg.owners)))


def exam_category_mapping(orders: DataFrame, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """Every order's normalised exam category and owner, before any filtering."""
    return with_exam_category(orders, cfg).select(
        "orderid", "final_exam_category", "Exam_2", "leader_fin")
