"""What late and revised orders change in enrollment months that are already published.

The order feed is looked at twice: as it stood when the months were published, and as it
stands now. Only orders whose version differs between the two can change the detail, so all
others are enriched once and counted on both sides.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollkit.config import ReportConfig
from enrollkit.functions.labels import month_key
from enrollkit.operators import enrich
from enrollkit.operators.orders import with_exam_category
from enrollkit.schema import DETAIL_COLUMNS
from enrollkit.sources.tables import OrderSources


def versions_before_and_after(order_fact: DataFrame, until: datetime) -> DataFrame:
    """The version that each order had at ``until`` (inclusive) and its newest one, flagged
    ``in_before`` and ``in_after``. Both rankings share one shuffle by orderid."""
    known = F.col("updatedat") <= F.lit(until.isoformat(sep=" ")).cast("timestamp_ntz")
    by_order = Window.partitionBy("orderid")
    newest = F.row_number().over(by_order.orderBy(F.desc("updatedat")))
    newest_known = F.row_number().over(by_order.orderBy(F.desc(known), F.desc("updatedat")))
    return (order_fact
            .withColumn("in_after", newest == 1)
            .withColumn("in_before", known & (newest_known == 1))
            .filter("in_before or in_after"))


def detail_before_and_after(sources: OrderSources, until: datetime, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The enrollment detail of both states of the order feed in one frame, with ``year_month``
    and the flags ``in_before`` and ``in_after``. The other tables are the same for both."""
    classified = with_exam_category(sources.order_fact, cfg).drop("financeexamcategory", "exam")
    detail = enrich.detail_from_orders(
        versions_before_and_after(classified, until), sources.store_orders, sources.batch_plans, sources.batches, cfg,
        carry=("in_before", "in_after"))
    return detail.withColumn("year_month", month_key(F.col("converteddate")))


def _rows(flag: Column) -> Column:
    return F.coalesce(F.sum(flag.cast("bigint")), F.lit(0)).cast("bigint")


def month_restatement(states: DataFrame) -> DataFrame:
    """Per month of ``detail_before_and_after``: its rows in each state, how many orders were
    added, removed or changed (NULL equals NULL), and whether it needs restating.

    An order that moves to another month is removed from one and added to the other.
    """
    shared = F.col("in_before") & F.col("in_after")
    same = states.filter(shared).groupBy("year_month").agg(F.count(F.lit(1)).alias("kept"))
    row = F.struct(*DETAIL_COLUMNS)
    # At most two rows per order and month: its version before and the one after.
    pairs = states.filter(~shared).groupBy("year_month", "_id").agg(
        F.max(F.when(F.col("in_before"), row)).alias("before"), F.max(F.when(F.col("in_after"), row)).alias("after"))
    was, is_now = F.col("before").isNotNull(), F.col("after").isNotNull()
    revised = pairs.select("year_month", F.lit(0).alias("kept"), was.alias("was"), is_now.alias("is_now"),
                           (was & is_now & ~F.col("before").eqNullSafe(F.col("after"))).alias("differs"))
    no = F.lit(False)
    counted = revised.union(same.select("year_month", "kept", no, no, no)).groupBy("year_month").agg(
        F.sum("kept").alias("kept"), _rows(F.col("was")).alias("was"), _rows(F.col("is_now")).alias("is_now"),
        _rows(F.col("is_now") & ~F.col("was")).alias("added"), _rows(F.col("was") & ~F.col("is_now")).alias("removed"),
        _rows(F.col("differs")).alias("changed"))
    return counted.select(
        "year_month", (F.col("kept") + F.col("was")).alias("before_rows"), (F.col("kept") + F.col("is_now")).alias("after_rows"),
        "added", "removed", "changed", (F.col("added") + F.col("removed") + F.col("changed") > 0).alias("restated"))
