"""Buyers and viewers: enrollments joined with viewing per user.

Enrollments name no user; ``order_buyers`` says who placed an order. Both sides of a join are
reduced to one row per user, or per user and date, beforehand, so that one very active user
is no more than a few hundred rows. Repeated buyer rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollkit.functions.labels import month_key


def first_enrollments(detail: DataFrame, order_buyers: DataFrame) -> DataFrame:
    """``start``, the date of the earliest enrollment, of every buyer. Orders without a known buyer count nowhere."""
    buyers = order_buyers.filter("user_id is not null").select(F.col("orderid").alias("_id"), "user_id")
    return detail.select("_id", "converteddate").join(buyers, "_id").groupBy("user_id").agg(
        F.min("converteddate").alias("start"))


def buyer_retention(detail: DataFrame, order_buyers: DataFrame, clean_views: DataFrame) -> DataFrame:
    """Per month of first enrollment and week since then (days 0 to 6 are week 0): all buyers of
    that month, those who watched in that week, and their share. Weeks in which nobody watched are absent."""
    watched = clean_views.select("user_id", F.to_date("session_date").alias("day")).distinct()
    since = F.date_diff("day", "start")
    # Week -1 stands for every buyer, watching or not, so that one count gives both numbers.
    weeks = F.array(F.lit(-1), F.when(since >= 0, F.floor(since / 7).cast("int")))
    active = first_enrollments(detail, order_buyers).join(watched, "user_id", "left").select(
        month_key(F.col("start")).alias("cohort"), "user_id", F.explode(weeks).alias("week")).filter("week is not null")
    counted = active.distinct().groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active_buyers"))
    everyone = F.max(F.when(F.col("week") == -1, F.col("active_buyers"))).over(Window.partitionBy("cohort"))
    return counted.withColumn("buyers", everyone).filter("week >= 0").select(
        "cohort", "week", "buyers", "active_buyers", (F.col("active_buyers") / F.col("buyers")).alias("retention"))


def viewer_conversion(detail: DataFrame, order_buyers: DataFrame, clean_views: DataFrame) -> DataFrame:
    """Per month of first viewing: viewers, those who had enrolled before, those who enrolled on that
    date or later, those who never did, and the share that converted among those who could."""
    viewers = clean_views.groupBy("user_id").agg(F.to_date(F.min("session_date")).alias("first_view"))
    enrolled = viewers.join(first_enrollments(detail, order_buyers), "user_id", "left")

    def how_many(condition: Column) -> Column:
        return F.count_if(condition).cast("bigint")

    counted = enrolled.groupBy(month_key(F.col("first_view")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("viewers"),
        how_many(F.col("start") < F.col("first_view")).alias("enrolled_before"),
        how_many(F.col("start") >= F.col("first_view")).alias("converted"),
        how_many(F.col("start").isNull()).alias("not_enrolled"))
    could = (F.col("viewers") - F.col("enrolled_before")).cast("double")
    return counted.withColumn("conversion_rate", F.try_divide(F.col("converted").cast("double"), could))
