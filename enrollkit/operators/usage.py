"""Viewing records and app sessions: cleaning, daily and per-batch usage.

Viewing records arrive with exact repeats (same glob_unique_id), missing dates
and impossible watch times. Cleaned reports read ``clean_video_stats``; the
report-date queries read the records as stored.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollkit.functions.text import strip_ws
from enrollkit.operators.joins import join_dimension

SECONDS_PER_DAY = 86_400


def on_day(ts: str, day: date) -> Column:
    """``ts`` falls on ``day``: a half-open range on the raw timestamp, which the
    Parquet scan can use to skip row groups."""
    low = F.lit(day.isoformat()).cast("timestamp_ntz")
    high = F.lit((day + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return (F.col(ts) >= low) & (F.col(ts) < high)


def quarantine_reason() -> Column:
    """First failing test of a viewing record, NULL when it is clean."""
    t = F.col("time_watched_in_sec")
    return (F.when(F.col("session_date").isNull(), F.lit("missing_session_date"))
            .when(t.isNull(), F.lit("missing_watch_time"))
            .when(t < 0, F.lit("negative_watch_time"))
            .when(t > SECONDS_PER_DAY, F.lit("watch_time_over_a_day")))


def clean_video_stats(video_stats: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records, quarantined records with a ``reason``), one record per
    glob_unique_id. Copies share their id, so any copy will do."""
    unique = video_stats.dropDuplicates(["glob_unique_id"]).withColumn("reason", quarantine_reason())
    clean = unique.filter(F.col("reason").isNull()).drop("reason")
    quarantined = unique.filter(F.col("reason").isNotNull())
    return clean, quarantined


def daily_usage_series(clean: DataFrame) -> DataFrame:
    """Per date with records: records, exact distinct users and watch time."""
    return clean.groupBy(F.to_date("session_date").alias("date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("user_id").alias("users"),
        F.sum("time_watched_in_sec").alias("total_time"))


def batch_watch_time(clean: DataFrame) -> DataFrame:
    """Per batch id: distinct viewers, records, watch time, first and last session."""
    return clean.groupBy("batch_id").agg(
        F.count_distinct("user_id").alias("viewers"),
        F.count(F.lit(1)).alias("records"),
        F.sum("time_watched_in_sec").alias("watch_seconds"),
        F.min("session_date").alias("first_seen"),
        F.max("session_date").alias("last_seen"))


def normalized_platform() -> Column:
    """Platform stripped and lower-cased; NULL or empty becomes 'unknown'."""
    return F.coalesce(F.nullif(F.lower(strip_ws(F.col("platform"))), F.lit("")), F.lit("unknown"))


def platform_daily_sessions(user_activity: DataFrame) -> DataFrame:
    """Per (date, platform): sessions, distinct users and session seconds."""
    dated = user_activity.filter(F.col("session_date").isNotNull())
    return dated.groupBy(F.to_date("session_date").alias("date"),
                         normalized_platform().alias("platform")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.sum("duration_sec").cast("bigint").alias("duration_sec"))


def daily_active_viewers(user_activity: DataFrame, video_stats: DataFrame) -> DataFrame:
    """Per date: distinct app users, distinct viewers, and users who did both.

    Both inputs are reduced to distinct (date, user) pairs with a source flag,
    merged per pair, then counted per date; no per-user lists are built.
    """
    def pairs(df: DataFrame, flag: str) -> DataFrame:
        return (df.filter(F.col("session_date").isNotNull())
                .select(F.to_date("session_date").alias("date"), "user_id",
                        F.lit(flag == "app").alias("in_app"), F.lit(flag == "view").alias("viewed")))

    merged = (pairs(user_activity, "app").unionByName(pairs(video_stats, "view"))
              .groupBy("date", "user_id").agg(F.max("in_app").alias("in_app"),
                                              F.max("viewed").alias("viewed")))
    return merged.groupBy("date").agg(
        F.count_if("in_app").cast("bigint").alias("active_users"),
        F.count_if("viewed").cast("bigint").alias("viewers"),
        F.count_if(F.col("in_app") & F.col("viewed")).cast("bigint").alias("both"))


def sessions_per_user(user_activity: DataFrame, day: date) -> DataFrame:
    """App sessions per user on one date."""
    return (user_activity.filter(on_day("session_date", day))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions")))


def daily_usage_metrics(video_stats: DataFrame, day: date) -> DataFrame:
    """Zero or one row: exact distinct users and total watch time on one date,
    every stored record counted as it is."""
    return (video_stats.filter(on_day("session_date", day))
            .groupBy(F.to_date("session_date").alias("date"))
            .agg(F.count_distinct("user_id").alias("users"),
                 F.sum("time_watched_in_sec").alias("total_time")))


def count_by_keys(video_stats: DataFrame, day: date, keys: tuple[str, ...] = ("batch_id", "type_id")) -> DataFrame:
    """Records per key combination on one date, largest first."""
    return (video_stats.filter(on_day("session_date", day))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("total"))
            .orderBy(F.col("total").desc(), *[F.col(k).asc_nulls_last() for k in keys]))


def day_extract(video_stats: DataFrame, day: date) -> DataFrame:
    """One date's viewing records (five columns), repeats kept."""
    return video_stats.filter(on_day("session_date", day)).select(
        "glob_unique_id", "batch_id", "type_id", "user_id", "time_watched_in_sec_timestamp")


def approx_daily_distinct_viewers(video_stats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: approximate distinct viewers (HyperLogLog++, relative standard
    deviation ``rsd``). The sketch is merged map-side, so a hot date costs no more
    than any other."""
    return (video_stats.filter(F.col("session_date").isNotNull())
            .groupBy(F.to_date("session_date").alias("date"))
            .agg(F.approx_count_distinct("user_id", rsd).alias("viewers")))


def approx_top_viewed_batches(video_stats: DataFrame, share: float = 0.01) -> DataFrame:
    """Batches holding at least ``share`` of all viewing records, with their
    record counts.

    Counting per batch with map-side combining ships one partial count per batch
    per task, which is as cheap as a heavy-hitter sketch here and exact, so the
    returned counts carry no estimation error. The total comes from one count.
    """
    total = video_stats.count()
    counts = video_stats.groupBy("batch_id").agg(F.count(F.lit(1)).alias("records"))
    return counts.filter(F.col("records") >= F.lit(share * total))


def batch_viewing_by_week(clean: DataFrame, batches: DataFrame, *, row_limit: int = 500_000,
                          salt_buckets: int = 32) -> DataFrame:
    """Per batch and week since the batch's start (week 0 is its first seven
    days; negative weeks are viewing before the start): distinct viewers,
    records and watch time of the clean viewing records. Batches without a
    start date, and records of unknown batches, are left out.

    The per-batch start dates are joined by a counted broadcast (salted shuffle
    beyond the limit), so a batch with a large share of viewing stays spread.
    """
    starts = (batches.filter(F.col("startdate").isNotNull())
              .select(F.col("_id").alias("batch_id"), F.to_date("startdate").alias("start")))
    views = clean.filter(F.col("batch_id").isNotNull()).select(
        "glob_unique_id", "batch_id", "user_id", "session_date", "time_watched_in_sec")
    joined = join_dimension(views, starts, "batch_id", "inner", row_limit=row_limit,
                            salt_buckets=salt_buckets, salt_by="glob_unique_id")
    week = F.floor(F.datediff(F.to_date("session_date"), F.col("start")) / 7).cast("int")
    return joined.groupBy("batch_id", week.alias("week")).agg(
        F.count_distinct("user_id").alias("viewers"),
        F.count(F.lit(1)).alias("records"),
        F.sum("time_watched_in_sec").alias("watch_seconds"))
