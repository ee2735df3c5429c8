"""Streaming jobs over a table location.

Each job streams its feed from the location with an available-now trigger (all
files present are processed, in micro-batches, then the query stops), keeps its
checkpoint and state under the location's output folder, and returns the
maintained result. Running a job again resumes from its checkpoint: files
already processed are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrollkit.operators import usage
from enrollkit.plans.jobs import _root
from enrollkit.schema import ORDER_FACT, VIDEO_STATS
from enrollkit.sources.tables import scan_sources, table_path
from enrollkit.streaming import pipelines


def _streams(spark: SparkSession, location: str, name: str) -> str:
    return f"{_root(spark, location)}/streams/{name}"


def _arrived_orders(spark: SparkSession, location: str) -> str:
    """Takes in the order feed; returns the checkpoint that keeps its rows."""
    checkpoint = _streams(spark, location, "orders")
    feed = pipelines.file_stream(spark, table_path(location, "order_fact"), ORDER_FACT)
    pipelines.start_order_feed(feed, checkpoint).awaitTermination()
    return checkpoint


def streaming_order_upsert(spark: SparkSession, location: str) -> DataFrame:
    """The current-orders table kept by streaming the order feed."""
    return pipelines.streamed_orders(spark, _arrived_orders(spark, location))


def streaming_enrollment_summary(spark: SparkSession, location: str) -> DataFrame:
    """The enrollment summary kept current by streaming the order feed."""
    return pipelines.streamed_summary(_arrived_orders(spark, location), scan_sources(spark, location))


def streaming_daily_watch_time(spark: SparkSession, location: str) -> DataFrame:
    """Daily viewers, records and watch time kept current by streaming viewing records."""
    base = _streams(spark, location, "daily_watch_time")
    state = pipelines.WatchState(base)
    feed = pipelines.file_stream(spark, table_path(location, "video_stats"), VIDEO_STATS)
    pipelines.start_daily_watch_time(feed, state, f"{base}/checkpoint").awaitTermination()
    return usage.daily_usage_series(state.clean_records(spark))
