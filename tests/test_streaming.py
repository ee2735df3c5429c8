"""Streaming pipelines: feeds split into files arriving in shuffled order (newer
versions before older ones, repeats across files), processed in two runs with a
stop in between; the final results must equal the batch answers."""

from __future__ import annotations

import os
import shutil
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from enrollkit.operators import enrich, orders, usage
from enrollkit.plans.publishing import merge_orders
from enrollkit.schema import ORDER_FACT, VIDEO_STATS
from enrollkit.sinks.publish import Output
from enrollkit.sources.tables import read_table, scan_sources
from enrollkit.streaming import pipelines
from tests.conftest import tables


def split_into_files(source: str, folder: str, parts: int, seed: int = 7) -> list[str]:
    """Shuffle a table's rows and write them as ``parts`` files (test input only)."""
    table = pq.read_table(source)
    import numpy as np
    order = np.random.default_rng(seed).permutation(table.num_rows)
    shuffled = table.take(order)
    paths = []
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(shuffled.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage(paths, feed_dir, upto):
    for p in paths[:upto]:
        target = os.path.join(feed_dir, os.path.basename(p))
        if not os.path.exists(target):
            shutil.copy(p, target)


def _rows(df):
    """Rows in a fixed order; doubles rounded, as sums may add in any order."""
    def norm(v):
        return round(v, 6) if isinstance(v, float) else v
    return sorted(tuple(norm(v) for v in r) for r in df.collect())


@pytest.fixture()
def order_parts(scratch):
    staging = os.path.join(scratch, "staging")
    os.makedirs(staging)
    paths = split_into_files(os.path.join(tables("odd"), "order_fact.parquet"), staging, 6)
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    return paths, feed


def test_streamed_orders_survive_a_stop(spark, scratch, order_parts):
    paths, feed = order_parts
    checkpoint = os.path.join(scratch, "ckpt")
    for upto in (3, 6):  # a first run, a stop, then a restart with the rest of the feed
        _stage(paths, feed, upto)
        stream = pipelines.file_stream(spark, feed, ORDER_FACT)
        pipelines.start_order_feed(stream, checkpoint).awaitTermination()
    expected = orders.current_orders(read_table(spark, tables("odd"), "order_fact"))
    assert _rows(pipelines.streamed_orders(spark, checkpoint)) == _rows(expected)


def test_merged_orders_keep_their_newest_version(spark, scratch):
    feed = read_table(spark, tables("odd"), "order_fact")
    out, now = Output(scratch, "orders"), datetime(2025, 6, 1)
    half = feed.filter(F.pmod(F.xxhash64("orderid", "updatedat"), F.lit(2)) == 0)
    expected = _rows(orders.current_orders(feed))
    assert _rows(merge_orders(half, out, now)) == _rows(orders.current_orders(half))
    for again in (feed, feed, orders.first_orders(feed)):  # older versions that come last change nothing
        assert _rows(merge_orders(again, out, now)) == expected


def test_summary_stream_follows_revisions_and_other_tables(spark, scratch, order_parts):
    paths, feed = order_parts
    whole = scan_sources(spark, tables("odd"))
    half = lambda df: df.filter(F.pmod(F.xxhash64("_id"), F.lit(2)) == 0)
    early = replace(whole, store_orders=half(whole.store_orders), batch_plans=half(whole.batch_plans), batches=half(whole.batches))
    # The second run has lost its checkpoint and reads the feed from its start.
    for upto, others, name in ((2, early, "a"), (6, whole, "b")):
        _stage(paths, feed, upto)
        stream, checkpoint = pipelines.file_stream(spark, feed, ORDER_FACT, 2), os.path.join(scratch, name)
        pipelines.start_order_feed(stream, checkpoint).awaitTermination()
        got = pipelines.streamed_summary(checkpoint, others)
        expected = enrich.enrollment_summary_report(replace(others, order_fact=spark.read.schema(ORDER_FACT).parquet(feed)))
        assert got.columns == expected.columns
        assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected.collect()]


def test_watch_time_stream_counts_each_record_once(spark, scratch):
    staging = os.path.join(scratch, "staging")
    os.makedirs(staging)
    source = os.path.join(tables("odd"), "video_stats.parquet")
    paths = split_into_files(source, staging, 4)
    # Repeat one part under another name: the same records arrive twice.
    shutil.copy(paths[0], os.path.join(staging, "part-zzz.parquet"))
    paths.append(os.path.join(staging, "part-zzz.parquet"))
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    state = pipelines.WatchState(os.path.join(scratch, "out"))
    for upto, checkpoint in ((2, "a"), (5, "a"), (5, "b")):  # a stop, then a lost checkpoint
        _stage(paths, feed, upto)
        stream = pipelines.file_stream(spark, feed, VIDEO_STATS, 2)
        pipelines.start_daily_watch_time(stream, state, os.path.join(scratch, checkpoint)).awaitTermination()
    views = read_table(spark, tables("odd"), "video_stats")
    clean, quarantined = usage.clean_video_stats(views)
    assert _rows(usage.daily_usage_series(state.clean_records(spark))) == _rows(usage.daily_usage_series(clean))
    assert state.quarantined(spark).count() == quarantined.count()
    reasons = {r["reason"] for r in state.quarantined(spark).select("reason").distinct().collect()}
    assert reasons <= {"missing_session_date", "missing_watch_time", "negative_watch_time",
                       "watch_time_over_a_day"}
