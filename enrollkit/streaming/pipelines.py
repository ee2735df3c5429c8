"""Structured Streaming pipelines over the order and viewing feeds.

Each pipeline reads its feed with ``readStream`` (files may arrive in any
order, with repeats and late versions; nothing is dropped for lateness) and keeps
its progress in a checkpoint. Order rows go to Spark's file sink, which writes each
batch exactly once. Viewing records are written with ``foreachBatch`` under a change id
made of the query's id and the batch id: a batch replayed after a stop finds its change
already committed and is skipped. So restarts neither lose nor double-apply data.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from enrollkit.config import ReportConfig
from enrollkit.operators import enrich, usage
from enrollkit.operators.orders import current_orders
from enrollkit.schema import ORDER_FACT, VIDEO_STATS
from enrollkit.sinks.fs import is_directory
from enrollkit.sinks.publish import Output, publish
from enrollkit.sources.tables import OrderSources

#: Folder of the stored order rows, within their query's checkpoint folder.
ORDERS = "orders"


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def _change_id(batch: DataFrame, batch_id: int) -> str:
    """Names a micro-batch by its query's id, which a checkpoint keeps: a query that begins
    anew with another checkpoint counts its batches from 0 again, but has another id."""
    return f"{batch.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 10_000) -> DataFrame:
    """A Parquet folder read as a stream of arriving files. A table stored as a
    single file is streamed from its folder, filtered to that file name."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or "/")


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Orders ---------------------------------------------------------------------

def start_order_feed(orders: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stores the order rows as they arrive, each exactly once, in a Parquet table inside ``checkpoint``.

    Table and progress are kept together: a query that begins anew with another checkpoint reads
    its feed from the start into a table of its own."""
    writer = orders.writeStream.format("parquet").option("path", f"{checkpoint}/{ORDERS}").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_orders(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The current version of every order that has arrived, in whatever order its versions came."""
    return current_orders(spark.read.schema(ORDER_FACT).parquet(f"{checkpoint}/{ORDERS}"))


def streamed_summary(checkpoint: str, others: OrderSources, cfg: ReportConfig = ReportConfig()) -> DataFrame:
    """The enrollment summary of the orders that have arrived.

    A revised order's earlier version does not count. Add-ons, plans and batches are joined when
    the summary is read, so it always equals the batch report, also after they have changed.
    """
    arrived = others.batches.sparkSession.read.schema(ORDER_FACT).parquet(f"{checkpoint}/{ORDERS}")
    return enrich.enrollment_summary_report(replace(others, order_fact=arrived), cfg)


# Daily watch time -----------------------------------------------------------

class WatchState:
    def __init__(self, root: str):
        self.clean = Output(root, "watch_clean")
        self.quarantine = Output(root, "watch_quarantine")

    @staticmethod
    def _read(spark: SparkSession, out: Output, schema) -> DataFrame:
        manifests = out.manifest_rows(spark)
        if not manifests:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(schema).parquet(*[m["data_path"] for m in manifests])
        # A query that began anew has read its feed again.
        again = len({m["run_id"].rpartition("-")[0] for m in manifests}) > 1
        return rows.dropDuplicates(["glob_unique_id"]) if again else rows

    def clean_records(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.clean, VIDEO_STATS)

    def quarantined(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType(VIDEO_STATS.fields + [T.StructField("reason", T.StringType())])
        return self._read(spark, self.quarantine, schema)


def start_daily_watch_time(views: DataFrame, state: WatchState, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Deduplicate viewing records by glob_unique_id across the whole stream (the
    ids seen are kept in the checkpointed state store), then store each batch's
    clean records and its quarantined records with a reason."""
    unique = views.dropDuplicates(["glob_unique_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        change_id = _change_id(batch, batch_id)
        flagged = batch.withColumn("reason", usage.quarantine_reason()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not state.quarantine.committed(spark, change_id):
                publish(flagged.filter(F.col("reason").isNotNull()), state.quarantine,
                        title="quarantine", label="batch", now=_now(), run_id=change_id, part=change_id)
            if not state.clean.committed(spark, change_id):
                publish(flagged.filter(F.col("reason").isNull()).drop("reason"), state.clean,
                        title="clean views", label="batch", now=_now(), run_id=change_id, part=change_id)
        finally:
            flagged.unpersist()

    return _run(unique, apply, checkpoint, available_now)

