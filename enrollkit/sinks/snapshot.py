"""A stored snapshot of an expensive table, reused while it is fresh.

The snapshot is a published output (see ``publish``) whose manifest records its
build time. It is reused when younger than the lifetime and not forced;
otherwise the table is rebuilt and stored. Empty or failed builds are never
stored: a failed rebuild serves the previous snapshot if there is one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from enrollkit.sinks.publish import Output, publish, read_current

DEFAULT_LIFETIME = timedelta(seconds=300)


def cached_snapshot(spark: SparkSession, build: Callable[[], DataFrame], out: Output,
                    schema: T.StructType, *, now: datetime, force: bool = False,
                    lifetime: timedelta = DEFAULT_LIFETIME) -> DataFrame:
    """The snapshot in use: reused if fresh, else rebuilt (and stored if not empty)."""
    current = out.current(spark)
    built_at = datetime.fromisoformat(current[0]["generated_at"]) if current else None
    if built_at is not None and not force and now - built_at < lifetime:
        return read_current(spark, out, schema)
    try:
        manifest = publish(build(), out, title="snapshot", label="snapshot", now=now,
                           commit_if_empty=False)
    except Exception:
        if built_at is not None:
            return read_current(spark, out, schema)
        raise
    if manifest is None:
        return spark.createDataFrame([], schema)
    return read_current(spark, out, schema)
