"""Reading the corpus tables and joining rows to facts about their groups."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.session import work_dir

#: ASCII white space, as a regular-expression class that Java and Python read alike.
BLANKS = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, location: str, name: str) -> DataFrame:
    """The table ``<location>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def text_of(column: str) -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread_by: str,
                share: int = 1000) -> DataFrame:
    """``rows`` left-joined with ``groups`` (one row per ``key``; ``size`` says how many
    of the rows have it), whatever the largest group's size.

    Groups that hold at least 1/``share`` of all grouped rows number at most ``share``, so
    they are broadcast. The others are joined by a shuffle, in which the rows already
    matched are dealt out by ``spread_by`` instead of meeting in their key's partition.
    ``groups`` is read several times: pass a stored table.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    facts = [c for c in groups.columns if c != key]
    large = groups.filter(F.col(size) * share >= total)
    small = groups.filter(F.col(size) * share < total).withColumn("_deal", F.lit(0))
    found = rows.join(F.broadcast(large.select(key, F.struct(*facts).alias("_large"))), key, "left")
    dealt = found.withColumn("_deal", F.when(F.col("_large").isNull(), 0).otherwise(
        1 + F.pmod(F.xxhash64(spread_by), F.lit(1_000_000)).cast("int")))
    joined = dealt.join(small.select(key, "_deal", F.struct(*facts).alias("_small")),
                        [key, "_deal"], "left")
    match = F.coalesce("_large", "_small")
    return joined.select(*[joined[c] for c in rows.columns], *[match[c].alias(c) for c in facts])


def portions(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts as Python strings at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Runs a block with a session setting, which gets its former value afterwards."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def written(df: DataFrame) -> DataFrame:
    """``df``, written as Parquet to a new place in the shared folder. What it shuffled is given up at once,
    not when the session ends, so that steps which follow each other can use the same disk."""
    spark = df.sparkSession
    folder = f"{work_dir(spark)}/{uuid.uuid4().hex}"
    with setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
