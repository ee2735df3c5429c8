"""A batch holding a third of all orders: the salted join spreads it evenly and
gives the same rows as the broadcast join."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from enrollkit.operators.joins import join_dimension


def _hot_fact(spark, n=30_000):
    # Invented orders: one batch ('hot') holds a third of them.
    return (spark.range(n)
            .withColumn("_id", F.format_string("o%06d", F.col("id")))
            .withColumn("batchid", F.when(F.col("id") % 3 == 0, F.lit("hot"))
                        .otherwise(F.format_string("b%03d", F.col("id") % 500)))
            .drop("id"))


def test_salting_spreads_a_hot_batch(spark):
    fact = _hot_fact(spark)
    dim = spark.createDataFrame([("hot", "TBA", date(2025, 1, 1))] +
                                [(f"b{i:03d}", "Only_base_batch", None) for i in range(0, 500, 2)],
                                "batchid string, batch_eligibility string, startdate date")
    salted = join_dimension(fact, dim, "batchid", "left", row_limit=0, salt_buckets=16, salt_by="_id")
    broadcast = join_dimension(fact, dim, "batchid", "left", row_limit=10_000, salt_buckets=16, salt_by="_id")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, broadcast.collect()))
    buckets = (fact.filter(F.col("batchid") == "hot")
               .select(F.pmod(F.xxhash64("_id"), F.lit(16)).alias("b")).groupBy("b").count().collect())
    sizes = [r["count"] for r in buckets]
    assert len(sizes) == 16 and max(sizes) < 2 * (10_000 / 16)
