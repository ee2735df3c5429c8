"""Joining a large fact table to a per-key dimension without shuffling hot keys.

Order data is heavily skewed by batch: one batch can hold a third of all orders.
A plain shuffle join would send all of that batch's orders to one task. The
dimension side (one row per batch) is usually small, so it is broadcast when its
row count is proven under a limit. Beyond the limit, the fact side is spread
over ``salt_buckets`` tasks per key by a hash of a row id, and each dimension
row is copied once per bucket, so no task receives more than 1/``salt_buckets``
of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, how: str, *,
                   row_limit: int, salt_buckets: int, salt_by: str) -> DataFrame:
    """``fact.join(dim, key, how)`` for a dimension that holds at most one row per key.

    The dimension is counted first, up to ``row_limit`` + 1 rows (the count stops
    there). At most ``row_limit`` rows: broadcast hash join. More: salted shuffle join, salted by
    a deterministic hash of ``salt_by`` so retried tasks see the same buckets.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    if dim.limit(row_limit + 1).count() <= row_limit:
        return fact.join(F.broadcast(dim), key, how)
    salted_fact = fact.withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(salt_buckets)).cast("int"))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
