"""Following upgrade chains back to the original purchase.

An upgrade order names the order it upgrades in ``upgradedfrom``. Each order
has at most one outgoing link, so the links form chains (and possibly cycles).
Chains are resolved by pointer doubling: every round, each open order jumps to
where its current target jumps, which doubles the distance covered. A chain of
length L resolves in about log2(L) rounds of distributed joins.

Only orders with a link take part, and orders leave the rounds once their root
is known. An order that is still open after covering more links than there are
is on, or leads into, a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollkit.session import work_dir


def upgrade_chain_roots(current: DataFrame) -> DataFrame:
    """One row per order with a link (upgradedfrom not NULL and not ''):
    root_orderid (the last existing order reached), depth (links followed to it),
    broken (the chain ended at an absent order), cyclic (an order repeated;
    root and depth are NULL then)."""
    work_dir(current.sparkSession)  # lineage is cut with reliable checkpoints in the shared folder
    orders = current.select(F.col("orderid").alias("id"),
                            F.nullif("upgradedfrom", F.lit("")).alias("link")).checkpoint()
    targets = orders.select(F.col("id").alias("link"), F.col("link").isNotNull().alias("goes_on"))
    linked = orders.filter("link is not null").join(targets, "link", "left").checkpoint()
    settled = (linked.filter("goes_on is null")
               .select("id", F.col("id").alias("root"), F.lit(0).alias("depth"), F.lit(True).alias("broken"))
               .unionAll(linked.filter("not goes_on")
                         .select("id", "link", F.lit(1), F.lit(False))))
    pending = linked.filter("goes_on").select("id", F.col("link").alias("to"))
    links, reach = linked.count(), 1
    while reach <= links and not pending.isEmpty():
        ends = settled.withColumnRenamed("id", "to")
        ahead = pending.select(F.col("id").alias("to"), F.col("to").alias("beyond"))
        moved = pending.join(ends, "to", "left").join(ahead, "to", "left").checkpoint()
        settled = settled.unionAll(moved.filter("root is not null").select(
            "id", "root", (F.col("depth") + reach).alias("depth"), "broken"))
        pending = moved.filter("root is null").select("id", F.col("beyond").alias("to"))
        reach *= 2
    found = settled.select(F.col("id").alias("orderid"), F.col("root").alias("root_orderid"),
                           F.col("depth").cast("int").alias("depth"), "broken", F.lit(False).alias("cyclic"))
    return found.unionAll(pending.select("id", F.lit(None), F.lit(None), F.lit(False), F.lit(True)))
