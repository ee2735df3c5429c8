"""Dense 1-based positions in a global sort order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task. Here
the rows are range-partitioned and sorted, each partition is counted (one small
row per partition), and a row's position is its partition's offset plus its
index within the partition. The sorted rows are stored before they are counted:
computed twice, they could be cut into partitions at other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollkit.session import work_dir


def global_position(df: DataFrame, order_col: str, out_col: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Adds ``out_col``: the 1-based position of each row by ascending ``order_col``
    (NULLs first, ties in arbitrary but fixed order)."""
    work_dir(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = (df.repartitionByRange(n, F.col(order_col))
               .sortWithinPartitions(order_col)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id())
               .checkpoint())
    # monotonically_increasing_id puts the partition id in the upper 31 bits and
    # the row index within the partition in the lower 33 bits.
    local_index = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), 33)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    # One offset row per partition: a bounded broadcast.
    return (ordered.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(out_col, (F.col("_offset") + local_index + 1).cast("int"))
            .drop("_part", "_row", "_offset")
            .orderBy(out_col))
