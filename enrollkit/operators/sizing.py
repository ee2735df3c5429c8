"""Size of a report split by month, and reconciliation of the months with the whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollkit.config import CELL_LIMIT, GRID_PREAMBLE_ROWS
from enrollkit.functions.labels import month_key


def cell_budget(rows: Column, columns: int, limit: int = CELL_LIMIT) -> tuple[Column, Column]:
    """Cells a grid of ``rows`` data rows needs (with preamble and header rows)
    and how far that exceeds ``limit``."""
    cells = (rows + F.lit(GRID_PREAMBLE_ROWS)) * F.lit(columns)
    return cells.cast("bigint"), F.greatest(cells - F.lit(limit), F.lit(0)).cast("bigint")


def monthly_partition_sizes(df: DataFrame, columns: int, date_col: str = "converteddate") -> DataFrame:
    """Rows and written cells per calendar month (yyyy-MM) of ``date_col``."""
    per_month = df.groupBy(month_key(F.col(date_col)).alias("year_month")).agg(
        F.count(F.lit(1)).alias("rows"))
    cells, _ = cell_budget(F.col("rows"), columns)
    return per_month.withColumn("cells", cells)


def monthly_running_total(sizes: DataFrame) -> DataFrame:
    """Adds cumulative rows in month order and the grand total. ``sizes`` has one
    row per month, so both windows run over a handful of rows."""
    order = Window.orderBy("year_month")
    return sizes.select(
        "*",
        F.sum("rows").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("running_rows"),
        F.sum("rows").over(Window.partitionBy()).alias("total_rows"))
