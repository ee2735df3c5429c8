"""Profiles of a loaded enrollment table: its span and its column cardinalities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILED_COLUMNS = ("name", "plan", "Exam_2", "order_type", "batch_eligibility", "couponcode",
                    "couponid", "leader_fin", "type_2")


def dataset_profile(df: DataFrame) -> DataFrame:
    """One row: rows, first and last date, distinct batch names and exams. The
    dates seed the dashboard's default date range."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.min("converteddate").alias("first_date"),
                  F.max("converteddate").alias("last_date"),
                  F.count_distinct("name").alias("batches"),
                  F.count_distinct("Exam_2").alias("exams"))


def cardinality_profile(df: DataFrame, columns: tuple[str, ...] = PROFILED_COLUMNS,
                        threshold: float = 0.5) -> DataFrame:
    """One row per column: distinct non-NULL values, rows, their ratio and whether
    it is under ``threshold`` (such columns suit dictionary encoding)."""
    stats = df.agg(F.count(F.lit(1)).alias("rows"),
                   *[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(columns)])
    stacked = stats.select(
        "rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("distinct_values"))
                            for i, c in enumerate(columns)])).alias("s"))
    ratio = F.try_divide(F.col("s.distinct_values").cast("double"), F.col("rows").cast("double"))
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        F.col("s.distinct_values").alias("distinct_values"),
        "rows",
        ratio.alias("ratio"),
        F.coalesce(ratio < threshold, F.lit(False)).alias("low_cardinality"))
