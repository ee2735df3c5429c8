"""Reading the source tables.

A table location is a folder holding one ``<name>.parquet`` per table (a file or
a folder of part files). Every read declares its schema; Catalyst then prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from enrollkit.schema import SOURCE_SCHEMAS


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One source table with its declared schema."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(location, name))


@dataclass(frozen=True)
class OrderSources:
    """The four relations the enrollment report reads."""

    order_fact: DataFrame
    store_orders: DataFrame
    batch_plans: DataFrame
    batches: DataFrame


def scan_sources(spark: SparkSession, location: str) -> OrderSources:
    """Lazily scan the order, add-on, plan and batch tables of one location."""
    return OrderSources(
        order_fact=read_table(spark, location, "order_fact"),
        store_orders=read_table(spark, location, "store_orders"),
        batch_plans=read_table(spark, location, "batch_plans"),
        batches=read_table(spark, location, "batches"),
    )
