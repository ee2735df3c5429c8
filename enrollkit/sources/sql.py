"""Running a caller's SQL over the source tables for a report date.

The tables of a location are registered as temporary views under their own
names; the report date is bound as the named parameter ``:report_date`` (a real
parameter, never pasted into the text), so the query is planned and optimised
by Spark like any other.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from enrollkit.functions.dates import resolve_report_date
from enrollkit.schema import SOURCE_SCHEMAS
from enrollkit.sources.tables import read_table


def register_tables(spark: SparkSession, location: str) -> list[str]:
    """Register every source table of ``location`` as a temporary view."""
    for name in SOURCE_SCHEMAS:
        read_table(spark, location, name).createOrReplaceTempView(name)
    return list(SOURCE_SCHEMAS)


def dated_sql_report(spark: SparkSession, sql: str, mode: str, now: datetime, days_back: int = 1,
                     specific: date | None = None) -> DataFrame:
    """``sql`` run with ``:report_date`` bound to today, N days back or a given
    date; any other mode is an error."""
    report_date = resolve_report_date(mode, now, days_back, specific)
    return spark.sql(sql, args={"report_date": report_date})
