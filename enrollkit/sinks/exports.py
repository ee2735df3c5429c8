"""User-facing exports: timestamped CSV files and JSON-lines snapshots.

CSV exports are written by every task in parallel (split into files of at most
``max_records_per_file`` rows), with a header line. Cells holding commas,
quotes or line breaks are quoted with doubled quotes; padding is kept; NULL is
an empty cell and an empty string is ``""``, so both survive a round trip.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": '""', "dateFormat": "yyyy-MM-dd",
}
# On read, a quoted empty cell becomes this marker (an unquoted one is NULL),
# and the marker is turned back into ''.
_EMPTY_MARK = "\u0000"


def export_name(name: str, now: datetime) -> str:
    """Timestamped, collision-free export name."""
    return f"{name}_{now:%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:6]}"


def export_csv(df: DataFrame, folder: str, name: str, now: datetime, *,
               skip_empty: bool = False, max_records_per_file: int = 1_000_000) -> str | None:
    """Write ``df`` as a CSV export; with ``skip_empty``, write nothing for an
    empty result. Returns the export's path, or None when nothing was written."""
    if skip_empty and df.isEmpty():
        return None
    path = f"{folder.rstrip('/')}/{export_name(name, now)}"
    (df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", max_records_per_file)
     .mode("errorifexists").csv(path))
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """An export read back as text and typed again with ``schema``."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.options(**{**CSV_OPTIONS, "emptyValue": _EMPTY_MARK})
           .option("multiLine", "true").schema(text).csv(path))
    cols = []
    for f in schema.fields:
        c = F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
        cols.append((c if isinstance(f.dataType, T.StringType) else c.cast(f.dataType)).alias(f.name))
    return raw.select(*cols)


def write_json_snapshot(df: DataFrame, folder: str, now: datetime) -> str:
    """Rows as JSON lines: ISO dates, exact decimals, NULL fields omitted."""
    path = f"{folder.rstrip('/')}/{export_name('snapshot', now)}"
    df.write.option("dateFormat", "yyyy-MM-dd").mode("errorifexists").json(path)
    return path


def read_json_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A JSON-lines snapshot read back with the declared schema."""
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)
