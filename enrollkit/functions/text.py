"""Text helpers shared by the rules and the report loader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed from both ends: space, tab, line feed, carriage return,
# form feed, vertical tab. ``trim`` alone removes spaces only.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column) -> Column:
    """Remove surrounding whitespace (spaces, tabs, line breaks), like ``str.strip``."""
    return F.btrim(col, F.lit(WHITESPACE))


def blank_to_null(col: Column) -> Column:
    """NULL for NULL, empty or whitespace-only text; the text unchanged otherwise."""
    return F.when(strip_ws(col) == "", F.lit(None)).otherwise(col)
