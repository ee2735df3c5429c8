"""Display labels for dashboard numbers and dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollkit.config import CRORE


def to_crores(amount: Column) -> Column:
    """An already-summed amount in crores (1 crore = 10,000,000), as a double."""
    return amount.cast("double") / F.lit(float(CRORE))


def crore_label(amount: Column) -> Column:
    """'₹1.23 Cr' from a summed amount (two decimals, half-even on the double's
    exact value, no separators); '₹0' when the amount is NULL."""
    crores = to_crores(amount)
    text = F.concat(F.lit("₹"), F.call_function("format_number", crores, F.lit("0.00")), F.lit(" Cr"))
    return F.when(amount.isNull(), F.lit("₹0")).otherwise(text)


def count_label(count: Column) -> Column:
    """A count with comma thousands separators: 1,234."""
    return F.format_number(count, 0)


def display_date(d: Column) -> Column:
    """05 Mar 2025."""
    return F.date_format(d, "dd MMM yyyy")


def iso_date(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def month_key(d: Column) -> Column:
    """Calendar month of a date as yyyy-MM."""
    return F.date_format(d, "yyyy-MM")


def report_layout(df: DataFrame, labels: Sequence[tuple[str, str]]) -> DataFrame:
    """Columns renamed to display labels, in label order; labelled columns that
    the frame lacks are skipped, unlabelled columns are dropped."""
    present = set(df.columns)
    return df.select(*[F.col(c).alias(label) for c, label in labels if c in present])
