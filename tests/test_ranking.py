"""Global positions from range partitions and per-partition offsets equal the
positions of a plain sort, whatever the number of partitions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from enrollkit.operators.ranking import global_position


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.sets(st.text(alphabet="abcXYZ é-_", min_size=0, max_size=5), min_size=0, max_size=40),
       partitions=st.integers(min_value=1, max_value=7))
def test_positions_match_a_plain_sort(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [(r["value"], r["position"]) for r in global_position(df, "value", "position", partitions).collect()]
    by_bytes = sorted(values, key=lambda v: v.encode("utf-8"))
    assert got == [(v, i + 1) for i, v in enumerate(by_bytes)]


def test_positions_hold_for_many_grouped_rows(spark):
    """Rows that come out of a shuffle and carry columns the count doesn't need."""
    names = spark.range(100_000).select(F.xxhash64("id").cast("string").alias("name"), "id")
    grouped = names.groupBy("name").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    got = [(r["position"], r["name"]) for r in global_position(grouped, "name").collect()]
    assert got == [(i + 1, name) for i, name in enumerate(sorted(name for _, name in got))]
    assert len(got) == 100_000
