"""Cells of report records agree with Python's csv module, on written records and on
lines with stray quotes."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from enrollkit.sources.report_grid import csv_cells

cells = st.text(alphabet=st.sampled_from(['a', 'b', ' ', ',', '"', '1', '.', 'é']), max_size=6)
records = st.lists(cells, min_size=1, max_size=6)
# Unquoted cells that hold quotes, but not at their start.
stray = st.lists(st.text(alphabet=st.sampled_from(['a', ' ', '"', '1']), max_size=5).map(lambda cell: "x" + cell), min_size=1, max_size=6)


def _encode(row: list[str]) -> str:
    out = io.StringIO()
    csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(row)
    return out.getvalue()


def _parsed(spark, lines: list[str]) -> list[list[str]]:
    expected = [next(csv.reader([line])) if line else [""] for line in lines]
    width = max(map(len, expected))
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    found = csv_cells(df, "line", "cells", width, max(line.count(",") for line in lines) + 1).orderBy("i").collect()
    got = [[cell or "" for cell in row["cells"]] for row in found]
    assert got == [row + [""] * (width - len(row)) for row in expected]
    return got


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(records, min_size=1, max_size=10), odd=st.lists(stray, min_size=1, max_size=10))
def test_cells_match_csv_module(spark, rows, odd):
    _parsed(spark, [_encode(r) for r in rows] + [",".join(r) for r in odd])


def test_stray_quotes_and_long_records(spark):
    got = _parsed(spark, ['a1,Ruler 12" set,2025-06-01,100', '"' + '""' * 10_000 + '",x', 'a"b,c"d'])
    assert got[0][1] == 'Ruler 12" set'


def test_cells_beyond_the_width_are_left_out(spark):
    df = spark.createDataFrame([("a,b,c" + "," * 100_000,)], "line string")
    assert csv_cells(df, "line", "cells", 2, 100_003).first()["cells"] == ["a", "b"]
