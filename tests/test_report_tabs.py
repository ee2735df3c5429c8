"""Loading exported report tabs: compared with a plain-Python loader built on the
``csv`` module, and on hand-built tabs with odd lines."""

from __future__ import annotations

import csv
import os
from datetime import date, datetime
from decimal import Decimal, InvalidOperation

import duckdb
import pytest

from enrollkit.operators import profile
from enrollkit.plans import jobs
from enrollkit.schema import DETAIL_AMOUNTS, DETAIL_COLUMNS, DETAIL_DATES, REPORT_LINES
from enrollkit.sources import report_grid
from enrollkit.sources.report_grid_sql import REPORT_HEADER_DETECTION_SQL
from enrollkit.sources.tables import read_table
from tests.conftest import tables
from tests.oracle import assert_same

MARKERS = ("batchid", "_id", "name", "converteddate")


def _blank(v):
    return v is None or v.strip() == ""


def _date(v):
    if _blank(v):
        return None
    for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S"):
        try:
            return datetime.strptime(v.strip(), fmt).date()
        except ValueError:
            pass
    return None


def _amount(v):
    if _blank(v) or "_" in v:
        return Decimal("0.00")
    try:
        d = Decimal(v.strip())
    except InvalidOperation:
        return Decimal("0.00")
    if not d.is_finite() or abs(d) >= Decimal(10) ** 16:
        return Decimal("0.00")
    return d.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


def load_by_hand(sheets: dict[str, list[tuple[int, str]]]) -> list[tuple]:
    """Straightforward single-machine loader giving the expected rows."""
    out = []
    for lines in sheets.values():
        lines = sorted(lines)
        header_at = next((i for i, (_, l) in enumerate(lines)
                          if any(m in l.lower() for m in MARKERS)), 0)
        names = [c.strip().lower() for c in next(csv.reader([lines[header_at][1]]))]
        pos = {}
        for col in DETAIL_COLUMNS:
            key = col.lower()
            alt = {"name": "batch_name", "exam_2": "exam"}.get(key)
            pos[col] = names.index(key) if key in names else (
                names.index(alt) if alt and alt in names else None)
        if all(p is None for p in pos.values()):
            continue
        for _, line in lines[header_at + 1:]:
            if line == "":
                continue
            cells = next(csv.reader([line]))
            if all(_blank(c) for c in cells):
                continue
            row = []
            for col in DETAIL_COLUMNS:
                p = pos[col]
                v = cells[p] if p is not None and p < len(cells) else None
                v = None if _blank(v) else v
                if col in DETAIL_DATES:
                    v = _date(v)
                elif col in DETAIL_AMOUNTS:
                    v = _amount(v)
                row.append(v)
            if row[DETAIL_COLUMNS.index("converteddate")] is not None:
                out.append(tuple(row))
    return out


def _sheets_of(location):
    con = duckdb.connect()
    rows = con.execute(f"SELECT sheet, line_no, line FROM "
                       f"read_parquet('{os.path.join(location, 'report_lines.parquet')}')").fetchall()
    sheets = {}
    for sheet, no, line in rows:
        sheets.setdefault(sheet, []).append((no, line))
    return sheets


def _norm(rows):
    return sorted((tuple("" if v is None else str(v) for v in r) for r in rows))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_loader_matches_plain_python(spark, scale):
    loaded = report_grid.load_enrollments(read_table(spark, tables(scale), "report_lines"))
    got = [tuple(r) for r in loaded.rows.collect()]
    expected = load_by_hand(_sheets_of(tables(scale)))
    assert len(got) == len(expected)
    assert _norm(got) == _norm(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_header_detection_matches_sql(spark, scale):
    df = report_grid.report_header_detection(read_table(spark, tables(scale), "report_lines"))
    assert_same(df, tables(scale), REPORT_HEADER_DETECTION_SQL)


HEADER = ",".join(DETAIL_COLUMNS)


def _row(**cells):
    values = {c: "" for c in DETAIL_COLUMNS}
    values.update({"_id": "x", "converteddate": "2025-03-01", "net_amount": "10"})
    values.update(cells)
    return ",".join(values[c] for c in DETAIL_COLUMNS)


def _tab_lines(spark, sheets):
    rows = [(sheet, i + 1, line) for sheet, lines in sheets.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, REPORT_LINES)


def test_hand_built_tabs(spark):
    # Invented report tabs covering the layouts the loader must tolerate.
    sheets = {
        "standard": ["Enrollment Report", "Period: 2025-03", "Generated: 2025-03-31 09:00:00",
                     "Total Rows: 3", "", HEADER, _row(net_amount="12.5"), _row(net_amount="1e3"),
                     _row(net_amount="n/a"), "", ",,,,", _row(net_amount='"1,234"'),
                     _row(converteddate="2025-02-30"), _row(converteddate=""),
                     _row(converteddate="2025-03-01 00:00:00", name='"Say ""hi"", all"')],
        "bare": [HEADER, _row(_id="b1")],
        "false header": ["Tournament report", "title line", HEADER, _row(_id="f1")],
        "aliased": [" _id , batchid, batch_name , exam_2, exam,converteddate,net_amount",
                    "a1,b1,  Padded Batch ,NEET,Foundation,2025-03-02,5"],
        "no marker": ["x,y", "1,2"],
    }
    loaded = report_grid.load_enrollments(_tab_lines(spark, sheets))
    rows = loaded.rows.collect()
    by_sheet_ids = [r["_id"] for r in rows]
    amounts = sorted(r["net_amount"] for r in rows if r["_id"] == "x")
    assert Decimal("12.50") in amounts and Decimal("1000.00") in amounts
    assert amounts.count(Decimal("0.00")) == 2  # 'n/a' and '1,234'
    assert "b1" in by_sheet_ids
    # 'Tournament' contains the marker 'name', so the title is taken for the
    # header: the tab names no detail column and is skipped.
    assert "f1" not in by_sheet_ids
    aliased = [r for r in rows if r["_id"] == "a1"][0]
    assert aliased["name"] == "  Padded Batch " and aliased["Exam_2"] == "NEET"
    assert aliased["converteddate"] == date(2025, 3, 2)
    quoted = [r for r in rows if r["name"] == 'Say "hi", all']
    assert len(quoted) == 1 and quoted[0]["converteddate"] == date(2025, 3, 1)
    assert sorted(r["sheet"] for r in loaded.unreadable.collect()) == ["false header", "no marker"]
    assert loaded.dropped.get["missing_date"] == 2


def test_title_with_marker_word_is_taken_for_header(spark):
    # A made-up title that contains the marker word 'name'.
    sheets = {"t": ["Report by name", HEADER, _row(_id="z1")]}
    loaded = report_grid.load_enrollments(_tab_lines(spark, sheets))
    assert loaded.rows.count() == 0
    assert [r["sheet"] for r in loaded.unreadable.collect()] == ["t"]


def test_nothing_loads_gives_zero_rows_with_the_columns(spark):
    loaded = report_grid.load_enrollments(spark.createDataFrame([], REPORT_LINES))
    assert loaded.rows.count() == 0 and tuple(loaded.rows.columns) == DETAIL_COLUMNS


def test_reads_csv_files_and_reports_missing_ones(spark, scratch):
    first = os.path.join(scratch, "tab1.csv")
    with open(first, "w") as fh:
        fh.write("\n".join(["Enrollment Report", "Total Rows: 2", "", HEADER, _row(_id="c1"),
                            _row(_id="c2", name='"A, B"')]) + "\n")
    second = os.path.join(scratch, "tab2.csv")
    with open(second, "w") as fh:
        fh.write("\n".join(["_id,converteddate,net_amount", "d1,2025-04-01,7"]) + "\n")
    lines, failed = report_grid.read_report_files(spark, [first, second, os.path.join(scratch, "gone.csv")])
    loaded = report_grid.load_lines(lines)
    ids = sorted(r["_id"] for r in loaded.rows.collect())
    assert ids == ["c1", "c2", "d1"]
    assert failed == [os.path.join(scratch, "gone.csv")]
    plan_of_d1 = [r["plan"] for r in loaded.rows.collect() if r["_id"] == "d1"]
    assert plan_of_d1 == [None]


def test_profiles(spark):
    loaded = report_grid.load_enrollments(read_table(spark, tables("sf0.01"), "report_lines")).rows
    expected = load_by_hand(_sheets_of(tables("sf0.01")))
    prof = profile.dataset_profile(loaded).first()
    idx = DETAIL_COLUMNS.index
    assert prof["rows"] == len(expected)
    assert prof["first_date"] == min(r[idx("converteddate")] for r in expected)
    assert prof["batches"] == len({r[idx("name")] for r in expected if r[idx("name")] is not None})
    card = {r["column_name"]: r for r in profile.cardinality_profile(loaded).collect()}
    assert len(card) == 9
    distinct_plans = len({r[idx("plan")] for r in expected if r[idx("plan")] is not None})
    assert card["plan"]["distinct_values"] == distinct_plans
    assert card["plan"]["low_cardinality"] == (distinct_plans / len(expected) < 0.5)


def test_whole_cell_matching_ignores_marker_words_in_titles(spark):
    # Made-up tab whose title contains the marker word 'name'.
    sheets = {"t": ["Report by name", HEADER, _row(_id="z1")]}
    loaded = report_grid.load_enrollments(_tab_lines(spark, sheets), match="cell")
    assert [r["_id"] for r in loaded.rows.collect()] == ["z1"]


def test_union_sources_fills_absent_columns(spark):
    a = spark.createDataFrame([("x", "1")], "_id string, plan string")
    b = spark.createDataFrame([("y",)], "_id string")
    rows = sorted(tuple(r) for r in report_grid.union_sources([a, b, a]).collect())
    assert rows == [("x", "1"), ("x", "1"), ("y", None)]


def test_short_records_load_with_missing_cells(spark):
    from enrollkit.sources.report_grid import load_enrollments

    # Made-up tab: the last record stops after its second cell.
    lines = ["_id,batchid,converteddate,net_amount", "a1,b1,2025-06-01,100", "a2,b2"]
    df = spark.createDataFrame([("tab", i, line) for i, line in enumerate(lines, 1)], "sheet string, line_no int, line string")
    assert load_enrollments(df).rows.count() == 1


def test_import_report_counts_every_record_once(spark):
    # Made-up tabs; one is only a title, one has a stray quote, text behind the header's cells and blank records.
    sheets = {
        "good": ["_id,converteddate,name", 'a1,2025-06-01,Ruler 12" set', "a2,,x", "", ",,", '" ","",', ",,,,note", "a1,2025-06-01,y"],
        "title": ["Nothing here"],
        "no header": ["x,y", "1,2", ","],
    }
    lines = _tab_lines(spark, sheets)
    records = report_grid.tab_records(lines.select("sheet", lines["line_no"].alias("pos"), "line"))
    report = report_grid.tab_import_report(records, lines, ["good", "title", "no header", "Good", "Good"])
    got = {r["sheet"]: tuple(r)[1:] for r in report.collect()}
    assert got == {"good": ("loaded", 6, 2, 2, 2), "title": ("loaded", 0, 0, 0, 0), "no header": ("loaded", 2, 1, 1, 0),
                   "Good": ("skipped", 0, 0, 0, 0)}
    assert report_grid.tab_import_report(records, lines).count() == 3


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_imported_tabs_agree_with_the_loader(spark, scale):
    report = jobs.tab_import_report(spark, tables(scale)).collect()
    assert all(r["records"] == r["blank_records"] + r["undated_records"] + r["loaded_records"] for r in report)
    assert sum(r["loaded_records"] for r in report) == jobs.load_enrollments(spark, tables(scale)).count()
