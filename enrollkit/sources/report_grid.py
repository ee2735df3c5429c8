"""Loading exported report tabs back into a typed enrollment-detail table.

A tab is a grid of text lines: often a preamble (title, period, generation time,
row count, blank line), then a header line, then CSV records. Tabs differ in
preamble, header spelling and column set, and cells are dirty. The loader:

1. finds each tab's header: the first line containing a marker word
   (``batchid``, ``_id``, ``name``, ``converteddate``, ignoring case), else its
   first line;
2. splits every later non-empty line into CSV cells with Spark's own CSV parser
   (comma, double quotes, doubled quotes as escape; a quote within an unquoted
   cell is an ordinary character);
3. maps header names (stripped, case ignored) to the 17 detail columns, with
   ``batch_name`` standing in for ``name`` and ``exam_2``/``exam`` for
   ``Exam_2``; absent columns are NULL;
4. types the cells: blank cells are NULL, dates are ``yyyy-MM-dd`` with an
   optional time, amounts are plain or exponent decimals (anything else is 0),
   and records without a date are dropped and counted.

Per-tab header facts are a small table (one row per tab) joined to the lines by
a size-checked broadcast; every line is parsed in parallel.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from enrollkit.functions.text import WHITESPACE, blank_to_null, strip_ws
from enrollkit.operators.joins import join_dimension
from enrollkit.schema import DETAIL_AMOUNTS, DETAIL_COLUMNS, DETAIL_DATES, LOADED_DETAIL

HEADER_MARKERS = ("batchid", "_id", "name", "converteddate")
# Header names that stand in for a detail column when it is absent.
HEADER_FALLBACKS = {"name": ("batch_name",), "Exam_2": ("exam",)}
DATE_FORMATS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
HEADER_ROW_LIMIT = 1_000_000


def _marker(line: Column, markers: tuple[str, ...], match: str) -> Column:
    """Whether a line names a marker: anywhere in its text ('substring', the
    default, so a title such as 'Tournament report' counts), or alone between
    two commas ('cell')."""
    if match == "substring":
        low = F.lower(line)
        return reduce(lambda a, b: a | b, [low.contains(m) for m in markers])
    if match == "cell":
        return line.rlike(rf'(?i)(^|,)[\s"]*({"|".join(map(re.escape, markers))})[\s"]*(,|$)')
    raise ValueError(f"unknown header match {match!r}")


def _commas(line: str) -> Column:
    return F.length(line) - F.length(F.replace(F.col(line), F.lit(",")))


def find_headers(lines: DataFrame, markers: tuple[str, ...] = HEADER_MARKERS,
                 match: str = "substring") -> DataFrame:
    """Per sheet: ``header_pos`` (position of the header line), ``header`` (its text) and
    ``most_commas`` (the most commas in any line).

    ``lines`` has ``sheet``, ``pos`` (any orderable position) and ``line``.
    """
    marked = F.when(_marker(F.col("line"), markers, match), F.col("pos"))
    return lines.groupBy("sheet").agg(
        F.coalesce(F.min(marked), F.min("pos")).alias("header_pos"),
        F.coalesce(F.min_by("line", marked), F.min_by("line", F.col("pos"))).alias("header"),
        F.max(_commas("line")).alias("most_commas"))


def report_header_detection(report_lines: DataFrame, markers: tuple[str, ...] = HEADER_MARKERS,
                            match: str = "substring") -> DataFrame:
    """Per tab: header line number, its text, and how many later lines are not empty."""
    lines = report_lines.withColumn("pos", F.col("line_no"))
    headers = find_headers(lines, markers, match)
    joined = _attach(lines, headers)
    counts = joined.groupBy("sheet").agg(F.count_if(
        (F.col("pos") > F.col("header_pos")) & (F.col("line") != "")).alias("data_lines"))
    return headers.join(counts, "sheet").select(
        "sheet", F.col("header_pos").cast("int").alias("header_line"), "header",
        F.col("data_lines").cast("bigint"))


def _attach(lines: DataFrame, per_sheet: DataFrame) -> DataFrame:
    """Join per-sheet facts to lines: broadcast while the sheet table is small,
    salted by position otherwise (one tab may hold most lines)."""
    return join_dimension(lines, per_sheet, "sheet", "inner", row_limit=HEADER_ROW_LIMIT,
                          salt_buckets=32, salt_by="pos")


def csv_cells(rows: DataFrame, line: str, cells: str, width: int, widest: int) -> DataFrame:
    """``rows`` with the first ``width`` cells of a CSV record as the array ``cells``; blank ones may be NULL.

    No record may have more than ``widest`` cells. A cell that goes on behind its closing quote, or
    has none, keeps its quotes.
    """
    schema = ", ".join(f"c{i} string" for i in range(width))
    record = F.from_csv(line, schema, {"quote": '"', "escape": '"', "maxColumns": str(widest), "lineSep": "\n"})
    # Behind a generator the parser runs once per record: later filters can't be moved before it.
    parsed = rows.select("*", F.explode(F.array(record)).alias("_record"))
    return parsed.withColumn(cells, F.array(*[F.col("_record")[f"c{i}"] for i in range(width)])).drop("_record")


def _column_positions(names: Column) -> dict[str, Column]:
    """1-based cell index of each detail column in a header's normalised names (0 when absent)."""
    positions = {}
    for column in DETAIL_COLUMNS:
        pos = F.array_position(names, column.lower())
        for alias in HEADER_FALLBACKS.get(column, ()):
            pos = F.when(pos > 0, pos).otherwise(F.array_position(names, alias))
        positions[column] = pos.cast("int")
    return positions


def parse_date(cell: Column) -> Column:
    value = strip_ws(cell)
    return F.coalesce(*[F.try_to_date(value, fmt) for fmt in DATE_FORMATS])


def parse_amount(cell: Column) -> Column:
    return F.coalesce(cell.try_cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))


def _layouts(lines: DataFrame, markers: tuple[str, ...], match: str) -> tuple[DataFrame, int, int]:
    """Per tab, where its header stands and which of its cells holds each detail column; the most
    cells in any header and in any line."""
    headers = find_headers(lines, markers, match)
    sizes = headers.agg(F.max(_commas("header")).alias("header"), F.max("most_commas").alias("line")).first()
    width, widest = (sizes["header"] or 0) + 1, (sizes["line"] or 0) + 1
    named = csv_cells(headers, "header", "_names", width, widest)
    positions = _column_positions(F.transform("_names", lambda c: F.lower(strip_ws(c))))
    return named.select("sheet", "header_pos", F.array(*positions.values()).alias("_pos")), width, widest


def tab_records(lines: DataFrame, markers: tuple[str, ...] = HEADER_MARKERS, match: str = "substring") -> DataFrame:
    """Every record of every tab, typed: ``sheet``, ``pos``, the 17 detail columns and ``outcome``: 'blank'
    when all its cells are empty or white space, 'undated' when it has no valid ``converteddate``, else 'loaded'.
    """
    return _typed_records(lines, *_layouts(lines, markers, match))


def _typed_records(lines: DataFrame, layout: DataFrame, width: int, widest: int) -> DataFrame:
    records = csv_cells(_attach(lines, layout).filter((F.col("pos") > F.col("header_pos")) & (F.col("line") != "")),
                        "line", "_cells", width, widest)
    typed = []
    for i, column in enumerate(DETAIL_COLUMNS):
        pos = F.element_at(F.col("_pos"), i + 1)
        raw = blank_to_null(F.when(pos > 0, F.get(F.col("_cells"), pos - 1)))
        if column in DETAIL_DATES:
            value = parse_date(raw)
        elif column in DETAIL_AMOUNTS:
            value = parse_amount(raw)
        else:
            value = raw
        typed.append(value.cast(LOADED_DETAIL[column].dataType).alias(column))
    # Cells beyond the header's are not parsed, but text in them makes a record more than blank.
    blank = (F.forall("_cells", lambda c: c.isNull() | (strip_ws(c) == ""))
             & (F.translate("line", f',"{WHITESPACE}', "") == ""))
    rows = records.select("sheet", "pos", *typed, blank.alias("_blank"))
    outcome = F.when(F.col("_blank"), "blank").when(F.col("converteddate").isNull(), "undated").otherwise("loaded")
    return rows.withColumn("outcome", outcome).drop("_blank")


def tab_import_report(records: DataFrame, report_lines: DataFrame, wanted: list[str] | None = None) -> DataFrame:
    """Per wanted tab (by default every one): whether it was 'loaded', or 'skipped' as there is no such
    tab, and how many of its records (see ``tab_records``) are blank, undated and loaded. Names compare exactly."""
    present = report_lines.select("sheet").distinct()
    if wanted is None:
        tabs = present.withColumn("status", F.lit("loaded"))
    else:
        listed = records.sparkSession.createDataFrame([(name,) for name in dict.fromkeys(wanted)], "sheet string")
        found = present.withColumn("_found", F.lit(True))
        tabs = listed.join(found, "sheet", "left").select(
            "sheet", F.when(F.col("_found"), "loaded").otherwise("skipped").alias("status"))
    outcomes = ("blank", "undated", "loaded")
    counts = records.groupBy("sheet").agg(F.count(F.lit(1)).alias("records"), *[
        F.count_if(F.col("outcome") == name).alias(f"{name}_records") for name in outcomes])
    return tabs.join(counts, "sheet", "left").select("sheet", "status", *[
        F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
        for name in ("records", *[f"{name}_records" for name in outcomes])])


@dataclass
class LoadedTabs:
    """Result of loading report tabs.

    ``rows``: the typed 17-column table. ``unreadable``: tabs skipped because
    their header names no detail column. ``dropped``: an observation holding
    ``missing_date``, the records dropped for a missing date, filled once
    ``rows`` has been computed by an action.
    """

    rows: DataFrame
    unreadable: DataFrame
    dropped: Observation


def load_lines(lines: DataFrame, markers: tuple[str, ...] = HEADER_MARKERS,
               match: str = "substring") -> LoadedTabs:
    """Typed detail rows from tab lines (``sheet``, ``pos``, ``line``)."""
    layout, width, widest = _layouts(lines, markers, match)
    known = F.exists("_pos", lambda p: p > 0)
    dropped = Observation("load_enrollments")
    observed = _typed_records(lines, layout.filter(known), width, widest).observe(
        dropped, F.count_if(F.col("outcome") == "undated").alias("missing_date"))
    unreadable = layout.filter(~known).select("sheet")
    return LoadedTabs(observed.filter(F.col("outcome") == "loaded").select(*DETAIL_COLUMNS), unreadable, dropped)


def load_enrollments(report_lines: DataFrame, markers: tuple[str, ...] = HEADER_MARKERS,
                     match: str = "substring") -> LoadedTabs:
    """Typed detail rows from the report-lines table (sheet, line_no, line)."""
    lines = report_lines.select("sheet", F.col("line_no").alias("pos"), "line")
    return load_lines(lines, markers, match)


def union_sources(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; absent columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_report_files(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, list[str]]:
    """Lines of exported CSV tab files as (sheet, pos, line), and the paths that
    could not be read.

    Each file is one tab. Text files carry no line numbers, so a line's position
    is (start of its file block, row id), which orders lines within a file
    however the file is split across tasks.
    """
    readable, failed = [], []
    for path in paths:
        try:
            spark.read.text(path).schema  # resolves the path without reading data
            readable.append(path)
        except Exception:  # a missing or unreadable input is skipped and reported
            failed.append(path)
    if not readable:
        empty = spark.createDataFrame([], "sheet string, pos struct<block:bigint,row:bigint>, line string")
        return empty, failed
    text = spark.read.text(readable).select(
        F.col("_metadata.file_path").alias("sheet"),
        F.struct(F.col("_metadata.file_block_start").alias("block"),
                 F.monotonically_increasing_id().alias("row")).alias("pos"),
        F.col("value").alias("line"))
    return text, failed


def empty_detail(spark: SparkSession) -> DataFrame:
    """Zero rows with the 17 loaded-detail columns."""
    return spark.createDataFrame([], LOADED_DETAIL)

