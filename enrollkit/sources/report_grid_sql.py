"""Reference SQL (DuckDB dialect) for header detection over the report lines."""

REPORT_HEADER_DETECTION_SQL = """
WITH h AS (
    SELECT sheet,
           coalesce(min(line_no) FILTER (WHERE lower(line) LIKE '%batchid%' OR lower(line) LIKE '%\\_id%' ESCAPE '\\'
                                         OR lower(line) LIKE '%name%' OR lower(line) LIKE '%converteddate%'),
                    min(line_no)) AS header_line
    FROM report_lines GROUP BY sheet
)
SELECT h.sheet, CAST(h.header_line AS INTEGER) AS header_line,
       max(l.line) FILTER (WHERE l.line_no = h.header_line) AS header,
       count(*) FILTER (WHERE l.line_no > h.header_line AND l.line <> '') AS data_lines
FROM h JOIN report_lines l USING (sheet) GROUP BY h.sheet, h.header_line
"""
