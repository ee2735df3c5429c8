"""Reference SQL (DuckDB dialect) for what the publishing jobs report they wrote. The view
``earlier_detail`` is the enrollment detail of the orders as they stood on 2025-11-07 at 09:00."""

from enrollkit.operators.analysis_sql import ENROLLMENT_SUMMARY_SQL

SUMMARY_REPORT_PUBLISH_SQL = f"""
SELECT count(*) AS rows, CAST(coalesce(sum(total_orders), 0) AS BIGINT) AS total_orders
FROM ({ENROLLMENT_SUMMARY_SQL})
"""

MONTHLY_DETAIL_PUBLISH_SQL = """
WITH m AS (SELECT strftime(converteddate, '%Y-%m') AS year_month, count(*) AS rows
           FROM enrollment_detail GROUP BY 1)
SELECT year_month, rows, (rows + 6) * 17 AS cells,
       CAST(sum(rows) OVER (ORDER BY year_month) AS BIGINT) AS running_rows,
       CAST(sum(rows) OVER () AS BIGINT) AS total_rows
FROM m
"""

DAILY_REFRESH_SQL = f"""
WITH d AS (SELECT * FROM enrollment_detail)
SELECT 'detail' AS output, count(*) AS rows FROM d HAVING count(*) > 0
UNION ALL
SELECT 'month ' || strftime(converteddate, '%Y-%m'), count(*) FROM d GROUP BY 1
UNION ALL
SELECT 'summary', count(*) FROM ({ENROLLMENT_SUMMARY_SQL})
"""

MONTH_RESTATEMENT_SQL = """
WITH b AS (SELECT strftime(converteddate, '%Y-%m') AS year_month, _id, earlier_detail AS r FROM earlier_detail),
a AS (SELECT strftime(converteddate, '%Y-%m') AS year_month, _id, enrollment_detail AS r FROM enrollment_detail),
m AS (SELECT year_month, count(b.r) AS before_rows, count(a.r) AS after_rows,
             count(*) FILTER (WHERE b.r IS NULL) AS added, count(*) FILTER (WHERE a.r IS NULL) AS removed,
             count(*) FILTER (WHERE a.r IS NOT NULL AND b.r IS NOT NULL AND a.r IS DISTINCT FROM b.r) AS changed
      FROM b FULL JOIN a USING (year_month, _id) GROUP BY year_month)
SELECT *, added + removed + changed > 0 AS restated FROM m
"""
