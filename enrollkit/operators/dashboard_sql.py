"""Reference SQL (DuckDB dialect) for the dashboard queries under the default
filter state (no date bounds, no list filters): every detail row is kept and
the trailing window is anchored on the latest date. They read a view
``enrollment_detail`` that holds the enrollment detail."""

_D = "d AS (SELECT * FROM enrollment_detail)"
_A = "a AS (SELECT max(converteddate) AS anchor FROM d)"
_WINDOW = "converteddate BETWEEN (SELECT anchor FROM a) - 7 AND (SELECT anchor FROM a)"

FILTER_ENROLLMENTS_SQL = "SELECT * FROM enrollment_detail"

KPI_CARDS_SQL = f"""
WITH {_D}, {_A}
SELECT count(*) AS total_enrollments,
       count(*) FILTER (WHERE converteddate >= (SELECT anchor FROM a) - 7) AS last7_enrollments,
       coalesce(CAST(sum(net_amount) AS DOUBLE) / 10000000, 0) AS revenue_cr
FROM d
"""

TOP_BATCHES_SQL = f"""
WITH {_D}
SELECT name, count(*) AS enrollments,
       CAST(row_number() OVER (ORDER BY count(*) DESC, name NULLS LAST) AS INTEGER) AS rank
FROM d GROUP BY name ORDER BY rank LIMIT 15
"""

DAILY_ENROLLMENT_SQL = f"""
WITH {_D}, {_A}
SELECT converteddate, count(*) AS enrollments FROM d WHERE {_WINDOW}
GROUP BY converteddate ORDER BY converteddate
"""

DAILY_REVENUE_SQL = f"""
WITH {_D}, {_A}
SELECT converteddate, CAST(sum(net_amount) AS DOUBLE) / 10000000 AS revenue_cr FROM d WHERE {_WINDOW}
GROUP BY converteddate ORDER BY converteddate
"""

DAILY_ENROLLMENT_BY_BATCH_SQL = f"""
WITH {_D}, {_A}
SELECT converteddate, name, count(*) AS enrollments FROM d WHERE {_WINDOW}
GROUP BY converteddate, name ORDER BY converteddate, name NULLS LAST
"""

EXAM_DISTRIBUTION_SQL = f"""
WITH {_D}
SELECT Exam_2, count(*) AS enrollments,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM d GROUP BY Exam_2 ORDER BY enrollments DESC, Exam_2 NULLS LAST
"""

ELIGIBILITY_DISTRIBUTION_SQL = f"""
WITH {_D}
SELECT batch_eligibility, count(*) AS enrollments,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM d GROUP BY batch_eligibility ORDER BY enrollments DESC, batch_eligibility NULLS LAST
"""

REVENUE_BY_EXAM_SQL = f"""
WITH {_D}
SELECT Exam_2, CAST(sum(net_amount) AS DOUBLE) / 10000000 AS revenue_cr
FROM d GROUP BY Exam_2 ORDER BY sum(net_amount) DESC NULLS LAST, Exam_2 NULLS LAST
"""

TOP_EXAMS_BY_REVENUE_SQL = f"""
WITH {_D}
SELECT Exam_2, CAST(sum(net_amount) AS DOUBLE) / 10000000 AS revenue_cr,
       CAST(row_number() OVER (ORDER BY sum(net_amount) DESC NULLS LAST, Exam_2 NULLS LAST) AS INTEGER) AS rank
FROM d GROUP BY Exam_2 ORDER BY rank LIMIT 10
"""

ENROLLMENT_BY_BATCH_SQL = f"""
WITH {_D}
SELECT name, count(*) AS enrollments FROM d GROUP BY name ORDER BY enrollments DESC, name NULLS LAST
"""

AVERAGE_ORDER_VALUE_SQL = f"""
WITH {_D}
SELECT count(*) AS enrollments, CAST(sum(net_amount) AS DOUBLE) / nullif(count(*), 0) AS avg_order_value
FROM d
"""

_FIRST_EXAM = "first(Exam_2 ORDER BY converteddate, _id) FILTER (WHERE Exam_2 IS NOT NULL)"
_FIRST_LEADER = "first(leader_fin ORDER BY converteddate, _id) FILTER (WHERE leader_fin IS NOT NULL)"

BATCH_SUMMARY_SQL = f"""
WITH {_D}
SELECT name, {_FIRST_EXAM} AS exam,
       CAST(sum(net_amount) AS DOUBLE) / 10000000 AS revenue_cr,
       printf('%d Primary, %d Upgrade', count(*) FILTER (WHERE order_type = 'PRIMARY'),
              count(*) FILTER (WHERE order_type = 'UPGRADE')) AS order_mix,
       {_FIRST_LEADER} AS leader,
       count(*) AS enrollments
FROM d GROUP BY name ORDER BY enrollments DESC, name NULLS LAST
"""

SUMMARY_TOTALS_SQL = f"""
WITH {_D}
SELECT count(*) AS total_enrollments,
       coalesce(CAST(sum(net_amount) AS DOUBLE) / 10000000, 0) AS revenue_cr,
       CAST(count(DISTINCT name) + coalesce(max(CASE WHEN name IS NULL THEN 1 END), 0) AS BIGINT) AS batches
FROM d
"""

BATCH_SUMMARY_EXPORT_SQL = f"""
WITH {_D},
b AS (
    SELECT name AS batch_name, count(*) AS total_enrollments, {_FIRST_EXAM} AS exam_category,
           CAST(sum(net_amount) AS DOUBLE) / 10000000 AS revenue_cr,
           count(*) FILTER (WHERE order_type = 'PRIMARY') AS primary_orders,
           count(*) FILTER (WHERE order_type = 'UPGRADE') AS upgrade_orders,
           {_FIRST_LEADER} AS leader, FALSE AS is_total
    FROM d GROUP BY name
)
SELECT * FROM (
    SELECT * FROM b
    UNION ALL
    SELECT 'TOTAL', CAST(coalesce(sum(total_enrollments), 0) AS BIGINT), NULL,
           coalesce(sum(revenue_cr), 0), CAST(coalesce(sum(primary_orders), 0) AS BIGINT),
           CAST(coalesce(sum(upgrade_orders), 0) AS BIGINT), NULL, TRUE
    FROM b
) ORDER BY is_total, total_enrollments DESC, batch_name NULLS LAST
"""

FACET_VALUES_SQL = f"""
WITH {_D}
SELECT value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT name AS value FROM d WHERE name IS NOT NULL) ORDER BY position
"""

DETAIL_PREVIEW_SQL = """
SELECT * FROM enrollment_detail ORDER BY converteddate DESC, _id LIMIT 50
"""
