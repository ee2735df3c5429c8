"""Reference SQL (DuckDB dialect) for the reports on buyers and viewers."""

from enrollkit.operators.usage_sql import CLEAN_VIDEO_STATS_SQL

_STARTS = f"""
WITH views AS ({CLEAN_VIDEO_STATS_SQL}),
starts AS (SELECT user_id, min(converteddate) AS start
           FROM enrollment_detail JOIN order_buyers ON orderid = _id WHERE user_id IS NOT NULL GROUP BY user_id)
"""

BUYER_RETENTION_SQL = f"""
{_STARTS}, active AS (
    SELECT strftime(start, '%Y-%m') AS cohort, CAST(floor((CAST(session_date AS DATE) - start) / 7) AS INTEGER) AS week,
           count(DISTINCT user_id) AS active_buyers
    FROM starts JOIN views USING (user_id) WHERE CAST(session_date AS DATE) >= start GROUP BY 1, 2),
cohorts AS (SELECT strftime(start, '%Y-%m') AS cohort, count(*) AS buyers FROM starts GROUP BY 1)
SELECT cohort, week, buyers, active_buyers, CAST(active_buyers AS DOUBLE) / buyers AS retention
FROM active JOIN cohorts USING (cohort)
"""

VIEWER_CONVERSION_SQL = f"""
{_STARTS}, viewers AS (SELECT user_id, CAST(min(session_date) AS DATE) AS seen FROM views GROUP BY user_id)
SELECT strftime(seen, '%Y-%m') AS year_month, count(*) AS viewers,
       count(*) FILTER (WHERE start < seen) AS enrolled_before,
       count(*) FILTER (WHERE start >= seen) AS converted,
       count(*) FILTER (WHERE start IS NULL) AS not_enrolled,
       CAST(count(*) FILTER (WHERE start >= seen) AS DOUBLE)
           / nullif(count(*) - count(*) FILTER (WHERE start < seen), 0) AS conversion_rate
FROM viewers LEFT JOIN starts USING (user_id) GROUP BY 1
"""
