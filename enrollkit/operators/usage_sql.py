"""Reference SQL (DuckDB dialect) for the viewing and app-usage queries (report
date 2025-06-15 where one is needed)."""

_CLEAN = """clean AS (
    SELECT * FROM (SELECT * FROM video_stats
                   QUALIFY row_number() OVER (PARTITION BY glob_unique_id) = 1)
    WHERE session_date IS NOT NULL AND time_watched_in_sec IS NOT NULL
      AND time_watched_in_sec >= 0 AND time_watched_in_sec <= 86400
)"""

_ON_DAY = "CAST(session_date AS DATE) = DATE '2025-06-15'"

CLEAN_VIDEO_STATS_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

DAILY_USAGE_SERIES_SQL = f"""
WITH {_CLEAN}
SELECT CAST(session_date AS DATE) AS date, count(*) AS records, count(DISTINCT user_id) AS users,
       sum(time_watched_in_sec) AS total_time
FROM clean GROUP BY 1
"""

BATCH_WATCH_TIME_SQL = f"""
WITH {_CLEAN}
SELECT batch_id, count(DISTINCT user_id) AS viewers, count(*) AS records,
       sum(time_watched_in_sec) AS watch_seconds, min(session_date) AS first_seen,
       max(session_date) AS last_seen
FROM clean GROUP BY batch_id
"""

PLATFORM_DAILY_SESSIONS_SQL = """
SELECT CAST(session_date AS DATE) AS date,
       coalesce(nullif(lower(regexp_replace(platform, '^\\s+|\\s+$', '', 'g')), ''), 'unknown') AS platform,
       count(*) AS sessions, count(DISTINCT user_id) AS users, CAST(sum(duration_sec) AS BIGINT) AS duration_sec
FROM user_activity WHERE session_date IS NOT NULL GROUP BY 1, 2
"""

DAILY_ACTIVE_VIEWERS_SQL = """
WITH a AS (SELECT DISTINCT CAST(session_date AS DATE) AS date, user_id FROM user_activity
           WHERE session_date IS NOT NULL),
v AS (SELECT DISTINCT CAST(session_date AS DATE) AS date, user_id FROM video_stats
      WHERE session_date IS NOT NULL),
dates AS (SELECT date FROM a UNION SELECT date FROM v)
SELECT dates.date,
       (SELECT count(*) FROM a WHERE a.date = dates.date) AS active_users,
       (SELECT count(*) FROM v WHERE v.date = dates.date) AS viewers,
       (SELECT count(*) FROM a JOIN v USING (date, user_id) WHERE a.date = dates.date) AS both
FROM dates
"""

SESSIONS_PER_USER_SQL = f"""
SELECT user_id, count(*) AS sessions FROM user_activity WHERE {_ON_DAY} GROUP BY user_id
"""

DAILY_USAGE_METRICS_SQL = f"""
SELECT CAST(session_date AS DATE) AS date, count(DISTINCT user_id) AS users,
       sum(time_watched_in_sec) AS total_time
FROM video_stats WHERE {_ON_DAY} GROUP BY 1
"""

COUNT_BY_KEYS_SQL = f"""
SELECT batch_id, type_id, count(*) AS total FROM video_stats WHERE {_ON_DAY}
GROUP BY batch_id, type_id ORDER BY total DESC, batch_id NULLS LAST, type_id NULLS LAST
"""

VIDEO_DAY_EXTRACT_SQL = f"""
SELECT glob_unique_id, batch_id, type_id, user_id, time_watched_in_sec_timestamp
FROM video_stats WHERE {_ON_DAY}
"""

APPROX_TOP_VIEWED_BATCHES_SQL = """
SELECT batch_id, count(*) AS records FROM video_stats GROUP BY batch_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM video_stats)
"""

BATCH_VIEWING_BY_WEEK_SQL = f"""
WITH {_CLEAN}
SELECT c.batch_id, CAST(floor((CAST(c.session_date AS DATE) - CAST(b.startdate AS DATE)) / 7) AS INTEGER) AS week,
       count(DISTINCT c.user_id) AS viewers, count(*) AS records, sum(c.time_watched_in_sec) AS watch_seconds
FROM clean c JOIN batches b ON c.batch_id = b._id
WHERE b.startdate IS NOT NULL
GROUP BY 1, 2
"""
