"""Reference SQL (DuckDB dialect) for the enrollment summary, the analyses and the
order quality checks. Besides source tables they read views: ``enrollment_detail``
holds the enrollment detail, ``first_version_detail`` that of the orders' first
versions, and ``owned_orders`` the qualifying orders with exam category and owner."""

from enrollkit.operators.orders_sql import CURRENT_ORDERS_SQL

_D = "d AS (SELECT * FROM enrollment_detail)"

ENROLLMENT_SUMMARY_SQL = """
SELECT converteddate, name AS batch_name, Exam_2, order_type, type_2 AS plan_type,
       batch_eligibility, leader_fin,
       count(*) AS total_orders,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS total_revenue,
       CAST(sum(coupondiscount) AS DECIMAL(28,2)) AS total_discount,
       CAST(sum(donationamount) AS DECIMAL(28,2)) AS total_donation,
       CAST(sum(ADD_ON_STORE) AS DECIMAL(38,2)) AS total_addon_store,
       CAST(sum(net_amount) AS DOUBLE) / count(*) AS avg_order_value
FROM enrollment_detail GROUP BY ALL
ORDER BY converteddate DESC, batch_name NULLS LAST, Exam_2 NULLS LAST, order_type NULLS LAST,
         plan_type NULLS LAST, batch_eligibility NULLS LAST, leader_fin NULLS LAST
"""

UPGRADE_SHARE_BY_EXAM_SQL = f"""
WITH {_D}
SELECT strftime(converteddate, '%Y-%m') AS year_month, Exam_2,
       count(*) FILTER (WHERE order_type = 'PRIMARY') AS primary_orders,
       count(*) FILTER (WHERE order_type = 'UPGRADE') AS upgrade_orders,
       CAST(count(*) FILTER (WHERE order_type = 'UPGRADE') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE order_type IN ('PRIMARY', 'UPGRADE')), 0) AS upgrade_share,
       CAST(sum(net_amount) FILTER (WHERE order_type = 'UPGRADE') AS DECIMAL(28,2)) AS upgrade_revenue
FROM d GROUP BY ALL
"""

ADDON_ATTACH_RATE_BY_BATCH_SQL = f"""
WITH {_D}
SELECT name, count(*) AS enrollments, count(ADD_ON_STORE) AS with_addon,
       CAST(count(ADD_ON_STORE) AS DOUBLE) / count(*) AS attach_rate,
       CAST(sum(ADD_ON_STORE) AS DECIMAL(38,2)) AS addon_revenue,
       CAST(sum(ADD_ON_STORE) AS DOUBLE) / nullif(CAST(sum(net_amount) AS DOUBLE), 0) AS addon_to_course
FROM d GROUP BY name
"""

COUPON_USAGE_SQL = f"""
WITH {_D}
SELECT upper(regexp_replace(couponcode, '^\\s+|\\s+$', '', 'g')) AS code, count(*) AS enrollments,
       CAST(sum(coupondiscount) AS DECIMAL(28,2)) AS discount,
       CAST(sum(net_amount) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT couponid) AS coupon_ids
FROM d WHERE couponcode IS NOT NULL GROUP BY 1
"""

ENROLLMENT_LEAD_DAYS_SQL = f"""
WITH {_D}
SELECT name,
       count(*) FILTER (WHERE converteddate - startdate < 0) AS before_start,
       count(*) FILTER (WHERE converteddate - startdate BETWEEN 0 AND 6) AS first_week,
       count(*) FILTER (WHERE converteddate - startdate >= 7) AS later,
       count(*) FILTER (WHERE startdate IS NULL) AS unknown_start,
       count(*) AS enrollments
FROM d GROUP BY name
"""

TIER_MIX_BY_BATCH_SQL = f"""
WITH {_D}
SELECT name, type_2, count(*) AS enrollments, CAST(sum(net_amount) AS DECIMAL(28,2)) AS revenue,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY name) AS share_of_batch
FROM d GROUP BY name, type_2
"""

LABELED_DAILY_REVENUE_SQL = f"""
WITH {_D}
SELECT converteddate,
       strftime(converteddate, '%d %b %Y') AS display_date,
       strftime(converteddate, '%Y-%m-%d') AS iso_date,
       strftime(converteddate, '%Y-%m') AS month_key,
       format('{{:,}}', count(*)) AS enrollments_label,
       CASE WHEN sum(net_amount) IS NULL THEN '₹0'
            ELSE '₹' || printf('%.2f', CAST(sum(net_amount) AS DOUBLE) / 10000000) || ' Cr' END AS revenue_label
FROM d GROUP BY converteddate
"""

CATEGORY_REVISION_IMPACT_SQL = """
WITH c AS (SELECT converteddate, count(*) AS n, CAST(sum(net_amount) AS DECIMAL(28,2)) AS r
           FROM enrollment_detail GROUP BY 1),
     f AS (SELECT converteddate, count(*) AS n, CAST(sum(net_amount) AS DECIMAL(28,2)) AS r
           FROM first_version_detail GROUP BY 1)
SELECT coalesce(c.converteddate, f.converteddate) AS converteddate,
       coalesce(c.n, 0) AS current_orders, coalesce(f.n, 0) AS first_orders,
       c.r AS current_revenue, f.r AS first_revenue,
       coalesce(c.n, 0) <> coalesce(f.n, 0) OR c.r IS DISTINCT FROM f.r AS changed
FROM c FULL OUTER JOIN f ON c.converteddate = f.converteddate
"""

UNMAPPED_CATEGORIES_SQL = """
SELECT Exam_2, count(*) AS orders, CAST(sum(order_price) AS DECIMAL(28,2)) AS revenue
FROM owned_orders WHERE leader_fin = 'TBA' GROUP BY Exam_2 ORDER BY orders DESC, Exam_2 NULLS LAST
"""

OWNER_MONTHLY_REVENUE_SQL = """
SELECT strftime(CAST(order_time AS DATE), '%Y-%m') AS year_month, leader_fin, Exam_2,
       count(*) AS orders, count(upgradedfrom) AS upgrades,
       CAST(sum(order_price) AS DECIMAL(28,2)) AS revenue
FROM owned_orders GROUP BY ALL
"""

LATE_ORDER_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT * FROM order_fact WHERE order_time IS NOT NULL),
v AS (SELECT orderid, count(DISTINCT updatedat) AS versions FROM r GROUP BY orderid)
SELECT strftime(order_time, '%Y-%m') AS year_month, count(*) AS rows,
       count(*) FILTER (WHERE updatedat > order_time + INTERVAL 24 HOUR) AS late_rows,
       count(DISTINCT r.orderid) FILTER (WHERE versions > 1) AS revised_orders
FROM r JOIN v USING (orderid) GROUP BY 1
"""

SOURCE_VALIDATION_SQL = f"""
WITH cur AS ({CURRENT_ORDERS_SQL})
SELECT 'repeated_order_rows' AS "check",
       (SELECT count(*) FROM order_fact) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_fact)) AS failing
UNION ALL SELECT 'revised_orders', (SELECT count(*) FROM (SELECT orderid FROM order_fact GROUP BY orderid
                                                          HAVING count(DISTINCT updatedat) > 1))
UNION ALL SELECT 'orders_without_time', (SELECT count(*) FROM cur WHERE order_time IS NULL)
UNION ALL SELECT 'orders_unknown_batch', (SELECT count(*) FROM cur WHERE productid IS NOT NULL
                                          AND productid NOT IN (SELECT _id FROM batches WHERE _id IS NOT NULL))
UNION ALL SELECT 'orders_without_product', (SELECT count(*) FROM cur WHERE productid IS NULL)
UNION ALL SELECT 'plans_unknown_batch', (SELECT count(*) FROM batch_plans
                                         WHERE batchid NOT IN (SELECT _id FROM batches WHERE _id IS NOT NULL))
UNION ALL SELECT 'addons_unknown_order', (SELECT count(*) FROM store_orders WHERE batch_order_id IS NOT NULL
                                          AND batch_order_id NOT IN (SELECT orderid FROM order_fact))
UNION ALL SELECT 'duplicate_batch_ids', (SELECT count(*) - count(DISTINCT _id) FROM batches)
"""

BATCH_ENGAGEMENT_SQL = f"""
WITH {_D},
v AS (SELECT * FROM (SELECT DISTINCT * FROM video_stats)
      WHERE session_date IS NOT NULL AND time_watched_in_sec BETWEEN 0 AND 86400),
e AS (SELECT batchid, count(*) AS enrollments, CAST(sum(net_amount) AS DECIMAL(28,2)) AS revenue
      FROM d WHERE batchid IS NOT NULL GROUP BY batchid),
w AS (SELECT batch_id, count(DISTINCT user_id) AS viewers, sum(time_watched_in_sec) AS watch_seconds
      FROM v GROUP BY batch_id)
SELECT e.batchid, e.enrollments, e.revenue, coalesce(w.viewers, 0) AS viewers, w.watch_seconds
FROM e LEFT JOIN w ON e.batchid = w.batch_id
"""

REPORT_RECONCILIATION_SQL = f"""
WITH {_D},
t AS (SELECT CAST(count(*) AS DECIMAL(38,2)) AS rows, CAST(sum(net_amount) AS DECIMAL(38,2)) AS revenue,
             CAST(count(*) FILTER (WHERE order_type IN ('PRIMARY', 'UPGRADE')) AS DECIMAL(38,2)) AS typed
      FROM d),
s AS (SELECT CAST(coalesce(sum(total_orders), 0) AS DECIMAL(38,2)) AS orders,
             CAST(sum(total_revenue) AS DECIMAL(38,2)) AS revenue
      FROM ({ENROLLMENT_SUMMARY_SQL})),
m AS (SELECT CAST(coalesce(sum(n), 0) AS DECIMAL(38,2)) AS month_rows
      FROM (SELECT strftime(converteddate, '%Y-%m') AS ym, count(*) AS n FROM d GROUP BY 1))
SELECT 'summary_orders_equal_detail_rows' AS "check", t.rows AS expected, s.orders AS actual,
       t.rows IS NOT DISTINCT FROM s.orders AS ok FROM t, s
UNION ALL SELECT 'summary_revenue_equals_detail_revenue', t.revenue, s.revenue,
       t.revenue IS NOT DISTINCT FROM s.revenue FROM t, s
UNION ALL SELECT 'month_rows_add_up_to_detail_rows', t.rows, m.month_rows,
       t.rows IS NOT DISTINCT FROM m.month_rows FROM t, m
UNION ALL SELECT 'primary_plus_upgrade_equal_rows', t.rows, t.typed, t.rows IS NOT DISTINCT FROM t.typed FROM t
"""

PLAN_PRICE_REALISATION_SQL = """
WITH offers AS (
    SELECT p._id, p.batchid, p.price, p.displayorder,
           CASE WHEN lower(businessoffering) LIKE '%pro%' THEN 'PRO'
                WHEN lower(businessoffering) LIKE '%infinity%' THEN 'INFINITY' ELSE 'BATCH' END AS tier
    FROM batch_plans p WHERE status = 'Active' AND batchid IN (SELECT _id FROM batches)),
listed AS (SELECT batchid, tier, arg_max(struct_pack(price := price), _id).price AS list_price
           FROM offers WHERE tier <> 'BATCH' OR displayorder = 1 GROUP BY ALL),
sold AS (SELECT batchid, type_2 AS tier, count(*) AS orders, CAST(coalesce(sum(net_amount), 0) AS DOUBLE) / count(*) AS mean_order_value,
                CAST(coalesce(sum(coupondiscount), 0) AS DOUBLE) / count(*) AS mean_discount
         FROM enrollment_detail GROUP BY ALL)
SELECT sold.batchid, sold.tier, list_price, orders, mean_order_value, mean_discount,
       mean_order_value / nullif(CAST(list_price AS DOUBLE), 0) AS realisation
FROM sold LEFT JOIN listed USING (batchid, tier)
"""

ADDON_PURCHASES_SQL = """
SELECT product_title, quantity, count(*) AS total FROM store_orders
WHERE createdat >= TIMESTAMP '2025-11-04' AND createdat < TIMESTAMP '2025-11-05'
GROUP BY ALL ORDER BY total DESC, product_title NULLS LAST, quantity NULLS LAST
"""
