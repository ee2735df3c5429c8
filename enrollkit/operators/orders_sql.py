"""Reference SQL (DuckDB dialect) for the current version of each order."""

CURRENT_ORDERS_SQL = """
SELECT * FROM order_fact
QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY updatedat DESC) = 1
"""
