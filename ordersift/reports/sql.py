"""Independent DuckDB reference implementations of the reports."""

from ordersift.cleansing.sql import CLEAN_ORDERS
from ordersift.functions.sql import REVENUE, iso_date, round_to_cents

DATED_ORDERS = f"SELECT *, {iso_date('order_date')} AS order_day FROM order_archive"


def revenue_by_status(source_query: str) -> str:
    """Build a query for order count and revenue by status over the result of ``source_query``."""
    return f"""
        SELECT nullif(status, '') AS status, count(*) AS orders, {REVENUE} AS revenue
        FROM ({source_query})
        GROUP BY 1
        ORDER BY revenue DESC, 1
    """


ORDER_COUNT = "SELECT count(*) AS total_clean_orders FROM order_archive"
REVENUE_BY_STATUS = revenue_by_status(CLEAN_ORDERS)
ORDERS_BY_COUNTRY = "SELECT country, count(*) AS orders FROM order_archive GROUP BY 1 ORDER BY orders DESC, country"
TOP_COUNTRIES = f"{ORDERS_BY_COUNTRY} LIMIT 10"
SINGLE_CUSTOMER_ORDERS = (
    "SELECT * FROM order_archive WHERE customer_name = 'Ilvara Tessomund'"
)
FIRST_ORDERS = "SELECT * FROM order_archive ORDER BY ALL NULLS FIRST LIMIT 5"

REVENUE_CUBE = f"""
    SELECT ['order_month,country,status', 'order_month,country', 'order_month,status', 'order_month',
            'country,status', 'country', 'status', 'all'][grouping(order_month, country, status) + 1] AS grouped_by,
        order_month, country, status, count(*) AS orders, {REVENUE} AS revenue
    FROM (SELECT *, order_day::VARCHAR AS day_text, day_text[:7] AS order_month FROM ({DATED_ORDERS}))
    GROUP BY CUBE (order_month, country, status)
    HAVING count(*) > 0
"""

DAILY_REVENUE_TREND = f"""
    WITH days AS (
        SELECT country, order_day, count(*) AS orders, sum(order_total) AS amount
        FROM ({DATED_ORDERS})
        WHERE order_day IS NOT NULL AND isfinite(order_total)
        GROUP BY ALL
    )
    SELECT country, order_day, orders, {round_to_cents("amount")} AS revenue,
        {round_to_cents("sum(amount) OVER seven_days")} AS revenue_7d, {round_to_cents("sum(amount) OVER so_far")} AS revenue_ytd
    FROM days
    WINDOW seven_days AS (PARTITION BY country ORDER BY order_day RANGE INTERVAL 6 DAYS PRECEDING),
        so_far AS (PARTITION BY country, year(order_day) ORDER BY order_day)
"""

TOP_PRODUCTS_BY_COUNTRY = f"""
    WITH sales AS (
        SELECT country, product, sum(quantity)::BIGINT AS units, {REVENUE} AS revenue
        FROM order_archive
        WHERE isfinite(order_total)
        GROUP BY ALL
    )
    SELECT country, (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, product))::INTEGER AS "position",
        product, units, revenue
    FROM sales
    QUALIFY "position" <= 3
"""

CUSTOMER_SUMMARY = f"""
    SELECT customer_name, count(*) AS order_rows, count(DISTINCT order_id) AS distinct_orders,
        count(DISTINCT email) AS emails, {REVENUE} AS revenue, min(order_day) AS first_order,
        max(order_day) AS last_order, first(product ORDER BY product_rows DESC, product) AS top_product
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_name, product) AS product_rows FROM ({DATED_ORDERS}))
    GROUP BY customer_name
"""

CUSTOMER_COHORTS = f"""
    WITH counts AS (
        SELECT left(first_day::VARCHAR, 7) AS cohort_month,
            date_diff('month', first_day, order_day)::INTEGER AS months_since,
            count(DISTINCT customer_name) AS customers
        FROM (SELECT *, min(order_day) OVER (PARTITION BY customer_name) AS first_day FROM ({DATED_ORDERS}))
        WHERE order_day IS NOT NULL
        GROUP BY ALL
    )
    SELECT *, customers / first(customers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS retention
    FROM counts
"""
