"""DuckDB reference queries that independently verify the results of the history queries."""

from ordersift.cleansing.sql import (
    CLEAN_ORDERS,
    ORDER_COLUMNS_SQL,
    build_validation_query,
)
from ordersift.functions.sql import REVENUE
from ordersift.schema import ORDER_COLUMNS

DUPLICATE_ROW_NUMBER = f"row_number() OVER (PARTITION BY {ORDER_COLUMNS_SQL} ORDER BY landed_at, object_key, line_no)"

_VERSIONS = f"""
    SELECT * REPLACE (nullif(status, '') AS status)
    FROM ({build_validation_query(f"SELECT * FROM raw_orders QUALIFY {DUPLICATE_ROW_NUMBER} = 1")})
    WHERE failed_stage IS NULL
"""


def _build_latest_versions_query(condition: str) -> str:
    return f"""
        SELECT {ORDER_COLUMNS_SQL}, order_total, landed_at, count(*) OVER (PARTITION BY order_id) AS versions
        FROM ({_VERSIONS})
        WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, object_key DESC, line_no DESC) = 1
    """


def _concat_matching_columns(predicate: str) -> str:
    return f"concat_ws(',', {', '.join(f"CASE WHEN {predicate.format(name)} THEN '{name}' END" for name in ORDER_COLUMNS)})"


LATEST_ORDER_VERSIONS = _build_latest_versions_query("true")

REFRESH_CHANGES = f"""
    SELECT n.order_id,
        CASE WHEN o.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
        CASE WHEN o.order_id IS NOT NULL THEN {_concat_matching_columns("o.{0} IS DISTINCT FROM n.{0}")} END AS changed_columns,
        o.status AS old_status, n.status AS new_status, o.order_total AS old_total, n.order_total AS new_total
    FROM ({LATEST_ORDER_VERSIONS}) n
    LEFT JOIN ({_build_latest_versions_query("landed_at < TIMESTAMP '2025-07-01'")}) o ON o.order_id = n.order_id
    WHERE changed_columns IS DISTINCT FROM ''
"""

ORDER_STATUS_HISTORY = f"""
    WITH starts AS (
        SELECT * FROM ({_VERSIONS})
        WINDOW arrival AS (PARTITION BY order_id ORDER BY landed_at, object_key, line_no)
        QUALIFY row_number() OVER arrival = 1 OR status IS DISTINCT FROM lag(status) OVER arrival
    )
    SELECT order_id, (row_number() OVER arrival)::INTEGER AS period_no, status,
        landed_at AS valid_from, lead(landed_at) OVER arrival AS valid_to
    FROM starts
    WINDOW arrival AS (PARTITION BY order_id ORDER BY landed_at, object_key, line_no)
"""

CONFLICTING_ORDER_IDS = f"""
    SELECT order_id, count(*) AS clean_rows, count(DISTINCT ({ORDER_COLUMNS_SQL})) AS variants,
        {_concat_matching_columns("count(DISTINCT [{0}]) > 1")} AS differing_columns
    FROM ({CLEAN_ORDERS})
    GROUP BY order_id
    HAVING count(*) > 1
"""

ARRIVAL_LAG = f"""
    WITH lags AS (
        SELECT strftime(landed_at, '%Y-%m') AS landing_month, (landed_at::DATE - order_date::DATE)::INTEGER AS days
        FROM ({_VERSIONS})
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at, object_key, line_no) = 1
    )
    SELECT landing_month, count(*) AS orders,
        count(*) FILTER (days > 30) AS late_orders, count(*) FILTER (days < 0) AS future_orders,
        list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_lag,
        list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_lag
    FROM lags
    GROUP BY landing_month
"""

OPEN_ORDER_BACKLOG = f"""
    SELECT country, status,
        CASE WHEN age < 0 THEN 'future' WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' ELSE '31+' END AS age_band,
        count(*) AS orders, {REVENUE} AS open_value
    FROM (SELECT *, DATE '2026-01-01' - order_date::DATE AS age FROM ({LATEST_ORDER_VERSIONS}))
    WHERE status IN ('pending', 'shipped')
    GROUP BY ALL
"""
