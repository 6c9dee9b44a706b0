"""DuckDB reference queries that independently compute the expected output of the jobs."""

from ordersift.cleansing.sql import (
    AUDIT_COLUMNS,
    FAILED_COLUMNS,
    ORDER_COLUMNS_SQL,
    build_validation_query,
)
from ordersift.functions.sql import REVENUE, nulled, titled, trimmed
from ordersift.history.sql import LATEST_ORDER_VERSIONS
from ordersift.quality.sql import ROW_OUTCOMES
from ordersift.reports.sql import TOP_COUNTRIES, revenue_by_status
from ordersift.schema import PUBLISHED_SCHEMA
from ordersift.sources.sql import PUBLISHED_ARCHIVE, as_published

QUARANTINED_ROWS = f"""
    SELECT object_key, line_no, stage,
        CASE WHEN stage <> 'duplicates' THEN {FAILED_COLUMNS} END AS failed_columns, raw.*
    FROM ({ROW_OUTCOMES})
    WHERE stage IS NOT NULL
"""

PUBLISHED_COLUMN_FILL = " UNION ALL ".join(f"""
    SELECT {ordinal} AS ordinal, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
        {field.name == "status"} AS is_partition, count({field.name}) AS filled_rows
    FROM ({PUBLISHED_ARCHIVE})
    """ for ordinal, field in enumerate(PUBLISHED_SCHEMA, start=1))

STANDARD_REPORT_SUMMARY = f"""
    SELECT 'total_clean_orders' AS report, 1 AS "position", NULL::VARCHAR AS label, count(*) AS orders,
        NULL::DOUBLE AS revenue
    FROM order_archive
    UNION ALL
    SELECT 'revenue_by_status', (row_number() OVER (ORDER BY revenue DESC, status))::INTEGER, status, orders, revenue
    FROM ({revenue_by_status("SELECT * FROM order_archive")})
    UNION ALL
    SELECT 'top_countries', (row_number() OVER (ORDER BY orders DESC, country))::INTEGER, country, orders, NULL
    FROM ({TOP_COUNTRIES})
"""

COMPLETED_SALES_BY_PRODUCT = f"""
    SELECT product, count(*) AS orders, sum(quantity)::BIGINT AS units, {REVENUE} AS revenue
    FROM order_archive
    WHERE status = 'completed'
    GROUP BY product
"""

ARCHIVE_AFTER_UPSERT = as_published(f"""
    WITH latest AS ({LATEST_ORDER_VERSIONS})
    SELECT * FROM order_archive WHERE order_id NOT IN (SELECT order_id FROM latest)
    UNION ALL
    SELECT {ORDER_COLUMNS_SQL}, order_total, {AUDIT_COLUMNS} FROM latest
""")

_OLD_ROWS = """
    SELECT * REPLACE (quantity::VARCHAR AS quantity, unit_price::VARCHAR AS unit_price), order_archive AS stored
    FROM order_archive
    WHERE pipeline_version <> '1.0.0'
"""
_BACKFILLED = f"""
    WITH old AS ({build_validation_query(f"SELECT * EXCLUDE (order_total) FROM ({_OLD_ROWS})")})
    SELECT *, NULL::VARCHAR AS failed_stage FROM order_archive WHERE pipeline_version = '1.0.0'
    UNION ALL SELECT {ORDER_COLUMNS_SQL}, order_total, {AUDIT_COLUMNS}, NULL FROM old WHERE failed_stage IS NULL
    UNION ALL SELECT stored.*, failed_stage FROM old WHERE failed_stage IS NOT NULL
"""
ARCHIVE_AFTER_BACKFILL = (
    f"SELECT * EXCLUDE (failed_stage), failed_stage FROM ({as_published(_BACKFILLED)})"
)

ERASURE_RECEIPT = f"""
    WITH stored AS (
        SELECT 'raw_orders' AS table_name, customer_name, email, status FROM raw_orders
        UNION ALL SELECT 'reseller_orders', customer_name, NULL, status FROM reseller_orders
        UNION ALL SELECT 'order_archive', customer_name, email, status FROM order_archive
    ), judged AS (
        SELECT table_name, nullif(lower({nulled(trimmed("status"))}), '') AS status,
            {titled(trimmed("customer_name"))} = 'Ilvara Tessomund'
                OR lower({trimmed("email")}) = 'ilvara.tessomund@postvane.example' AS is_theirs
        FROM stored
    )
    SELECT table_name, status, count(*) FILTER (is_theirs) AS erased_rows, count(*) - erased_rows AS kept_rows
    FROM judged
    GROUP BY table_name, status
"""
