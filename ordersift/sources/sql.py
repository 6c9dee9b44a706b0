"""DuckDB reference SQL that independently computes the expected results of the read and write queries."""

from ordersift.functions.sql import REVENUE

WATCHED = "starts_with(object_key, 'raw/orders/') AND ends_with(object_key, '.csv')"

CREATION_EVENTS = """
    SELECT * FROM (
        SELECT notice_id, sent_at, generate_subscripts(records, 1)::INTEGER AS record_no,
            unnest(records, recursive := true)
        FROM arrival_notices
    )
    WHERE starts_with(event_name, 'ObjectCreated:')
"""
TRIGGER_EVENTS = f"SELECT * FROM ({CREATION_EVENTS}) WHERE {WATCHED}"


def as_published(query: str) -> str:
    """Wrap a query to match a published table on read: status comes last, and an empty status becomes null."""
    return f"SELECT * EXCLUDE (status), nullif(status, '') AS status FROM ({query})"


PUBLISHED_ARCHIVE = as_published("SELECT * FROM order_archive")

CHOSEN_STATUSES = f"""
    SELECT * FROM ({PUBLISHED_ARCHIVE}) WHERE status IN ('pending', 'shipped/partial', '01') OR status IS NULL
"""

CUSTOMER_PRODUCT_SALES = f"""
    SELECT customer_name, product, count(*) AS orders, {REVENUE} AS revenue FROM order_archive GROUP BY ALL
"""
