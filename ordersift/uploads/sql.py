"""Independent DuckDB reference implementations of the queries over uploaded files."""

from ordersift.cleansing.sql import ORDER_COLUMNS_SQL, build_validation_query
from ordersift.functions.sql import (
    REVENUE,
    inferred_type,
    parsed_date,
    parsed_double,
    round_to_cents,
)
from ordersift.schema import ORDER_COLUMNS

IS_ORDER_FILE = "starts_with(object_key, 'raw/orders/')"

# Common table expressions: ``lines``, each file's header in ``headers``, and its rows in ``data_rows``.
PARSED_FILES_CTES = r"""
    lines AS (
        SELECT object_key, (row_number() OVER (PARTITION BY object_key ORDER BY line_no))::INTEGER AS file_line,
            CASE WHEN file_line = 1 AND line_text[1] = chr(65279) THEN line_text[2:] ELSE line_text END AS line
        FROM upload_lines
    ), filled AS (
        SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY file_line) AS place,
            list_transform(
                regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1),
                lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
            ) AS fields
        FROM lines
        WHERE trim(line, ' ') <> ''
    ), headers AS (
        SELECT object_key, line AS header_line,
            list_transform(fields, lambda field: lower(trim(coalesce(field, ''), ' '))) AS names
        FROM filled
        WHERE place = 1
    ), data_rows AS (
        SELECT * FROM filled JOIN headers USING (object_key) WHERE place > 1
    )
"""

FIELDS_BY_NAME = ", ".join(
    f"fields[list_position(names, '{name}')] AS {name}" for name in ORDER_COLUMNS
)

ROWS_BY_HEADER = f"""
    WITH {PARSED_FILES_CTES}
    SELECT object_key, {FIELDS_BY_NAME}, fields[list_position(names, 'coupon_code')] AS coupon_code
    FROM data_rows
    WHERE {IS_ORDER_FILE} AND list_contains(names, 'order_id')
"""

FILE_AUDIT = f"""
    WITH {PARSED_FILES_CTES}, files AS (
        SELECT object_key, coalesce(any_value(names), []) AS found, {list(ORDER_COLUMNS)} AS wanted,
            count(*) FILTER (trim(line, ' ') = '') AS blank_lines
        FROM lines LEFT JOIN headers USING (object_key)
        WHERE {IS_ORDER_FILE}
        GROUP BY object_key
    ), placed AS (
        SELECT *, [list_position(found, name) FOR name IN wanted IF list_contains(found, name)] AS places FROM files
    )
    SELECT object_key,
        coalesce(array_to_string([name FOR name IN wanted IF NOT list_contains(found, name)], ','), '')
            AS missing_columns,
        coalesce(array_to_string([name FOR name IN found IF NOT list_contains(wanted, name)], ','), '')
            AS extra_columns,
        places <> list_sort(places) AS reordered,
        count(line) AS data_rows,
        count(*) FILTER (len(fields) < len(names)) AS short_rows,
        count(*) FILTER (len(fields) > len(names)) AS long_rows,
        count(*) FILTER (line = header_line) AS repeated_headers,
        blank_lines
    FROM placed LEFT JOIN data_rows USING (object_key)
    GROUP BY object_key, wanted, found, places, blank_lines
"""

FILE_SCHEMAS = f"""
    WITH {PARSED_FILES_CTES}, named AS (
        SELECT object_key, generate_subscripts(names, 1)::INTEGER AS ordinal, unnest(names) AS column_name FROM headers
    )
    SELECT object_key, ordinal, column_name, {inferred_type("fields[ordinal]")} AS data_type,
        count(fields[ordinal]) AS filled_rows
    FROM named LEFT JOIN data_rows USING (object_key)
    GROUP BY object_key, ordinal, column_name
"""

SCHEMA_CHANGE_LOG = f"""
    WITH {PARSED_FILES_CTES}, types AS (
        SELECT object_key, column_name, arg_min(data_type, ordinal) AS data_type FROM ({FILE_SCHEMAS}) GROUP BY ALL
    ), steps AS (
        SELECT object_key,
            lag(object_key) OVER (PARTITION BY regexp_replace(object_key, '/?[^/]*$', '') ORDER BY object_key)
                AS previous_key
        FROM (SELECT DISTINCT object_key FROM data_rows)
    ), compared AS (
        SELECT s.object_key, column_name, previous_key,
            max(data_type) FILTER (t.object_key = previous_key) AS old_type,
            max(data_type) FILTER (t.object_key = s.object_key) AS new_type
        FROM steps s JOIN types t ON t.object_key IN (s.object_key, previous_key)
        WHERE previous_key IS NOT NULL
        GROUP BY ALL
    )
    SELECT object_key, column_name, previous_key,
        CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END AS change,
        old_type, new_type
    FROM compared
    WHERE old_type IS DISTINCT FROM new_type
"""


def _build_select_by_name(folder: str, *columns: str) -> str:
    fields = ", ".join(
        f"fields[list_position(names, '{name}')] AS {name}" for name in columns
    )
    return f"SELECT {fields}, object_key, file_line FROM data_rows WHERE starts_with(object_key, 'raw/{folder}/')"


_DEDUPLICATED_UPLOADS = f"""
    SELECT * FROM ({_build_select_by_name("orders", *ORDER_COLUMNS)})
    QUALIFY row_number() OVER (PARTITION BY {ORDER_COLUMNS_SQL} ORDER BY object_key, file_line) = 1
"""

FULFILMENT_BY_COUNTRY = f"""
    WITH {PARSED_FILES_CTES}, latest AS (
        SELECT * FROM ({build_validation_query(_DEDUPLICATED_UPLOADS)})
        WHERE failed_stage IS NULL
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY object_key DESC, file_line DESC) = 1
    ), shipments AS (
        SELECT trim(order_id, ' ') AS shipped_id, min({parsed_date("shipped_on")}) AS first_shipped
        FROM ({_build_select_by_name("shipments", "order_id", "shipped_on")})
        GROUP BY 1
    ), latest_refunds AS (
        SELECT CASE WHEN upper(trim(refund_id, ' ')) NOT IN ('', 'NULL') THEN trim(refund_id, ' ') END AS id,
            trim(order_id, ' ') AS refunded_id, {parsed_double("amount")} AS paid, lower(trim(approved, ' ')) AS verdict
        FROM ({_build_select_by_name("refunds", "refund_id", "order_id", "amount", "approved")})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY id, CASE WHEN id IS NULL THEN (refunded_id, paid, verdict) END
            ORDER BY object_key DESC, file_line DESC
        )
    ), refunds AS (
        SELECT refunded_id, sum(paid) AS refund
        FROM latest_refunds
        WHERE verdict = 'true' AND paid > 0 AND isfinite(paid)
        GROUP BY 1
    )
    SELECT country, count(*) AS orders, count(shipped_id) AS shipped_orders,
        count(*) FILTER (first_shipped < order_date::DATE) AS shipped_before_ordered,
        count(refunded_id) AS refunded_orders,
        {REVENUE} AS revenue, coalesce({round_to_cents("sum(refund)")}, 0) AS refunded,
        {round_to_cents("revenue - refunded")} AS net_revenue,
        median(first_shipped - order_date::DATE) FILTER (first_shipped >= order_date::DATE) AS days_to_ship
    FROM latest LEFT JOIN shipments ON shipped_id = order_id LEFT JOIN refunds ON refunded_id = order_id
    GROUP BY country
"""
