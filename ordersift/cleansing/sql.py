"""DuckDB reference queries that independently compute the expected results of the cleansing queries."""

from collections.abc import Callable, Sequence

from ordersift.functions import sql
from ordersift.schema import ORDER_COLUMNS

ORDER_COLUMNS_SQL = ", ".join(ORDER_COLUMNS)
AUDIT_COLUMNS = "'2026-01-02 03:04:05' AS cleaned_at, '1.0.0' AS pipeline_version"

FAILURE_CONDITIONS = {
    "order_id": "coalesce(order_id, '') = ''",
    "customer_name": "coalesce(customer_name, '') = ''",
    "email": f"NOT coalesce({sql.is_email('email')}, true)",
    "order_date": "order_date IS NULL",
    "product": "coalesce(product, '') = ''",
    "quantity": "coalesce(quantity, 0) NOT BETWEEN 1 AND 10000",
    "unit_price": "coalesce(unit_price, 0) <= 0",
    "country": "coalesce(country, '') = ''",
}
_REQUIRED = ("order_id", "customer_name", "order_date", "product", "country")
_MISSING_REQUIRED_CONDITION = " OR ".join(
    FAILURE_CONDITIONS[name] for name in _REQUIRED
)
_FAILED_COLUMN_CASES = ", ".join(
    f"CASE WHEN {condition} THEN '{name}' END"
    for name, condition in FAILURE_CONDITIONS.items()
)
FAILED_COLUMNS = f"concat_ws(',', {_FAILED_COLUMN_CASES})"


def _replace_columns(
    query: str, columns: Sequence[str], build_expr: Callable[[str], str]
) -> str:
    return f"SELECT * REPLACE ({', '.join(f'{build_expr(name)} AS {name}' for name in columns)}) FROM ({query})"


def _lower_case(text: str) -> str:
    return f"lower({text})"


def normalized(query: str, columns: Sequence[str] = ORDER_COLUMNS) -> str:
    """Build SQL that normalises the string columns of ``query``."""
    query = _replace_columns(
        _replace_columns(query, columns, sql.trimmed), columns, sql.nulled
    )
    return _replace_columns(
        _replace_columns(query, ["customer_name", "country"], sql.titled),
        ["email", "status"],
        _lower_case,
    )


def _with_parsed_dates(query: str) -> str:
    return _replace_columns(
        query, ["order_date"], lambda text: f"({sql.parsed_date(text)})::VARCHAR"
    )


def _with_parsed_numbers(query: str) -> str:
    typed_query = _replace_columns(
        _replace_columns(query, ["quantity"], sql.parsed_integer),
        ["unit_price"],
        sql.parsed_double,
    )
    return f"SELECT *, {sql.round_to_cents('quantity * unit_price')} AS order_total FROM ({typed_query})"


def build_validation_query(query: str, columns: Sequence[str] = ORDER_COLUMNS) -> str:
    """Build SQL that parses the rows of ``query`` and adds ``failed_stage``."""
    return f"""
        SELECT *, CASE
            WHEN {_MISSING_REQUIRED_CONDITION} THEN 'required'
            WHEN {FAILURE_CONDITIONS["email"]} THEN 'email'
            WHEN {FAILURE_CONDITIONS["quantity"]} OR {FAILURE_CONDITIONS["unit_price"]} THEN 'numerics'
        END AS failed_stage
        FROM ({_with_parsed_numbers(_with_parsed_dates(normalized(query, columns)))})
    """


def build_cleansing_query(query: str, columns: Sequence[str] = ORDER_COLUMNS) -> str:
    """Build SQL that returns the deduplicated, valid orders from ``query`` with audit columns."""
    validation_query = build_validation_query(
        f"SELECT DISTINCT * FROM ({query})", columns
    )
    return f"SELECT * EXCLUDE (failed_stage), {AUDIT_COLUMNS} FROM ({validation_query}) WHERE failed_stage IS NULL"


_RAW_ROWS = f"SELECT object_key, line_no, {ORDER_COLUMNS_SQL} FROM raw_orders"

DISTINCT_RAW_ROWS = f"SELECT DISTINCT {ORDER_COLUMNS_SQL} FROM raw_orders"
TRIMMED_STRINGS = _replace_columns(_RAW_ROWS, ORDER_COLUMNS, sql.trimmed)
NULLED_SENTINELS = _replace_columns(_RAW_ROWS, ORDER_COLUMNS, sql.nulled)
TITLE_CASED = _replace_columns(
    "SELECT object_key, line_no, customer_name, country FROM raw_orders",
    ["customer_name", "country"],
    sql.titled,
)
LOWER_CASED = "SELECT object_key, line_no, lower(email) AS email, lower(status) AS status FROM raw_orders"
NORMALIZED_TEXT = normalized(_RAW_ROWS)
NORMALIZED_DATES = _with_parsed_dates(
    "SELECT object_key, line_no, order_date AS raw_date, order_date FROM raw_orders"
)

CAST_NUMBERS = _with_parsed_numbers(
    "SELECT object_key, line_no, quantity, unit_price FROM raw_orders"
)
CAST_QUANTITIES = f"SELECT object_key, line_no, quantity FROM ({CAST_NUMBERS})"
CAST_PRICES = f"SELECT object_key, line_no, unit_price FROM ({CAST_NUMBERS})"
RECOMPUTED_TOTALS = f"SELECT * REPLACE ({sql.round_to_cents('quantity * unit_price')} AS order_total) FROM order_archive"
RESTAMPED_ORDERS = f"SELECT * EXCLUDE (cleaned_at, pipeline_version), {AUDIT_COLUMNS} FROM order_archive"

EMAIL_VALIDATION_RESULTS = f"SELECT object_key, line_no, email, NOT ({FAILURE_CONDITIONS['email']}) AS accepted FROM ({NORMALIZED_TEXT})"
ROWS_WITH_REQUIRED_FIELDS = f"SELECT * FROM ({_with_parsed_dates(NORMALIZED_TEXT)}) WHERE NOT ({_MISSING_REQUIRED_CONDITION})"
QUANTITIES_IN_RANGE = (
    f"SELECT * FROM ({CAST_QUANTITIES}) WHERE quantity BETWEEN 1 AND 10000"
)
POSITIVE_PRICES = f"SELECT * FROM ({CAST_PRICES}) WHERE unit_price > 0"

CLEAN_ORDERS = build_cleansing_query(f"SELECT {ORDER_COLUMNS_SQL} FROM raw_orders")

COMBINED_SOURCES = f"""
    SELECT {ORDER_COLUMNS_SQL} FROM raw_orders
    UNION ALL BY NAME
    SELECT * REPLACE (order_id::VARCHAR AS order_id, quantity::VARCHAR AS quantity) FROM reseller_orders
"""
COMBINED_SOURCES_CLEANED = build_cleansing_query(
    COMBINED_SOURCES, (*ORDER_COLUMNS, "channel", "gift_note")
)
