"""Independent DuckDB reference implementations of the data quality queries."""

from ordersift.cleansing.sql import (
    FAILURE_CONDITIONS,
    CLEAN_ORDERS,
    FAILED_COLUMNS,
    ORDER_COLUMNS_SQL,
    build_validation_query,
    normalized,
)
from ordersift.functions import sql
from ordersift.history.sql import DUPLICATE_ROW_NUMBER
from ordersift.quality.repairs import REPAIRS
from ordersift.schema import ORDER_COLUMNS
from ordersift.sources.sql import CREATION_EVENTS, TRIGGER_EVENTS, WATCHED

_RAW_VALUES = f"struct_pack({ORDER_COLUMNS_SQL}) AS raw"
_DISTINCT_ROWS = build_validation_query(
    f"SELECT DISTINCT {ORDER_COLUMNS_SQL}, {_RAW_VALUES} FROM raw_orders"
)

ROW_OUTCOMES = f"""
    SELECT *, CASE WHEN copy_number > 1 THEN 'duplicates' ELSE failed_stage END AS stage
    FROM ({build_validation_query(f"SELECT *, {_RAW_VALUES}, {DUPLICATE_ROW_NUMBER} AS copy_number FROM raw_orders")})
"""

QUALITY_FUNNEL = f"""
    WITH drops AS (
        SELECT stage_no, s.stage, count(o.stage) AS rows_dropped
        FROM (VALUES (1, 'duplicates'), (2, 'required'), (3, 'email'), (4, 'numerics')) s(stage_no, stage)
        LEFT JOIN ({ROW_OUTCOMES}) o ON o.stage = s.stage
        GROUP BY ALL
    ), remaining AS (
        SELECT *, ((SELECT count(*) FROM raw_orders) - sum(rows_dropped) OVER (ORDER BY stage_no))::BIGINT AS rows_out
        FROM drops
    )
    SELECT stage_no, stage, rows_out + rows_dropped AS rows_in, rows_dropped, rows_out FROM remaining
"""

RUN_SUMMARY = f"""
    SELECT count(*) AS raw_rows, count(*) - count(stage) AS clean_rows, count(stage) AS removed_rows
    FROM ({ROW_OUTCOMES})
"""

_VIOLATION_COUNT = " + ".join(
    f"({condition})::INTEGER" for condition in FAILURE_CONDITIONS.values()
)
_ROWS_WITH_VIOLATION_COUNT = (
    f"SELECT *, {_VIOLATION_COUNT} AS broken FROM ({_DISTINCT_ROWS})"
)
RULE_VIOLATION_COUNTS = f"WITH parsed AS ({_ROWS_WITH_VIOLATION_COUNT})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) AS failing_rows, count(*) FILTER (broken = 1) AS only_failure_rows
    FROM parsed WHERE {condition}
    """ for name, condition in FAILURE_CONDITIONS.items()
)

REPAIR_COUNTS = (
    f"WITH kept AS (SELECT * FROM ({_DISTINCT_ROWS}) WHERE failed_stage IS NULL)"
    + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
        count(*) FILTER (raw.{name} LIKE ' %' OR raw.{name} LIKE '% ') AS trimmed,
        count(raw.{name}) - count({name}) AS nulled,
        count(*) FILTER ({name} <> trim(raw.{name}, ' ')) AS rewritten
    FROM kept
    """ for name in ORDER_COLUMNS if name not in ("quantity", "unit_price"))
)

REJECTED_REVENUE = f"""
    WITH dropped AS (
        SELECT failed_stage, order_total, survivor IS NULL AS lost,
            lost AND quantity BETWEEN 1 AND 10000 AND unit_price > 0 AND isfinite(order_total) AS priced
        FROM ({_DISTINCT_ROWS})
        LEFT JOIN (SELECT DISTINCT order_id AS survivor FROM ({CLEAN_ORDERS})) ON survivor = order_id
    )
    SELECT stage, count(failed_stage) AS dropped_rows, count(*) FILTER (lost) AS lost_rows,
        count(*) FILTER (priced) AS priced_rows,
        coalesce({sql.round_to_cents("sum(order_total) FILTER (priced)")}, 0) AS lost_value
    FROM (VALUES ('required'), ('email'), ('numerics')) s(stage)
    LEFT JOIN dropped ON failed_stage = stage
    GROUP BY stage
"""

_OUTCOME_COUNTS = """
    count(*) AS raw_rows,
    count(*) FILTER (stage = 'duplicates') AS duplicate_rows,
    count(*) FILTER (stage = 'required') AS required_rows,
    count(*) FILTER (stage = 'email') AS email_rows,
    count(*) FILTER (stage = 'numerics') AS numerics_rows,
    count(*) FILTER (stage IS NULL) AS clean_rows,
    (required_rows + email_rows + numerics_rows) / nullif(raw_rows - duplicate_rows, 0) AS reject_rate
"""

FILE_QUALITY_SCORECARD = (
    f"SELECT object_key, {_OUTCOME_COUNTS} FROM ({ROW_OUTCOMES}) GROUP BY object_key"
)

UPLOADER_QUALITY = f"""
    WITH owners AS (
        SELECT object_key, first(uploader ORDER BY sent_at, notice_id, record_no) AS uploader
        FROM ({CREATION_EVENTS})
        WHERE uploader IS NOT NULL
        GROUP BY object_key
    )
    SELECT uploader, count(DISTINCT object_key) AS files, {_OUTCOME_COUNTS}
    FROM ({ROW_OUTCOMES}) LEFT JOIN owners USING (object_key)
    GROUP BY uploader
"""

REJECT_RESOLUTIONS = f"""
    WITH originals AS (
        SELECT *, row_number() OVER (ORDER BY landed_at, object_key, line_no) AS place
        FROM ({ROW_OUTCOMES})
        WHERE copy_number = 1 AND order_id <> ''
    )
    SELECT order_id, count(stage) AS rejected_rows,
        max(landed_at) FILTER (stage IS NOT NULL) AS last_rejected_at,
        arg_max({FAILED_COLUMNS}, place) FILTER (stage IS NOT NULL) AS failed_columns,
        max(landed_at) FILTER (stage IS NULL) AS last_valid_at,
        CASE WHEN last_valid_at IS NULL THEN 'missing' WHEN arg_max(stage IS NULL, place) THEN 'resolved' ELSE 'stale'
        END AS outcome
    FROM originals
    GROUP BY order_id
    HAVING rejected_rows > 0
"""


def _repair_column(column: str) -> str:
    value = sql.trimmed(column)
    for pattern, replacement in REPAIRS[column].items():
        value = f"regexp_replace({value}, '{pattern}', '{replacement.replace('$', '\\')}', 'g')"
    return f"nullif({value}, '') AS {column}"


_REPAIRED_ROWS = f"""
    SELECT * REPLACE ({", ".join(map(_repair_column, REPAIRS))}) FROM (
        SELECT raw.*, object_key, line_no, landed_at, {FAILED_COLUMNS} AS repaired_columns
        FROM ({ROW_OUTCOMES})
        WHERE stage <> 'duplicates'
    )
"""
REPAIRED_REJECTS = f"""
    SELECT raw.*, object_key, line_no, landed_at, repaired_columns
    FROM ({build_validation_query(f"SELECT *, {_RAW_VALUES} FROM ({_REPAIRED_ROWS})")})
    WHERE failed_stage IS NULL
"""

DAILY_REJECT_RATES = f"""
    WITH days AS (
        SELECT landed_at::DATE AS landing_day, count(*) AS raw_rows, count(failed_stage) AS rejected_rows
        FROM ({build_validation_query("SELECT * FROM raw_orders")})
        GROUP BY ALL
    ), rates AS (
        SELECT *, rejected_rows / raw_rows AS reject_rate,
            sum(rejected_rows) OVER earlier / sum(raw_rows) OVER earlier AS baseline_rate
        FROM days
        WINDOW earlier AS (ORDER BY landing_day RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
    )
    SELECT *, coalesce(reject_rate > 2 * baseline_rate, false) AS alert FROM rates
"""

_FORMAT_NAMES = " ".join(
    f"WHEN {sql.parsed_date('order_date', date_format)} IS NOT NULL THEN '{name}'"
    for name, date_format in {**sql.STRPTIME_FORMATS, "m/d/y": "%m/%d/%Y"}.items()
)
_CLASSIFIED_DATES = f"""
    SELECT object_key, line_no, order_date, {sql.parsed_date("order_date")} AS parsed,
        CASE {_FORMAT_NAMES}
            WHEN upper(trim(coalesce(order_date, ''), ' ')) IN ('', 'NULL') THEN 'missing' ELSE 'unparsed'
        END AS date_format
    FROM raw_orders
"""

DATE_FORMAT_USAGE = f"""
    SELECT object_key, date_format, count(*) AS date_rows,
        count(*) FILTER (
            date_format IN ('d/m/y', 'd-m-y') AND day(parsed) <= 12 AND day(parsed) <> month(parsed)
        ) AS ambiguous_rows
    FROM ({_CLASSIFIED_DATES})
    GROUP BY ALL
"""

MONTH_FIRST_DATES = f"""
    WITH readings AS (
        SELECT object_key, line_no, order_date AS raw_date,
            {sql.parsed_date("order_date", "%d/%m/%Y")} AS read_date,
            {sql.parsed_date("order_date", "%m/%d/%Y")} AS meant_date
        FROM raw_orders
    ), month_first AS (
        SELECT object_key FROM readings
        GROUP BY object_key
        HAVING count(meant_date) FILTER (read_date IS NULL) > greatest(2, count(read_date) FILTER (meant_date IS NULL))
    )
    SELECT *, CASE WHEN read_date IS NULL THEN 'recovered' ELSE 'corrected' END AS repair
    FROM readings SEMI JOIN month_first USING (object_key)
    WHERE meant_date IS NOT NULL AND read_date IS DISTINCT FROM meant_date
"""

RECONCILED_ARRIVALS = f"""
    WITH files AS (
        SELECT object_key, coalesce(landed, 0) AS raw_rows, coalesce(announced, 0) AS triggers
        FROM (SELECT object_key, count(*) AS landed FROM raw_orders GROUP BY ALL)
        FULL JOIN (SELECT object_key, count(*) AS announced FROM ({TRIGGER_EVENTS}) GROUP BY ALL) USING (object_key)
    )
    SELECT *, CASE
        WHEN raw_rows = 0 THEN 'no_rows' WHEN NOT ({WATCHED}) THEN 'not_watched'
        WHEN triggers = 0 THEN 'missed' WHEN triggers = 1 THEN 'once' ELSE 'repeated'
    END AS outcome
    FROM files
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""(
    WITH top AS (
        SELECT {name} AS v, count(*) AS n FROM raw_orders WHERE v IS NOT NULL GROUP BY v ORDER BY n DESC, v LIMIT 1
    )
    SELECT '{name}' AS column_name,
        count(*) - count({name}) AS null_rows,
        count(*) FILTER (trim({name}, ' ') = '') AS blank_rows,
        count(*) FILTER (upper(trim({name}, ' ')) = 'NULL') AS marker_rows,
        count(*) FILTER (trim({name}, ' ') NOT IN ('', {name})) AS padded_rows,
        count(DISTINCT {name}) AS distinct_values,
        max(length({name}))::INTEGER AS max_length,
        (SELECT v FROM top) AS top_value,
        coalesce((SELECT n FROM top), 0) AS top_rows
    FROM raw_orders
    )""" for name in ORDER_COLUMNS)

_TEXT_COLUMNS = ("order_id", "customer_name", "product", "country", "email", "status")
_RENORMALIZED = normalized(
    f"SELECT *, struct_pack({', '.join(_TEXT_COLUMNS)}) AS kept FROM order_archive",
    _TEXT_COLUMNS,
)
PUBLISHED_RULE_VIOLATIONS = f"""
    SELECT cleaned_at, pipeline_version, count(*) AS row_count,
        count(*) FILTER ('' IN (kept.order_id, kept.customer_name, kept.product, kept.country)) AS missing_required,
        count(*) FILTER (kept IS DISTINCT FROM struct_pack({", ".join(_TEXT_COLUMNS)})) AS unnormalized,
        count(*) FILTER ({sql.iso_date("order_date")} IS NULL) AS bad_date,
        count(*) FILTER (NOT {sql.is_email("kept.email")}) AS bad_email,
        count(*) FILTER (quantity NOT BETWEEN 1 AND 10000) AS bad_quantity,
        count(*) FILTER (unit_price <= 0) AS bad_price,
        count(*) FILTER (
            isfinite(order_total) AND isfinite(quantity * unit_price)
            AND abs(order_total - quantity * unit_price) > 0.006
        ) AS wrong_total
    FROM ({_RENORMALIZED})
    GROUP BY ALL
"""

PRICE_OUTLIERS = """
    WITH priced AS (
        SELECT order_id, product, unit_price, median(unit_price) OVER (PARTITION BY product) AS median_price
        FROM order_archive
        WHERE isfinite(unit_price) AND unit_price > 0
    )
    SELECT *, CASE WHEN unit_price > median_price THEN 'high' ELSE 'low' END AS direction
    FROM priced
    WHERE unit_price > 10 * median_price OR unit_price < median_price / 10
"""
