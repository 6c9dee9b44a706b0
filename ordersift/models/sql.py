"""Independent DuckDB reference SQL for country imputation."""

from ordersift.cleansing.sql import CLEAN_ORDERS, NORMALIZED_TEXT

PROPOSED_COUNTRIES = f"""
    WITH usual AS (
        SELECT customer_name, country AS proposed_country, count(*) AS support
        FROM ({CLEAN_ORDERS})
        GROUP BY customer_name, country
        QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY count(*) DESC, country) = 1
    )
    SELECT object_key, line_no, customer_name, proposed_country, coalesce(support, 0) AS supporting_rows
    FROM ({NORMALIZED_TEXT}) LEFT JOIN usual USING (customer_name)
    WHERE coalesce(country, '') = ''
"""
