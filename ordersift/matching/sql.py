"""Brute-force DuckDB reference SQL for the matching queries that have exact results."""

from ordersift.cleansing.sql import ORDER_COLUMNS_SQL


def _one_typo_apart(a: str, b: str) -> str:
    """Test for edit distance 1 on code points. DuckDB's ``levenshtein`` counts bytes, so it is only a prefilter."""
    return f"""CASE WHEN {a} <> {b} AND abs(length({a}) - length({b})) <= 1 THEN CASE WHEN levenshtein({a}, {b}) <= 4
        THEN list_bool_or([
            left({a}, kept) = left({b}, kept)
                AND right({a}, greatest(length({a}), length({b})) - 1 - kept)
                    = right({b}, greatest(length({a}), length({b})) - 1 - kept)
            FOR kept IN range(greatest(length({a}), length({b})))
        ]) END END"""


SIMILAR_CUSTOMER_NAMES = f"""
    WITH names AS (SELECT country, customer_name AS name, count(*) AS n FROM order_archive GROUP BY ALL)
    SELECT a.country, a.name AS name_a, b.name AS name_b, a.n AS rows_a, b.n AS rows_b
    FROM names a JOIN names b ON a.country = b.country AND a.name < b.name
    WHERE {_one_typo_apart("a.name", "b.name")}
"""

LINKED_CUSTOMER_NAMES = """
    WITH RECURSIVE usage AS (
        SELECT DISTINCT customer_name, email FROM order_archive WHERE email <> ''
    ), links AS (
        SELECT DISTINCT a.customer_name AS a, b.customer_name AS b FROM usage a JOIN usage b USING (email)
    ), reach(customer_name, other) AS (
        SELECT customer_name, customer_name FROM order_archive
        UNION
        SELECT customer_name, b FROM reach JOIN links ON other = a
    )
    SELECT customer_name, min(other) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL
"""

PRODUCT_SPELLING_GROUPS = f"""
    WITH RECURSIVE products AS (
        SELECT product, lower(product) AS lowered, count(*) AS product_rows FROM order_archive GROUP BY ALL
    ), links AS (
        SELECT a.product AS a, b.product AS b, b.product_rows AS b_rows
        FROM products a JOIN products b ON a.lowered = b.lowered OR {_one_typo_apart("a.lowered", "b.lowered")}
    ), reach(product, product_rows, other, other_rows) AS (
        SELECT product, product_rows, product, product_rows FROM products
        UNION
        SELECT product, product_rows, b, b_rows FROM reach JOIN links ON other = a
    )
    SELECT product, product_rows, first(other ORDER BY other_rows DESC, other) AS canonical_product,
        count(*) AS spellings
    FROM reach
    GROUP BY ALL
"""

REUPLOADED_FILES = f"""
    WITH files AS (
        SELECT object_key, min(landed_at) AS landed_at, list_sort(list(DISTINCT ({ORDER_COLUMNS_SQL}))) AS content
        FROM raw_orders
        GROUP BY object_key
    )
    SELECT object_key, first(object_key) OVER (PARTITION BY content ORDER BY landed_at, object_key) AS original_key,
        len(content) AS distinct_rows
    FROM files
    QUALIFY object_key <> original_key
"""
