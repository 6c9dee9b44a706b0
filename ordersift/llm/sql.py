"""Brute-force DuckDB reference queries that independently compute the expected results of two corpus reports."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_NORMALIZED_WORDS = rf"""
    regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )
"""


def _build_word_windows_query(words_expr: str, window_size: int) -> str:
    return f"""
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING
        ) AS ahead
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM (SELECT doc_id, {words_expr} AS words FROM documents)
        )
    """


REMOVED_WORD_COUNTS = f"""
    WITH placed AS ({_build_word_windows_query(_WORDS, 35)}),
    counted AS (
        SELECT doc_id, place, word,
               len(ahead) = 35 AND count(*) OVER (PARTITION BY array_to_string(ahead, ' ')) > 1 AS repeats
        FROM placed
    ),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""

BENCHMARK_HITS = f"""
    WITH placed AS ({_build_word_windows_query(_NORMALIZED_WORDS, 10)}),
    items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS} AS words FROM benchmark),
    passages AS (
        SELECT item_id, unnest([words[n + 1 : n + 10] FOR n IN range(greatest(len(words) - 9, 1))]) AS passage
        FROM items
    ),
    hits AS (
        SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit
        FROM placed JOIN passages ON word = passage[1]
        WHERE ahead[1 : len(passage)] = passage
    )
    SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
           count(hit) > 0 AS contaminated
    FROM (SELECT doc_id, len({_NORMALIZED_WORDS}) AS n_words FROM documents) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""
