"""DuckDB counterparts of the column expressions, from which the statements that cross-check the queries are built.

Each function takes and returns SQL text. The library itself never runs any of it.
"""

from ordersift.functions.text import EMAIL_PATTERN

_WHITESPACE = r"[ \t\n\v\f\r]"
_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DATE_PATTERN = (
    r"\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}[-/]\d{1,2}[-/]\d{4}|[A-Za-z]+ \d{1,2} \d{4}"
)

# The accepted order date formats by name, in strptime notation.
STRPTIME_FORMATS = {
    "y-m-d": "%Y-%m-%d",
    "d/m/y": "%d/%m/%Y",
    "y/m/d": "%Y/%m/%d",
    "mon d y": "%b %d %Y",
    "month d y": "%B %d %Y",
    "d-m-y": "%d-%m-%Y",
}


def trimmed(text: str) -> str:
    return f"trim({text}, ' ')"


def nulled(text: str) -> str:
    return f"CASE WHEN upper({text}) <> 'NULL' THEN {text} END"


def titled(text: str) -> str:
    return f"array_to_string(list_transform(string_split(lower({text}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


def is_email(text: str) -> str:
    return f"regexp_full_match({text}, '{EMAIL_PATTERN}')"


def _collapse_whitespace(text: str) -> str:
    return trimmed(f"regexp_replace({text}, '{_WHITESPACE}+', ' ', 'g')")


def parsed_date(text: str, *formats: str) -> str:
    value = _collapse_whitespace(text)
    attempts = ", ".join(
        f"try_strptime({value}, '{each}')"
        for each in formats or STRPTIME_FORMATS.values()
    )
    return f"""CASE WHEN regexp_full_match({value}, '{_DATE_PATTERN}') AND NOT contains({text}, '0000')
        THEN coalesce({attempts})::DATE END"""


def iso_date(text: str) -> str:
    has_shape = rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d')"
    return (
        f"CASE WHEN {has_shape} AND {text} > '0001' THEN try_cast({text} AS DATE) END"
    )


def parsed_integer(text: str) -> str:
    return rf"try_cast(regexp_extract({_collapse_whitespace(text)}, '^([+-]?\d+)(\.\d*)?$', 1) AS INTEGER)"


def parsed_double(text: str) -> str:
    value = f"lower({_collapse_whitespace(text)})"
    return f"""CASE WHEN regexp_full_match({value}, '{_DECIMAL}[df]?') THEN try_cast(rtrim({value}, 'df') AS DOUBLE)
        WHEN regexp_full_match({value}, 'nan|[+-]?inf(inity)?') THEN try_cast({value} AS DOUBLE) END"""


def round_to_cents(amount: str) -> str:
    """Half-up rounding of the shortest decimal form, where DuckDB's ``round`` would take the binary value."""
    return f"coalesce(round(try_cast(({amount})::VARCHAR AS DECIMAL(38, 22)), 2)::VARCHAR::DOUBLE, {amount})"


def inferred_type(value: str) -> str:
    whole = rf"regexp_full_match({value}, '[+-]?\d+')"
    tests = {
        "int": f"{whole} AND try_cast({value} AS INTEGER) IS NOT NULL",
        "bigint": f"{whole} AND try_cast({value} AS BIGINT) IS NOT NULL",
        "double": f"regexp_full_match({value}, '{_DECIMAL}')",
        "date": f"{iso_date(value)} IS NOT NULL",
        "boolean": f"lower({value}) IN ('true', 'false')",
    }
    branches = (
        f"WHEN bool_and({test}) FILTER ({value} IS NOT NULL) THEN '{name}'"
        for name, test in tests.items()
    )
    return f"CASE {' '.join(branches)} ELSE 'string' END"


REVENUE = round_to_cents("sum(order_total)")
