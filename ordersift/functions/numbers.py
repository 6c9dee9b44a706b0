"""Parse numbers from dirty strings and sum monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ordersift.functions.text import is_full_match

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Up to this amount, a double represents every whole number of cents exactly.
_LARGEST_EXACT_AMOUNT = 2**53 / 100


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, truncating any fraction. Return null for malformed input, exponents and overflow."""
    return F.regexp_extract(
        text, rf"\A\s*+({INTEGER_PATTERN})(?:\.\d*+)?\s*+\z", 1
    ).try_cast("int")


def parse_double(text: Column) -> Column:
    """Parse a double, accepting exponents, a ``d`` or ``f`` suffix, NaN and infinity. Return null if malformed."""
    is_parsable = is_full_match(
        text, rf"(?i)\s*+(?:{DECIMAL_PATTERN}[df]?|nan|[+-]?inf(?:inity)?)\s*+"
    )
    return F.when(is_parsable, text).try_cast("double")


def is_finite(number: Column) -> Column:
    """Return whether the number is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def is_finite_positive(number: Column) -> Column:
    """Return whether the number is finite and greater than zero."""
    return (number > 0) & is_finite(number)


def money_sum(amount: Column, window: WindowSpec | None = None) -> Column:
    """Sum amounts over a group or window without rounding. NaN and infinity propagate.

    A plain sum of doubles accumulates floating-point error that depends on row count and order. Whole cents sum
    exactly, so they are summed separately from the remainders, which are zero for amounts with two decimal places.
    """
    cents = F.when(
        F.abs(amount) < _LARGEST_EXACT_AMOUNT, F.rint(amount * 100)
    ).otherwise(0.0)
    cents_sum = F.sum(cents)
    remainder_sum = F.sum(amount - cents / 100)
    if window is not None:
        cents_sum = cents_sum.over(window)
        remainder_sum = remainder_sum.over(window)
    return cents_sum / 100 + remainder_sum


def rounded_sum(
    amount: Column | str = "order_total", window: WindowSpec | None = None
) -> Column:
    """Sum amounts and round the result half up to cents."""
    return F.round(
        money_sum(F.col(amount) if isinstance(amount, str) else amount, window), 2
    )
