"""Infer a column's data type from its string values.

Each value yields a bitmask of its compatible types. Masks are combined with a bitwise AND, so inference is an
ordinary aggregate that can be grouped by file, folder or any other key.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersift.functions.dates import parse_iso_date
from ordersift.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from ordersift.functions.text import is_full_match

# Candidate types and their bit flags, in priority order.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8, "boolean": 16}


def _type_mask(*types: str) -> int:
    return sum(_TYPE_BITS[name] for name in types)


def compatible_types_mask(value: Column) -> Column:
    """Return a bitmask of the types compatible with the value, or null for null input."""
    bigint_value = value.try_cast("bigint")
    integer_mask = (
        F.when(
            bigint_value.between(-(2**31), 2**31 - 1),
            _type_mask("int", "bigint", "double"),
        )
        .when(bigint_value.isNotNull(), _type_mask("bigint", "double"))
        .otherwise(_type_mask("double"))
    )
    # Numbers and dates start with a digit, sign or decimal point, so most other strings can skip regex matching.
    is_word = F.ascii(value) > ord("9")
    is_boolean = (F.octet_length(value) <= len("false")) & F.lower(value).isin(
        "true", "false"
    )
    return (
        F.when(
            is_word, F.when(is_boolean, _type_mask("boolean")).otherwise(_type_mask())
        )
        .when(is_full_match(value, INTEGER_PATTERN), integer_mask)
        .when(is_full_match(value, DECIMAL_PATTERN), _type_mask("double"))
        .when(parse_iso_date(value).isNotNull(), _type_mask("date"))
        .when(value.isNotNull(), _type_mask())
    )


def inferred_type(value: Column) -> Column:
    """Return the first type that fits every non-null value in a group, or ``string`` if none fits or all are null."""
    return infer_type_from_masks(compatible_types_mask(value))


def infer_type_from_masks(mask: Column) -> Column:
    """Aggregate ``compatible_types_mask`` values into a type name, as described in ``inferred_type``."""
    common_mask = F.bit_and(mask)
    return F.coalesce(
        *(
            F.when(common_mask.bitwiseAND(bit) != 0, name)
            for name, bit in _TYPE_BITS.items()
        ),
        F.lit("string")
    )
