"""Schema evolution: accept new columns and type changes, and retain and report removed columns."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersift.functions.text import quote_name

log = logging.getLogger(__name__)

# Lossless type widening chains, narrowest first. Casting bigint to double can lose precision.
_TYPE_WIDENING_CHAINS = (
    ("tinyint", "smallint", "int", "bigint"),
    ("tinyint", "smallint", "int", "double"),
    ("tinyint", "smallint", "float", "double"),
)


@dataclass(frozen=True)
class SchemaChange:
    """A column that was ``added``, ``removed`` or ``retyped``."""

    column_name: str
    change: str
    old_type: str | None
    new_type: str | None

    def __str__(self) -> str:
        return f"{self.column_name} {self.change} ({self.old_type or 'absent'} -> {self.new_type or 'absent'})"


def diff_schemas(current: StructType, incoming: StructType) -> list[SchemaChange]:
    """Return the changes from the current to the incoming schema, matching columns by name and ignoring order."""
    old_types, new_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (current, incoming)
    )
    changes = []
    for name in old_types | new_types:
        if old_types.get(name) != new_types.get(name):
            change_type = (
                "added"
                if name not in old_types
                else "removed" if name not in new_types else "retyped"
            )
            changes.append(
                SchemaChange(
                    name, change_type, old_types.get(name), new_types.get(name)
                )
            )
    return changes


def resolve_common_type(left_type: str, right_type: str) -> str:
    """Return the wider numeric type if lossless widening is possible, otherwise ``string``."""
    for chain in _TYPE_WIDENING_CHAINS:
        if left_type in chain and right_type in chain:
            return max(left_type, right_type, key=chain.index)
    return "string"


def evolve_schema(
    current: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, list[SchemaChange]]:
    """Union both DataFrames under a merged schema and return the result with the detected schema changes.

    Columns whose type changed are cast explicitly. Otherwise Spark would coerce strings to numbers in the union and
    fail on malformed values.
    """
    changes = diff_schemas(current.schema, incoming.schema)
    for change in changes:
        log.info("Schema change: %s", change)
    casts = {
        change.column_name: F.col(quote_name(change.column_name)).cast(
            resolve_common_type(change.old_type, change.new_type)
        )
        for change in changes
        if change.change == "retyped"
    }
    return (
        current.withColumns(casts).unionByName(
            incoming.withColumns(casts), allowMissingColumns=True
        ),
        changes,
    )
