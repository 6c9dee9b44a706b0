"""Validation rules shared by the batch jobs, streaming jobs and data quality reports."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.text import is_email, is_filled, concat_matching_names

# Inclusive upper bound for a plausible order quantity.
MAX_QUANTITY = 10000

DUPLICATES = "duplicates"
VALIDATION_STAGES = ("required", "email", "numerics")
STAGES = (DUPLICATES, *VALIDATION_STAGES)


def is_acceptable_email(email: Column) -> Column:
    """Check that the email address is null or well-formed. An empty string is invalid."""
    return email.isNull() | is_email(email)


def is_in_range(
    number: Column, above: float = 0, at_most: float = MAX_QUANTITY
) -> Column:
    """Check that ``above < number <= at_most``. Never evaluates to null."""
    return number.isNotNull() & (number > above) & (number <= at_most)


def is_positive(number: Column) -> Column:
    """Check that the number is positive; NaN and positive infinity pass. Never evaluates to null."""
    return number.isNotNull() & (number > 0)


@dataclass(frozen=True)
class ValidationRule:
    """A predicate on one parsed column and the stage its failures are reported under. ``test`` never returns null."""

    column: str
    stage: str
    test: Callable[[Column], Column]

    @property
    def broken(self) -> Column:
        return ~self.test(F.col(self.column))


ORDER_RULES = (
    ValidationRule("order_id", "required", is_filled),
    ValidationRule("customer_name", "required", is_filled),
    ValidationRule("email", "email", is_acceptable_email),
    ValidationRule("order_date", "required", is_filled),
    ValidationRule("product", "required", is_filled),
    ValidationRule("quantity", "numerics", is_in_range),
    ValidationRule("unit_price", "numerics", is_positive),
    ValidationRule("country", "required", is_filled),
)

REQUIRED_COLUMNS = tuple(
    rule.column for rule in ORDER_RULES if rule.stage == "required"
)


def passes_stage(stage: str) -> Column:
    """Check that a parsed row passes every rule in the stage."""
    return reduce(and_, (~rule.broken for rule in ORDER_RULES if rule.stage == stage))


def first_failed_stage() -> Column:
    """Return the first stage that a parsed row fails, or null for a valid row."""
    return F.coalesce(
        *(F.when(~passes_stage(stage), stage) for stage in VALIDATION_STAGES)
    )


def failed_columns() -> Column:
    """Return the comma-separated names of the columns that fail validation in a parsed row."""
    return concat_matching_names({rule.column: rule.broken for rule in ORDER_RULES})


def with_verdict(df: DataFrame, name: str, verdict: Column) -> DataFrame:
    """Add a validation result column that can be filtered on without re-parsing its inputs.

    Predicate pushdown moves a filter to the scan and inlines the parsing expression for every reference to a parsed
    column. Spark cannot push a filter below the generator that produces its column, so ``explode`` acts as a barrier.
    """
    return df.withColumn(name, F.explode(F.array(verdict)))


def _filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    return with_verdict(df, "_keep", condition).filter("_keep").drop("_keep")


def require_fields(df: DataFrame, cols: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows where all the given string columns are non-null and non-empty."""
    return _filter_rows(
        df, reduce(and_, (is_filled(F.col(name)) for name in cols), F.lit(True))
    )


def validate_email(
    df: DataFrame, col: str = "email", allow_null: bool = True
) -> DataFrame:
    """Keep rows with a well-formed email address, or a null one if ``allow_null`` is true."""
    predicate = is_acceptable_email if allow_null else is_email
    return _filter_rows(df, predicate(F.col(col)))


def filter_range(
    df: DataFrame,
    col: str = "quantity",
    above: float = 0,
    at_most: float = MAX_QUANTITY,
) -> DataFrame:
    """Keep rows where ``above < col <= at_most``."""
    return _filter_rows(df, is_in_range(F.col(col), above, at_most))


def filter_positive(df: DataFrame, col: str = "unit_price") -> DataFrame:
    """Keep rows where ``col`` is greater than zero."""
    return _filter_rows(df, is_positive(F.col(col)))
