"""Data quality checks on published orders."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing.orders import normalize_text
from ordersift.cleansing.rules import ORDER_RULES
from ordersift.functions.dates import parse_iso_date
from ordersift.functions.numbers import is_finite, is_finite_positive
from ordersift.operators.joins import lookup_join
from ordersift.operators.ordering import exact_median

_REQUIRED_TEXT = ("order_id", "customer_name", "product", "country")
_NORMALIZED_TEXT = (*_REQUIRED_TEXT, "email", "status")

# Rounding to cents changes a total by up to half a cent; the rest allows for floating-point error.
_TOTAL_TOLERANCE = 0.006


def audit_clean_table(published: DataFrame) -> DataFrame:
    """Count the rows that violate each current validation rule, per publishing run."""
    failure_conditions = {rule.column: rule.broken for rule in ORDER_RULES}
    total = F.col("order_total")
    expected = F.col("quantity") * F.col("unit_price")
    text_struct = F.struct(*_NORMALIZED_TEXT)
    violations = {
        "missing_required": reduce(
            or_, (failure_conditions[name] for name in _REQUIRED_TEXT)
        ),
        "bad_date": parse_iso_date(F.col("order_date")).isNull(),
        "bad_email": failure_conditions["email"],
        "bad_quantity": failure_conditions["quantity"],
        "bad_price": failure_conditions["unit_price"],
        "wrong_total": is_finite(total)
        & is_finite(expected)
        & (F.abs(total - expected) > _TOTAL_TOLERANCE),
    }
    flagged = normalize_text(
        published.withColumns({**violations, "stored_text": text_struct}),
        _NORMALIZED_TEXT,
    )
    checks = (
        "missing_required",
        "unnormalized",
        "bad_date",
        "bad_email",
        "bad_quantity",
        "bad_price",
        "wrong_total",
    )
    return (
        flagged.withColumn("unnormalized", text_struct != F.col("stored_text"))
        .groupBy("cleaned_at", "pipeline_version")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(name) for name in checks)
        )
    )


def find_price_outliers(published: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return orders priced more than ``factor`` times above or below their product's exact median price."""
    price = F.col("unit_price")
    median = F.col("median_price")
    valid_prices = published.filter(is_finite_positive(price)).select(
        "order_id", "product", "unit_price"
    )
    medians = exact_median(valid_prices, ["product"], "unit_price", "median_price")
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup_join(valid_prices, medians, "product", "inner")
        .select(
            "order_id",
            "product",
            "unit_price",
            "median_price",
            direction.alias("direction"),
        )
        .filter(F.isnotnull("direction"))
    )


def runs_by_status(published: DataFrame) -> DataFrame:
    """Count orders and distinct publishing runs per status. The run count is 1 after a full overwrite."""
    return published.groupBy("status").agg(
        F.count("*").alias("orders"), F.count_distinct("cleaned_at").alias("runs")
    )
