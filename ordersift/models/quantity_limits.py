"""Per-product upper quantity limits, fitted by sigma clipping.

Sigma clipping repeatedly removes quantities more than a given number of standard deviations above the mean until it
converges. Each removal lowers both the mean and the standard deviation, so the limit decreases monotonically and never
skips a fixed point. Clipping therefore stops at the largest quantity that is within the limit computed from all
quantities up to and including it. Cumulative sums over a histogram find that quantity without iterating.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing.orders import parse_orders
from ordersift.functions.text import is_filled
from ordersift.operators.ordering import OrderedGroups


def fit_quantity_limits(raw_orders: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Return each product's quantity limit and its count of rows with quantity >= 1 before and after clipping."""
    if deviations < 1:
        raise ValueError(
            "deviations must be at least 1; below that, a removal can raise the deviation"
        )
    histogram = parse_orders(raw_orders).groupBy("product", "quantity").count()
    valid_bins = histogram.filter(
        is_filled(F.col("product")) & (F.col("quantity") >= 1)
    )

    # Use decimals to keep the sums exact; squared quantities quickly overflow bigint and lose precision as double.
    quantity = F.col("quantity").cast("decimal(10, 0)")
    row_count = F.col("count")
    running_totals = (
        OrderedGroups.of(valid_bins, ["product"], ["quantity"])
        .with_running_total("kept_rows", row_count)
        .with_running_total("sum", row_count * quantity)
        .with_running_total("squares", row_count * quantity * quantity)
        .rows
    )

    # Take differences from the largest quantity so far to avoid losing precision on large, equal values.
    running_count = F.col("kept_rows")
    total = F.col("sum")
    n = F.col("kept_rows").cast("double")
    diff_sum = (running_count * quantity - total).cast("double")
    squared_diff_sum = (
        running_count * quantity * quantity - 2 * quantity * total + F.col("squares")
    ).cast("double")
    scaled_variance = n * squared_diff_sum - diff_sum * diff_sum
    is_within_limit = (
        diff_sum * diff_sum * (n - 1) <= deviations**2 * n * scaled_variance
    )
    limit = total.cast("double") / n + deviations * F.sqrt(
        F.zeroifnull(F.try_divide(scaled_variance, n * (n - 1)))
    )

    candidate = F.struct(
        "kept_rows",
        F.col("quantity").alias("largest_kept"),
        limit.alias("quantity_limit"),
    )
    return (
        running_totals.groupBy("product")
        .agg(
            F.sum(row_count).alias("used_rows"),
            F.max(F.when(is_within_limit, candidate)).alias("outcome"),
        )
        .select("product", "used_rows", "outcome.*")
    )
