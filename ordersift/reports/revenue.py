"""Revenue by date, country and product, for dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.functions.dates import format_year_month, parse_iso_date
from ordersift.functions.numbers import is_finite, money_sum, rounded_sum
from ordersift.functions.text import empty_to_null, concat_matching_names
from ordersift.operators.ordering import top_per_group

_CUBE_DIMENSIONS = ("order_month", "country", "status")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def order_day() -> Column:
    """Parse ``order_date`` as an ISO date, returning null for the invalid dates that early runs published."""
    return parse_iso_date(F.col("order_date"))


def _filter_finite_totals(orders: DataFrame) -> DataFrame:
    return orders.filter(is_finite(F.col("order_total")))


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Cube order count and revenue by month, country and status. ``grouped_by`` distinguishes subtotals from nulls."""
    # Pre-aggregate to the finest grain, because the cube expands each input row eight times.
    pre_aggregated = orders.groupBy(
        format_year_month(order_day()).alias("order_month"), "country", "status"
    ).agg(F.count("*").alias("orders"), money_sum(F.col("order_total")).alias("amount"))
    cube = pre_aggregated.cube(*_CUBE_DIMENSIONS).agg(
        concat_matching_names(
            {name: F.grouping(name) == 0 for name in _CUBE_DIMENSIONS}
        ).alias("dimensions"),
        F.sum("orders").alias("orders"),
        rounded_sum("amount").alias("revenue"),
    )
    grouped_by = F.coalesce(empty_to_null(F.col("dimensions")), F.lit("all"))
    return cube.select(
        grouped_by.alias("grouped_by"), *_CUBE_DIMENSIONS, "orders", "revenue"
    )


def daily_revenue_trend(orders: DataFrame) -> DataFrame:
    """Return daily revenue by country, with a rolling sum over seven calendar days and a year-to-date total."""
    daily_totals = (
        _filter_finite_totals(orders)
        .groupBy("country", order_day().alias("order_day"))
        .agg(
            F.count("*").alias("orders"),
            money_sum(F.col("order_total")).alias("amount"),
        )
        .filter(F.isnotnull("order_day"))
        .withColumn("day_no", F.unix_date("order_day"))
    )
    # The windows run over one row per country and calendar day, regardless of order volume.
    rolling_7d_window = (
        Window.partitionBy("country").orderBy("day_no").rangeBetween(-6, 0)
    )
    ytd_window = Window.partitionBy("country", F.year("order_day")).orderBy("day_no")
    return daily_totals.select(
        "country",
        "order_day",
        "orders",
        F.round("amount", 2).alias("revenue"),
        rounded_sum("amount", rolling_7d_window).alias("revenue_7d"),
        rounded_sum("amount", ytd_window).alias("revenue_ytd"),
    )


def top_products_by_country(orders: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by revenue in each country."""
    grouped = _filter_finite_totals(orders).groupBy("country", "product")
    product_sales = grouped.agg(
        F.sum("quantity").alias("units"), rounded_sum().alias("revenue")
    )
    top_products = top_per_group(
        product_sales, ["country"], [F.desc("revenue"), "product"], k
    )
    return top_products.select("country", "position", "product", "units", "revenue")


def approx_order_total_quantiles(
    orders: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate each country's p50, p90 and p99 order totals, with a relative rank error of at most ``rank_error``."""
    estimates = F.percentile_approx(
        "order_total", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        _filter_finite_totals(orders)
        .groupBy("country")
        .agg(
            F.count("*").alias("orders"),
            *(estimates[index].alias(name) for index, name in enumerate(_QUANTILES))
        )
    )
