"""Reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordersift.cleansing.orders import clean_orders
from ordersift.reports import customers, revenue, standard
from ordersift.sources.tables import load_archive, load_raw_orders


def count_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published orders."""
    return standard.count_orders(load_archive(spark, data_dir))


def revenue_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by status from the cleansed raw feed, previewing what the next run publishes."""
    return standard.revenue_by_status(clean_orders(load_raw_orders(spark, data_dir)))


def orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the published orders by country."""
    return standard.orders_by_country(load_archive(spark, data_dir))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by published order count."""
    return standard.top_countries(load_archive(spark, data_dir))


def lookup_customer(
    spark: SparkSession, data_dir: str, name: str = "Ilvara Tessomund"
) -> DataFrame:
    """Return all published orders for one customer."""
    return standard.lookup_customer(load_archive(spark, data_dir), name)


def preview_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of five published orders."""
    return standard.preview(load_archive(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by month, country and status, with all subtotals."""
    return revenue.revenue_cube(load_archive(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue by country, with rolling seven-day and year-to-date totals."""
    return revenue.daily_revenue_trend(load_archive(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by revenue in each country."""
    return revenue.top_products_by_country(load_archive(spark, data_dir))


def approx_order_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order totals for each country."""
    return revenue.approx_order_total_quantiles(load_archive(spark, data_dir))


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's order history in one row."""
    return customers.customer_summary(load_archive(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each cohort, defined by month of first order."""
    return customers.customer_cohorts(load_archive(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by month and country, with subtotals."""
    return customers.approx_distinct_customers(load_archive(spark, data_dir))
