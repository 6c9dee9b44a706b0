"""Imputation of missing countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing.orders import clean_orders, normalize_text
from ordersift.functions.text import is_filled
from ordersift.operators.joins import lookup_join
from ordersift.operators.ordering import weighted_mode
from ordersift.schema import ORDER_COLUMNS, ORIGIN_COLUMNS


def fill_missing_country(feed: DataFrame) -> DataFrame:
    """For each row missing a country, return the most frequent one in the customer's clean orders and its count."""
    counts = (
        clean_orders(feed.select(*ORDER_COLUMNS))
        .groupBy("customer_name", "country")
        .count()
    )
    country_modes = counts.groupBy("customer_name").agg(
        weighted_mode("country", "count").alias("proposed_country"),
        F.max("count").alias("support"),
    )
    missing_country = (
        normalize_text(feed)
        .filter(~is_filled(F.col("country")))
        .select(*ORIGIN_COLUMNS, "customer_name")
    )
    return lookup_join(missing_country, country_modes, "customer_name").select(
        *ORIGIN_COLUMNS,
        "customer_name",
        "proposed_country",
        F.zeroifnull("support").alias("supporting_rows")
    )
