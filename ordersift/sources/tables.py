"""Loaders for the order feed tables, each stored as ``<name>.parquet`` in a shared data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.schema import FEED_SCHEMA, NOTICE_SCHEMA, ORDER_COLUMNS
from ordersift.sources.notices import ORDERS_PREFIX


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``raw_orders``: the nine raw order columns plus each row's source file, line number and landing time."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "raw_orders"))


def load_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the nine order columns of ``raw_orders``."""
    return load_feed(spark, data_dir).select(*ORDER_COLUMNS)


def load_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``upload_lines``: unparsed lines of uploaded CSV files, as ``object_key``, ``line_no`` and ``line_text``."""
    return spark.read.parquet(table_path(data_dir, "upload_lines"))


def load_order_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``upload_lines``, filtered to files under the orders prefix."""
    return load_upload_lines(spark, data_dir).filter(
        F.col("object_key").startswith(ORDERS_PREFIX)
    )


def load_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``arrival_notices``: object store event notifications for the landing area, one row per delivery."""
    return spark.read.schema(NOTICE_SCHEMA).parquet(
        table_path(data_dir, "arrival_notices")
    )


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``order_archive``: orders published by previous runs."""
    return spark.read.parquet(table_path(data_dir, "order_archive"))


def load_reseller_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ``reseller_orders``: a second raw source with its own schema."""
    return spark.read.parquet(table_path(data_dir, "reseller_orders"))
