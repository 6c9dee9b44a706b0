"""Entry points that run the matching queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordersift.matching import files, names
from ordersift.sources.tables import load_archive, load_feed


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of customer names at edit distance 1 within the same country."""
    return names.find_similar_customer_names(load_archive(spark, data_dir))


def link_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer names linked by shared email addresses."""
    return names.link_customer_names(load_archive(spark, data_dir))


def group_product_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the case variants and typos of each product name to a canonical spelling."""
    return names.group_product_spellings(load_archive(spark, data_dir))


def reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files that duplicate an earlier file's content under a new name."""
    return files.find_reuploaded_files(load_feed(spark, data_dir))


def approx_overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of files that share most of their rows."""
    return files.approx_overlapping_files(load_feed(spark, data_dir))
