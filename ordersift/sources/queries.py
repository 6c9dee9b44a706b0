"""Queries that publish or export a data directory's order archive and read the output back."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ordersift.operators.scratch import create_scratch_folder
from ordersift.reports.customers import customer_product_sales
from ordersift.sources import published, results
from ordersift.sources.tables import load_archive


def new_output_path(spark: SparkSession) -> str:
    """Return an output path inside a new scratch folder, which will also hold the output's sidecars."""
    return (create_scratch_folder(spark) / "orders").path


def publish_archive(spark: SparkSession, data_dir: str) -> str:
    """Write the archive to a new scratch folder, partitioned by status, and return the output path."""
    output_path = new_output_path(spark)
    published.write_partitioned(load_archive(spark, data_dir), output_path)
    return output_path


def write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full archive, partitioned by status, and read it back."""
    return published.read_partitioned(spark, publish_archive(spark, data_dir))


def read_status_partition(
    spark: SparkSession,
    data_dir: str,
    statuses: Collection[str | None] = ("pending", "shipped/partial", "01", None),
) -> DataFrame:
    """Publish the archive and read back only the partitions for the given statuses."""
    return published.read_statuses(spark, publish_archive(spark, data_dir), statuses)


def output_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive and list the output files with their status, size and row count."""
    return published.output_manifest(spark, publish_archive(spark, data_dir))


def export_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales by customer and product as CSV and read the result back."""
    sales_df = customer_product_sales(load_archive(spark, data_dir))
    return results.export_result(
        sales_df, create_scratch_folder(spark).path, "customer_product_sales"
    ).read(spark)
