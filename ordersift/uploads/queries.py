"""Checks and reports on the uploaded files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordersift.operators.scratch import create_scratch_folder
from ordersift.schema import ORDER_COLUMNS
from ordersift.sources.tables import load_order_file_lines, load_upload_lines
from ordersift.uploads import audit, fulfilment, headers, schemas


def read_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order files by header name. Skipped files and unknown columns are recorded in scratch tables."""
    result = headers.read_by_header(
        load_order_file_lines(spark, data_dir), (*ORDER_COLUMNS, "coupon_code")
    )
    result.store_findings(create_scratch_folder(spark))
    return result.rows.drop("line_no")


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header mismatches and malformed lines for each order file."""
    return audit.audit_files(load_order_file_lines(spark, data_dir))


def discover_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of every uploaded file."""
    return schemas.infer_file_schemas(load_upload_lines(spark, data_dir))


def schema_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema changes between consecutive files in each landing folder."""
    return schemas.detect_schema_changes(load_upload_lines(spark, data_dir))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize uploaded orders, shipments, refunds and net revenue by country."""
    return fulfilment.summarize_fulfilment(load_upload_lines(spark, data_dir))
