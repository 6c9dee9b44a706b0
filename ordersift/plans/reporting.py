"""The reporting job: run SQL reports on the published orders and store each result."""

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordersift.plans.crawl import CLEAN_TABLE, crawl_published
from ordersift.sources.catalog import Database
from ordersift.sources.results import StoredResult, export_result

log = logging.getLogger(__name__)

STANDARD_REPORTS = {
    "total_clean_orders": f"""
        SELECT count(*) AS total_clean_orders
        FROM {CLEAN_TABLE}
    """,
    "revenue_by_status": f"""
        SELECT status, count(*) AS orders, round(sum(order_total), 2) AS revenue
        FROM {CLEAN_TABLE}
        GROUP BY status
        ORDER BY revenue DESC, status NULLS LAST
    """,
    "top_countries": f"""
        SELECT country, count(*) AS orders
        FROM {CLEAN_TABLE}
        GROUP BY country
        ORDER BY orders DESC, country NULLS LAST
        LIMIT 10
    """,
}


class ReportsFailedError(RuntimeError):
    """Raised when any report fails. ``errors`` holds the exceptions and ``stored`` holds the successful results."""

    def __init__(self, errors: dict[str, Exception], stored: dict[str, StoredResult]):
        super().__init__(f"These reports failed: {', '.join(errors)}")
        self.errors, self.stored = errors, stored


def run_reports(
    database: Database,
    results_folder: str,
    reports: Mapping[str, str] = STANDARD_REPORTS,
) -> dict[str, StoredResult]:
    """Run each report and store its result by name. Failures are raised after all reports have been attempted."""
    results, errors = {}, {}
    for name, statement in reports.items():
        try:
            results[name] = export_result(database.sql(statement), results_folder, name)
            log.info("Report %s stored in %s", name, results[name].path)
        except (PySparkException, Py4JJavaError) as error:
            log.error("Report %s failed: %s", name, error)
            errors[name] = error
    if errors:
        raise ReportsFailedError(errors, results)
    return results


def publish_order_reports(
    database: Database, clean_folder: str, results_folder: str
) -> dict[str, StoredResult]:
    """Register the published folder as ``clean_orders`` and run the standard reports on it."""
    crawl_published(database, clean_folder)
    return run_reports(database, results_folder)


def summarize_reports(
    spark: SparkSession, results: Mapping[str, StoredResult]
) -> DataFrame:
    """Union the stored standard reports: one total row, one row per status partition, and the top ten countries."""
    total_df = results["total_clean_orders"].read(spark).toDF("orders")
    statuses_df = (
        results["revenue_by_status"].read(spark).toDF("label", "orders", "revenue")
    )
    countries_df = results["top_countries"].read(spark).toDF("label", "orders")
    combined_df = (
        statuses_df.withColumn("report", F.lit("revenue_by_status"))
        .unionByName(
            countries_df.withColumn("report", F.lit("top_countries")),
            allowMissingColumns=True,
        )
        .unionByName(
            total_df.withColumn("report", F.lit("total_clean_orders")),
            allowMissingColumns=True,
        )
    )
    window = Window.partitionBy("report").orderBy(
        F.coalesce("revenue", "orders").desc(), F.asc_nulls_last("label")
    )
    return combined_df.select(
        "report",
        F.row_number().over(window).alias("position"),
        "label",
        "orders",
        "revenue",
    )
