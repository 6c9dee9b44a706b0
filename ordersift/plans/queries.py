"""Trial runs of the jobs against a data folder's tables. Each writes to scratch folders and returns its output."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordersift.cleansing.queries import FIXED_RUN_TIME
from ordersift.operators.scratch import create_scratch_folder
from ordersift.plans import backfill, crawl, erasure, quarantine, reporting, upsert
from ordersift.sources.catalog import Database
from ordersift.sources.published import read_partitioned
from ordersift.sources.queries import publish_archive
from ordersift.sources.tables import load_feed, load_reseller_orders

COMPLETED_SALES = """
    SELECT product, count(*) AS orders, sum(quantity) AS units, round(sum(order_total), 2) AS revenue
    FROM clean_orders
    WHERE status = 'completed'
    GROUP BY product
"""


def create_scratch_database(spark: SparkSession) -> Database:
    """Return an isolated database so that a trial run cannot redefine real tables."""
    return Database(spark, f"trial_{uuid4().hex}", create_scratch_folder(spark).path)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows rejected by cleansing, with their lineage columns and rejection reasons."""
    scratch_folder = create_scratch_folder(spark)
    quarantine.cleanse_with_quarantine(
        load_feed(spark, data_dir),
        (scratch_folder / "clean").path,
        (scratch_folder / "quarantine").path,
    )
    return quarantine.read_quarantine(spark, (scratch_folder / "quarantine").path)


def upsert_orders(
    spark: SparkSession, data_dir: str, run_at: datetime = FIXED_RUN_TIME
) -> DataFrame:
    """Upsert the feed into the published archive by order id and return the result."""
    folder = publish_archive(spark, data_dir)
    upsert.upsert_orders(load_feed(spark, data_dir), folder, run_at)
    return read_partitioned(spark, folder)


def backfill_old_runs(
    spark: SparkSession, data_dir: str, run_at: datetime = FIXED_RUN_TIME
) -> DataFrame:
    """Reprocess rows from older pipeline versions with the current rules and return the archive and its quarantine."""
    archive_folder = publish_archive(spark, data_dir)
    quarantine_folder = create_scratch_folder(spark).path
    backfill.backfill_old_runs(spark, archive_folder, quarantine_folder, run_at)
    return backfill.read_with_quarantine(spark, archive_folder, quarantine_folder)


def erase_customer(
    spark: SparkSession,
    data_dir: str,
    name: str = "Ilvara Tessomund",
    email: str = "ilvara.tessomund@postvane.example",
) -> DataFrame:
    """Erase a customer (fictitious by default) from copies of both feeds and the archive, and return the receipt."""
    scratch_folder = create_scratch_folder(spark)
    tables = {
        table: (scratch_folder / table).path
        for table in ("raw_orders", "reseller_orders")
    }
    load_feed(spark, data_dir).write.parquet(tables["raw_orders"])
    load_reseller_orders(spark, data_dir).write.parquet(tables["reseller_orders"])
    return erasure.erase_customer(
        spark, tables | {"order_archive": publish_archive(spark, data_dir)}, name, email
    )


def crawl_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the published archive and return its column metadata."""
    database = create_scratch_database(spark)
    crawl.crawl_published(database, publish_archive(spark, data_dir))
    return crawl.describe_table(database, crawl.CLEAN_TABLE)


def publish_order_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three standard reports on the published archive and return their stored results."""
    folder = publish_archive(spark, data_dir)
    results = reporting.publish_order_reports(
        create_scratch_database(spark), folder, create_scratch_folder(spark).path
    )
    return reporting.summarize_reports(spark, results)


def query_clean(
    spark: SparkSession, data_dir: str, statement: str = COMPLETED_SALES
) -> DataFrame:
    """Run SQL on the published archive, registered as ``clean_orders``. Defaults to completed sales by product."""
    database = create_scratch_database(spark)
    crawl.crawl_published(database, publish_archive(spark, data_dir))
    return database.sql(statement)
