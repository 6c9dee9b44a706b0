"""Run SQL against the raw folders without any cleansing."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.text import quote_name
from ordersift.plans.crawl import CrawledTable, crawl_raw_folders
from ordersift.sources.catalog import Database
from ordersift.sources.csv_files import read_raw_csv

# Row count for each raw spelling of status, and how many of those rows have a shipment or a refund.
STATUS_SPELLINGS = """
    SELECT status, sum(n) AS raw_rows,
        sum(nvl2(shipped.id, n, 0)) AS shipped_rows, sum(nvl2(refunded.id, n, 0)) AS refunded_rows
    FROM (SELECT string(order_id) AS id, string(status) AS status, count(*) AS n FROM raw_orders GROUP BY 1, 2) orders
    LEFT JOIN (SELECT DISTINCT string(order_id) AS id FROM raw_shipments) shipped ON shipped.id = orders.id
    LEFT JOIN (SELECT DISTINCT string(order_id) AS id FROM raw_refunds) refunded ON refunded.id = orders.id
    GROUP BY status
"""


def query_raw_tables(
    database: Database, root: str, statement: str, multi_line: bool = False
) -> DataFrame:
    """Run a SQL statement that references the subfolders of ``root`` as ``raw_<folder>``. Raises on invalid SQL.

    The folders are crawled first, so no persistent catalog is needed and the inferred types match the current files.
    Each table name resolves to a temporary view of all the rows counted by the crawl, including those that Spark's
    CSV reader skips.
    """
    crawled_tables = crawl_raw_folders(database, root, multi_line=multi_line)
    referenced_tables = [
        table for table in crawled_tables if table.name.lower() in statement.lower()
    ]
    return _sql_with_views(
        database,
        statement,
        {
            table.name: _read_raw_table(database, table, multi_line)
            for table in referenced_tables
        },
    )


def _read_raw_table(
    database: Database, table: CrawledTable, multi_line: bool
) -> DataFrame:
    raw_df = read_raw_csv(database.spark, table.folder, table.schema, multi_line)
    # All data values fit their types, but try_cast is needed because Spark may cast before filtering out header rows.
    return raw_df.select(
        *(
            F.col(quote_name(field.name)).try_cast(field.dataType)
            for field in table.schema
        )
    )


def _sql_with_views(
    database: Database, statement: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    with ExitStack() as cleanup:
        for name, df in views.items():
            df.createTempView(name)
            cleanup.callback(database.spark.catalog.dropTempView, name)
        return database.sql(statement)
