"""Update the published orders incrementally, by appending or upserting new rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersift.cleansing.orders import validate_orders, filter_valid_orders
from ordersift.cleansing.steps import add_audit_columns
from ordersift.history.versions import get_latest_versions, valid_versions
from ordersift.schema import ARRIVAL_ORDER, ORDER_COLUMNS
from ordersift.streaming.inputs import deduplicate_stream
from ordersift.streaming.schedule import Schedule
from ordersift.streaming.tables import MergeTable, append_published


def cleanse_incremental(
    raw_orders: DataFrame, output_folder: str, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate a stream of raw orders across batches, then cleanse and append the new rows."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_published(
            add_audit_columns(filter_valid_orders(validate_orders(batch_df))),
            output_folder,
            batch_id,
        )

    return schedule.for_each_batch(deduplicate_stream(raw_orders), append_batch)


class CurrentOrdersTable:
    """A persisted table with the current version of each order."""

    def __init__(self, folder: str):
        self._table = MergeTable(folder, keys=["order_id"])

    def start(self, feed: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that upserts feed rows in arrival order, ignoring duplicates and invalid rows."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.merge(
                get_latest_versions(valid_versions(batch_df)).drop("versions"), batch_id
            )

        deduplicated = deduplicate_stream(
            feed, F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival")
        )
        return schedule.for_each_batch(
            deduplicated.select(*ORDER_COLUMNS, "arrival.*"), upsert_batch
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the cleaned values, total and landing time of each order's current version."""
        return self._table.read(spark)
