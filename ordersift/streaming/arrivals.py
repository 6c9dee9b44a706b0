"""Stream rows from incoming CSV files, processing each file exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ordersift.operators.joins import lookup_join
from ordersift.plans.ingest import ingest_files
from ordersift.schema import RAW_SCHEMA
from ordersift.sources.csv_files import CsvFiles, fields_by_position
from ordersift.sources.landed import LandedFiles
from ordersift.sources.notices import ORDERS_PREFIX
from ordersift.streaming.schedule import Schedule
from ordersift.streaming.tables import AppendTable
from ordersift.streaming.watch import FolderWatcher


def stream_ingest_files(
    spark: SparkSession,
    landing_root: str,
    feed_folder: str,
    schedule: Schedule,
    prefix: str = ORDERS_PREFIX,
) -> StreamingQuery:
    """Start a streaming query that runs ``ingest_files`` on new ``.csv`` files under ``<landing_root>/<prefix>``."""
    watcher = FolderWatcher(landing_root, prefix)
    return watcher.start(
        spark,
        schedule,
        lambda listing_df, _batch_id: ingest_files(
            listing_df, landing_root, feed_folder
        ),
    )


class ArrivedRows:
    """A table of raw rows from landed files, with fields mapped by position and otherwise unchanged."""

    def __init__(self, folder: str, schema: StructType = RAW_SCHEMA):
        self._columns = schema.names
        self._table = AppendTable(folder, f"file_name string, {schema.toDDL()}")

    def start(
        self, spark: SparkSession, watcher: FolderWatcher, schedule: Schedule
    ) -> StreamingQuery:
        """Start a streaming query that appends rows from the watched files to the table."""

        def process_batch(listing_df: DataFrame, batch_id: int) -> None:
            csv = CsvFiles(LandedFiles.named(watcher.root, listing_df))
            file_name = F.substring_index(csv.files.plain_key(), "/", -1).alias(
                "file_name"
            )
            rows_df = lookup_join(
                csv.rows(len(self._columns)),
                csv.headers.select("object_key", file_name),
                "object_key",
            )
            self._table.write(
                rows_df.select("file_name", *fields_by_position(self._columns)),
                batch_id,
            )

        return watcher.start(spark, schedule, process_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows ingested so far, with ``file_name`` as the first column."""
        return self._table.read(spark)
