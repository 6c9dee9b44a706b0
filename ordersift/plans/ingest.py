"""Ingest CSV files from the landing zone into the feed table read by the quality, history and model jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.folders import Folder
from ordersift.operators.joins import lookup_join
from ordersift.operators.scratch import scratch_scope, materialize
from ordersift.plans.run_log import recorded_run
from ordersift.schema import FEED_SCHEMA
from ordersift.session import create_local_df
from ordersift.sources.landed import LandedFiles, list_landed_files
from ordersift.sources.notices import ORDERS_PREFIX
from ordersift.sources.rewrite import append_atomically, finish_interrupted_rewrite
from ordersift.uploads.headers import read_by_header


def ingest_landed_files(
    spark: SparkSession,
    landing_root: str,
    feed_folder: str,
    prefix: str = ORDERS_PREFIX,
) -> dict[str, int]:
    """Run ``ingest_files`` on all files under ``<landing_root>/<prefix>``."""
    return ingest_files(
        list_landed_files(spark, landing_root, prefix), landing_root, feed_folder
    )


def ingest_files(
    listing_df: DataFrame, landing_root: str, feed_folder: str
) -> dict[str, int]:
    """Append the listed files to the feed, recording each row's source file, line number and landing time.

    Ingestion is idempotent, even after an interruption: files already in the feed are not opened. Each new file is
    parsed using its own header, and its modification time is used as the landing time. Skipped files and unknown
    column names are reported under ``<feed_folder>.findings``. Returns the counts of new files and skipped rows.
    """
    spark = listing_df.sparkSession
    with recorded_run(spark, "ingest", feed_folder) as record, scratch_scope():
        finish_interrupted_rewrite(spark, feed_folder)
        new_files = materialize(
            _filter_new_files(listing_df.select("object_key"), feed_folder)
        )
        record.counts = {"new_files": new_files.count, "skipped_rows": 0}
        if new_files.count:
            read_result = read_by_header(
                LandedFiles.named(landing_root, new_files.rows).read_lines()
            )
            findings_folder = (
                Folder(spark, feed_folder).sidecar("findings") / record.run_id
            )
            record.counts["skipped_rows"] = read_result.store_findings(findings_folder)
            append_atomically(read_result.rows.select(*FEED_SCHEMA.names), feed_folder)
    return record.counts


def read_feed(spark: SparkSession, feed_folder: str) -> DataFrame:
    """Read the feed table, or return an empty DataFrame if it does not exist yet."""
    if not Folder(spark, feed_folder).exists():
        return create_local_df(spark, FEED_SCHEMA.toDDL(), [])
    return spark.read.schema(FEED_SCHEMA).parquet(feed_folder)


def _filter_new_files(keys_df: DataFrame, feed_folder: str) -> DataFrame:
    if not Folder(keys_df.sparkSession, feed_folder).exists():
        return keys_df
    # Filter on the key range so Parquet predicate pushdown can skip older feed data.
    in_range = F.col("object_key").between(
        *keys_df.agg(F.min("object_key"), F.max("object_key")).first()
    )
    ingested_keys_df = (
        read_feed(keys_df.sparkSession, feed_folder)
        .filter(in_range)
        .select("object_key")
        .distinct()
    )
    return lookup_join(keys_df, ingested_keys_df, "object_key", "anti")
