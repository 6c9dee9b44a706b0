"""End-to-end pipeline from landed CSV files to stored reports."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ordersift.operators.scratch import scratch_scope
from ordersift.plans.cleanse import CleanseJob, CleanseReport
from ordersift.plans.crawl import (
    CLEAN_TABLE,
    RAW_PREFIX,
    CrawledTable,
    crawl_csv_folder,
)
from ordersift.plans.reporting import STANDARD_REPORTS, run_reports
from ordersift.sources.catalog import Database
from ordersift.sources.published import output_manifest
from ordersift.sources.results import StoredResult, export_result

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FlowResult:
    """The output of each pipeline stage."""

    raw_table: CrawledTable
    cleansing: CleanseReport
    manifest: StoredResult
    reports: dict[str, StoredResult]


def run_order_flow(
    spark: SparkSession,
    job: CleanseJob,
    database: Database,
    results_folder: str,
    reports: Mapping[str, str] = STANDARD_REPORTS,
) -> FlowResult:
    """Register the job's input, run the job, export a manifest, register the output, and store the reports.

    If a stage fails, its exception propagates and the downstream stages do not run.
    """
    with scratch_scope():
        csv = job.open_input(spark)
        raw_table = crawl_csv_folder(database, csv, f"{RAW_PREFIX}orders")
        if raw_table is None:
            raise ValueError(f"No file under {job.input_folder} has a header")
        cleanse_report = job.run(spark, opened=csv)
    manifest = export_result(
        output_manifest(spark, job.output_folder), results_folder, "output_manifest"
    )
    log.info("The files written are listed in %s", manifest.path)
    database.register_table(
        CLEAN_TABLE, job.output_folder, "parquet", cleanse_report.schema, ["status"]
    )
    return FlowResult(
        raw_table,
        cleanse_report,
        manifest,
        run_reports(database, results_folder, reports),
    )
