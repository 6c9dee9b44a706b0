"""CLI commands for the batch jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from ordersift.cli.arguments import (
    CLEANSE_OPTIONS,
    add_command,
    build_cleanse_job,
    write_or_show_result,
    show,
)
from ordersift.plans import compaction, crawl, reporting, run_log
from ordersift.plans.backfill import backfill_old_runs
from ordersift.plans.end_to_end import run_order_flow
from ordersift.plans.erasure import erase_customer
from ordersift.plans.ingest import ingest_landed_files
from ordersift.plans.quarantine import cleanse_with_quarantine
from ordersift.plans.raw_sql import query_raw_tables
from ordersift.plans.upsert import upsert_orders
from ordersift.sources.catalog import Database
from ordersift.sources.landed import read_lines
from ordersift.sources.published import output_manifest
from ordersift.streaming.refresh import read_refresh_history
from ordersift.uploads.audit import audit_files


def add_commands(subparsers) -> None:
    """Register the batch job subcommands."""
    add_command(
        subparsers, cleanse, ["input", "output"], [*CLEANSE_OPTIONS, "database"]
    )
    add_command(
        subparsers, run_all, ["input", "output", "database", "results"], CLEANSE_OPTIONS
    )
    add_command(subparsers, last_run, ["published"])
    add_command(subparsers, audit, ["input"], ["results"])
    parser = add_command(subparsers, crawl_raw, ["database"], ["multi-line"])
    parser.add_argument(
        "--root", required=True, help="folder with one subfolder of CSV files per table"
    )
    add_command(subparsers, crawl_clean, ["published", "database"])
    add_command(subparsers, report, ["published", "database", "results"])
    parser = add_command(
        subparsers, sql, ["database"], ["published", "results", "multi-line"]
    )
    parser.add_argument("statement", help="Spark SQL that names the database's tables")
    parser.add_argument(
        "--raw-root",
        help="folder whose subfolders of CSV files can be named as raw_FOLDER",
    )
    add_command(subparsers, manifest, ["published"], ["results"])
    add_command(subparsers, refreshes, ["published"], ["results"])
    add_command(subparsers, ingest, ["root", "feed"], ["prefix"])
    add_command(subparsers, quarantine, ["feed", "output", "rejects"], ["database"])
    add_command(subparsers, backfill, ["published", "rejects"], ["database"])
    parser = add_command(subparsers, erase, [], ["results"])
    parser.add_argument(
        "tables",
        nargs="+",
        metavar="FOLDER",
        help="Parquet table: unpartitioned, or by status",
    )
    parser.add_argument("--name", help="the customer's name")
    parser.add_argument("--email", help="the customer's address")
    add_command(subparsers, upsert, ["feed", "published"], ["database"])
    parser = add_command(subparsers, compact, ["published"])
    parser.add_argument(
        "--file-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="size to aim for",
    )


def cleanse(spark: SparkSession, args: Namespace) -> None:
    """Cleanse a folder of order CSV files and publish the result as Parquet partitioned by status."""
    build_cleanse_job(spark, args).run(spark)


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Register the landed files, cleanse them, register the output and export the standard reports."""
    flow_result = run_order_flow(
        spark,
        build_cleanse_job(spark, args),
        Database(spark, args.database),
        args.results,
    )
    show(reporting.summarize_reports(spark, flow_result.reports))


def last_run(spark: SparkSession, args: Namespace) -> int:
    """Print the latest run record for a published folder; exit with status 1 unless that run finished."""
    record = run_log.get_last_run(spark, args.published)
    print(record or "No run is recorded")
    return 0 if record and record.finished else 1


def audit(spark: SparkSession, args: Namespace) -> None:
    """Check a folder of order CSV files for invalid headers and malformed lines."""
    write_or_show_result(
        audit_files(read_lines(spark, args.input)), "audit", args.results
    )


def crawl_raw(spark: SparkSession, args: Namespace) -> None:
    """Infer the schema of each raw CSV folder and register it as a table."""
    for table in crawl.crawl_raw_folders(
        Database(spark, args.database), args.root, multi_line=args.multi_line
    ):
        print(f"{table.name} ({table.row_count} rows): {table.schema.toDDL()}")


def crawl_clean(spark: SparkSession, args: Namespace) -> None:
    """Register a published folder as the table clean_orders."""
    _register_tables(spark, args.database, args.published)
    show(crawl.describe_table(Database(spark, args.database), crawl.CLEAN_TABLE))


def report(spark: SparkSession, args: Namespace) -> None:
    """Run the standard reports on a published folder and export their results."""
    exported_reports = reporting.publish_order_reports(
        Database(spark, args.database), args.published, args.results
    )
    show(reporting.summarize_reports(spark, exported_reports))


def sql(spark: SparkSession, args: Namespace) -> None:
    """Register any given published and raw folders, then run a SQL statement against the catalog tables."""
    database = Database(spark, args.database)
    if args.published:
        _register_tables(spark, args.database, args.published)
    if args.raw_root:
        write_or_show_result(
            query_raw_tables(database, args.raw_root, args.statement, args.multi_line),
            "query",
            args.results,
        )
    else:
        write_or_show_result(database.sql(args.statement), "query", args.results)


def refreshes(spark: SparkSession, args: Namespace) -> None:
    """List each refresh of a published folder with its triggering files, outcome and counts."""
    write_or_show_result(
        read_refresh_history(spark, args.published), "refreshes", args.results
    )


def manifest(spark: SparkSession, args: Namespace) -> None:
    """List the files in a published folder with their status, size and row count."""
    write_or_show_result(
        output_manifest(spark, args.published), "output_manifest", args.results
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest new landed CSV files into the feed, recording each row's source file, line number and landing time."""
    print(ingest_landed_files(spark, args.root, args.feed, args.prefix))


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Reprocess rows published by earlier versions with the current rules, moving failures to the rejects folder."""
    print(backfill_old_runs(spark, args.published, args.rejects))
    _register_tables(spark, args.database, args.published)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Delete all rows matching a customer's name or email from the given tables and output an erasure report."""
    table_paths = {folder: folder for folder in args.tables}
    write_or_show_result(
        erase_customer(spark, table_paths, args.name, args.email),
        "erasure",
        args.results,
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Publish the clean feed rows and quarantine the rest in the rejects folder with their rejection reasons."""
    cleanse_with_quarantine(spark.read.parquet(args.feed), args.output, args.rejects)
    _register_tables(spark, args.database, args.output)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest valid version of each order in the feed into a published folder."""
    print(upsert_orders(spark.read.parquet(args.feed), args.published))
    _register_tables(spark, args.database, args.published)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in a published folder into fewer, larger files."""
    show(
        compaction.compact_output(spark, args.published, args.file_bytes).report(spark)
    )


def _register_tables(spark: SparkSession, database: str | None, folder: str) -> None:
    if database:
        crawl.crawl_published(Database(spark, database), folder)
