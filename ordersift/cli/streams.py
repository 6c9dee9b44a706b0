"""CLI commands for the streaming jobs. Jobs that maintain a table write or show it once the stream has caught up."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ordersift.cli.arguments import (
    CLEANSE_OPTIONS,
    add_command,
    build_cleanse_job,
    write_or_show_result,
)
from ordersift.streaming import (
    arrivals,
    inputs,
    publishing,
    refresh,
    triggers,
    withdrawals,
)
from ordersift.streaming.bursts import UploadBursts
from ordersift.streaming.monitors import HourlyQualityMonitor, RevenueMonitor
from ordersift.streaming.schedule import Schedule
from ordersift.streaming.watch import FolderWatcher


def add_commands(commands) -> None:
    """Add the streaming commands to the parser."""
    path_args = ("output", "checkpoint")
    schedule_args = ("every", "expected-rows")
    add_command(
        commands,
        watch_refresh,
        ["input", *path_args],
        ["every", *CLEANSE_OPTIONS, "database"],
    )
    add_command(
        commands, watch_ingest, ["root", "feed", "checkpoint"], ["prefix", "every"]
    )
    add_command(commands, watch_rows, ["input", *path_args], ["every", "results"])
    add_command(
        commands,
        watch_append,
        path_args,
        [*schedule_args, "multi-line"],
        one_of=["input", "feed"],
    )
    add_command(
        commands,
        watch_revenue,
        path_args,
        [*schedule_args, "multi-line", "results"],
        one_of=["input", "feed"],
    )
    add_command(
        commands,
        watch_deletions,
        ["notices", "feed", "published", "checkpoint"],
        ["every"],
    )
    add_command(
        commands, watch_orders, ["feed", *path_args], [*schedule_args, "results"]
    )
    add_command(commands, watch_quality, ["feed", *path_args], ["every", "results"])
    add_command(commands, watch_notices, ["notices", *path_args], ["every"])
    add_command(commands, watch_bursts, ["notices", *path_args], ["every", "results"])
    parser = add_command(
        commands, watch_missed, ["feed", "notices", *path_args], ["every", "results"]
    )
    parser.add_argument(
        "--delay-hours",
        type=float,
        help="how far notices may lag; else alerts wait for --close",
    )
    parser.add_argument(
        "--close",
        action="store_true",
        help="all notices are in: raise every alert still waiting",
    )


def watch_refresh(spark: SparkSession, args: Namespace) -> None:
    """Rerun cleansing on the whole input folder whenever CSV files are added or replaced."""
    refresh.refresh_on_arrival(
        spark, build_cleanse_job(spark, args), _build_schedule(args)
    ).awaitTermination()


def watch_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest each incoming CSV file into the feed exactly once."""
    arrivals.stream_ingest_files(
        spark, args.root, args.feed, _build_schedule(args), args.prefix
    ).awaitTermination()


def watch_rows(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of raw rows from incoming CSV files, tagged with their source file name."""
    table = arrivals.ArrivedRows(args.output)
    table.start(
        spark, FolderWatcher(args.input), _build_schedule(args)
    ).awaitTermination()
    write_or_show_result(table.read(spark), args.command, args.results)


def watch_deletions(spark: SparkSession, args: Namespace) -> None:
    """Retract published rows when notifications report that their source files were deleted."""
    notifications = inputs.read_notification_stream(spark, args.notices)
    withdrawals.propagate_file_deletions(
        notifications, args.feed, args.published, _build_schedule(args)
    ).awaitTermination()


def watch_append(spark: SparkSession, args: Namespace) -> None:
    """Incrementally cleanse incoming CSV files and append their new rows to the output."""
    publishing.cleanse_incremental(
        _read_arrival_stream(spark, args), args.output, _build_schedule(args)
    ).awaitTermination()


def watch_revenue(spark: SparkSession, args: Namespace) -> None:
    """Update revenue by status as CSV files arrive."""
    _run_stream(RevenueMonitor(args.output), _read_arrival_stream(spark, args), args)


def watch_orders(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each order's latest version as feed rows arrive."""
    _run_stream(
        publishing.CurrentOrdersTable(args.output),
        inputs.stream_feed(spark, args.feed),
        args,
    )


def watch_quality(spark: SparkSession, args: Namespace) -> None:
    """Count total and invalid feed rows per hour."""
    _run_stream(
        HourlyQualityMonitor(args.output), inputs.stream_feed(spark, args.feed), args
    )


def watch_notices(spark: SparkSession, args: Namespace) -> None:
    """Log a run request for each order file reported by a notification."""
    notifications = inputs.read_notification_stream(spark, args.notices)
    triggers.dispatch_arrival_runs(
        notifications, args.output, _build_schedule(args)
    ).awaitTermination()


def watch_bursts(spark: SparkSession, args: Namespace) -> None:
    """Group file notifications into upload bursts per uploader."""
    _run_stream(
        UploadBursts(args.output),
        inputs.read_notification_stream(spark, args.notices),
        args,
    )


def watch_missed(spark: SparkSession, args: Namespace) -> None:
    """Raise an alert for each order file with no notification within an hour of landing."""
    delay = None if args.delay_hours is None else timedelta(hours=args.delay_hours)
    monitor = triggers.MissedTriggerMonitor(args.output, delay)
    feed = inputs.stream_feed(spark, args.feed)
    notifications = inputs.read_notification_stream(spark, args.notices)
    monitor.start(feed, notifications, _build_schedule(args)).awaitTermination()
    if args.close:
        monitor.close(spark)
    write_or_show_result(monitor.read(spark), args.command, args.results)


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.checkpoint, args.every, getattr(args, "expected_rows", None))


def _read_arrival_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.feed:
        return inputs.stream_feed(spark, args.feed)
    return inputs.stream_arrivals(spark, args.input, multi_line=args.multi_line)


def _run_stream(
    table: (
        RevenueMonitor
        | HourlyQualityMonitor
        | UploadBursts
        | publishing.CurrentOrdersTable
    ),
    stream: DataFrame,
    args: Namespace,
) -> None:
    table.start(stream, _build_schedule(args)).awaitTermination()
    write_or_show_result(table.read(stream.sparkSession), args.command, args.results)
