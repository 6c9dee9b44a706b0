"""Shared CLI options and helpers for building jobs and writing results."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordersift.plans.cleanse import CleanseJob, Layout
from ordersift.sources.catalog import Database
from ordersift.sources.notices import ORDERS_PREFIX
from ordersift.sources.results import export_result

MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "input": {"help": "folder of order CSV files"},
    "output": {"help": "folder that the command writes"},
    "published": {"help": "folder of published orders"},
    "feed": {"help": "Parquet folder of feed rows, as written by the ingest command"},
    "root": {"help": "root of the landing area, to which file keys are relative"},
    "prefix": {
        "default": ORDERS_PREFIX,
        "help": "subfolder to read (default: %(default)s)",
    },
    "rejects": {"help": "folder for the rows that are taken out"},
    "notices": {"help": "Parquet folder of the object store's notices"},
    "results": {"help": "folder under which results are stored as CSV"},
    "database": {"help": "database of the registered tables; created if it is missing"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "every": {
        "help": "keep running and look for input this often, such as '1 minute'; else catch up and stop"
    },
    "expected-rows": {
        "type": int,
        "help": "about how many rows the stream will see; sizes the state of a new one",
    },
    "job-name": {
        "default": "cleanse-orders",
        "help": "name under which the run is recorded",
    },
    "layout": {
        "type": Layout,
        "choices": list(Layout),
        "default": Layout.BY_NAME,
        "help": "how fields are matched to columns (default: %(default)s)",
    },
    "multi-line": {
        "action": "store_true",
        "help": "let quoted values span lines; files are then not split",
    },
}

CLEANSE_OPTIONS = ("job-name", "layout", "multi-line")


def add_command(
    subparsers,
    handler: Callable[[SparkSession, Namespace], int | None],
    required: Sequence[str] = (),
    optional: Sequence[str] = (),
    one_of: Sequence[str] = (),
) -> ArgumentParser:
    """Register a subcommand, taking its name and help text from the handler's name and docstring."""
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
    )
    parser.set_defaults(run=handler)
    for option in (*required, *optional):
        parser.add_argument(
            f"--{option}", required=option in required, **_OPTIONS[option]
        )
    if one_of:
        exclusive_group = parser.add_mutually_exclusive_group(required=True)
        for option in one_of:
            exclusive_group.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def build_cleanse_job(spark: SparkSession, args: Namespace) -> CleanseJob:
    """Build a cleansing job from the parsed arguments."""
    database = Database(spark, args.database) if args.database else None
    return CleanseJob(
        args.job_name,
        args.input,
        args.output,
        args.layout,
        args.multi_line,
        database=database,
    )


def show(df: DataFrame) -> None:
    """Print up to ``MAX_DISPLAY_ROWS`` rows as a table."""
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def write_or_show_result(df: DataFrame, name: str, results_dir: str | None) -> None:
    """Export the full result and print its path, or show the first rows if no results directory is given."""
    if results_dir:
        print(export_result(df, results_dir, name).path)
    else:
        show(df)
