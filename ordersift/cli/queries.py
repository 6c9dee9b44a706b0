"""CLI command for running predefined queries against a data directory."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordersift.cleansing import queries as cleansing
from ordersift.cli.arguments import write_or_show_result
from ordersift.history import queries as history
from ordersift.matching import queries as matching
from ordersift.models import queries as models
from ordersift.plans import queries as plans
from ordersift.quality import queries as quality
from ordersift.reports import queries as reports
from ordersift.sources import queries as sources
from ordersift.uploads import queries as uploads

_MODULES = (
    cleansing,
    quality,
    uploads,
    history,
    reports,
    matching,
    models,
    sources,
    plans,
)
_ARGUMENT_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Collect the public functions in the ``queries`` modules that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }


def add_commands(subparsers) -> None:
    """Register ``query NAME``, exposing each query's string, integer, date and datetime parameters as options."""
    parent_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of stored tables."
    )
    query_subparsers = parent_parser.add_subparsers(
        dest="query_name", required=True, metavar="NAME"
    )
    for name, query in discover_queries().items():
        parser = query_subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        parser.set_defaults(run=_run, query=query)
        parser.add_argument(
            "--data", required=True, help="folder that holds the tables as NAME.parquet"
        )
        parser.add_argument(
            "--results", help="folder under which the result is stored as CSV"
        )
        for parameter in _get_cli_parameters(query):
            option = f"--{parameter.name.replace('_', '-')}"
            parser.add_argument(
                option,
                type=_ARGUMENT_PARSERS[parameter.annotation],
                default=parameter.default,
                help="(%(default)s)",
            )


def _get_cli_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    _spark, _data_dir, *optional_parameters = inspect.signature(
        query
    ).parameters.values()
    return [
        parameter
        for parameter in optional_parameters
        if parameter.annotation in _ARGUMENT_PARSERS
    ]


def _run(spark: SparkSession, args: Namespace) -> None:
    query_kwargs = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_cli_parameters(args.query)
    }
    write_or_show_result(
        args.query(spark, args.data, **query_kwargs), args.query_name, args.results
    )
