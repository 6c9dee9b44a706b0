"""CLI for the corpus reports: ``python -m ordersift.llm NAME --data FOLDER --output FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from ordersift.llm import queries
from ordersift.operators.scratch import scratch_scope
from ordersift.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report and write it as Parquet."""
    parser = argparse.ArgumentParser(
        prog="ordersift.llm", description="Apply a corpus operator to a data folder."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="NAME")
    for name, report in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(report).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=report.__doc__, description=report.__doc__
            )
            subparser.add_argument(
                "--data",
                required=True,
                help="folder that holds the tables as NAME.parquet",
            )
            subparser.add_argument(
                "--output", required=True, help="new folder for the result"
            )
    args = parser.parse_args(argv)
    with scratch_scope():
        getattr(queries, args.name)(
            build_session(f"ordersift {args.name}"), args.data
        ).write.parquet(args.output)


if __name__ == "__main__":
    main()
