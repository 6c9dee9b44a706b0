"""Command-line interface with a subcommand for each batch job, streaming job and predefined query."""

import argparse
import logging
from collections.abc import Sequence

from ordersift.cli import jobs, queries, streams
from ordersift.operators.scratch import scratch_scope
from ordersift.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to a handler that takes the session and parsed arguments."""
    parser = argparse.ArgumentParser(
        prog="ordersift", description="Cleanse, publish and monitor an order feed."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in (jobs, streams, queries):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status. Exceptions from failed jobs propagate."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordersift").setLevel(logging.INFO)
    with scratch_scope():
        return args.run(build_session(f"ordersift {args.command}"), args) or 0
