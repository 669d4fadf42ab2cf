"""Command-line interface: one subcommand per job, plus `report`, `sql` and `show` for inspecting data."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Mapping, Sequence

from tallyworks.cli import files, reports, votes
from tallyworks.cli.options import Option
from tallyworks.session import get_or_create_session
from tallyworks.votes.schema import RejectedInput

# Maps each command handler to its options. The handler's name and docstring provide the command name and help text.
Commands = Mapping[Callable, Sequence[Option]]

COMMANDS = votes.COMMANDS | files.COMMANDS | reports.COMMANDS


def build_parser(commands: Commands) -> argparse.ArgumentParser:
    """Build the argument parser for all commands. The parsed arguments hold the selected handler in `job`."""
    parser = argparse.ArgumentParser(
        prog="tallyworks", description="Run a tallyworks job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in commands.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None, commands: Commands = COMMANDS) -> int:
    """Run one command and return its exit status."""
    args = build_parser(commands).parse_args(argv)
    if "paths" in args and not args.paths:
        print("tallyworks: give at least one file", file=sys.stderr)
        return 1
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    try:
        args.job(get_or_create_session(), args)
    except (RejectedInput, ValueError) as error:
        print(f"tallyworks: {error}", file=sys.stderr)
        return 1
    return 0
