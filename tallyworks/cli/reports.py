"""Commands for inspecting data: named reports, ad hoc SQL and the output tables of streaming jobs."""

from __future__ import annotations

import inspect
import json
from argparse import Namespace
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tallyworks.activity.logins import LiveLoginCounts
from tallyworks.cli.options import (
    OUTPUT_OPTIONS,
    SOURCE_OPTION,
    output_result,
    name_and_value,
    option,
)
from tallyworks.ledger.store import Ledger
from tallyworks.pageviews.rankings import HourlyRanking
from tallyworks.views import register_views
from tallyworks.votes.live_tally import LiveTally
from tallyworks.votes.traffic import TrafficCounts
from tallyworks.votes.voters import VoterTable

Report = Callable[..., DataFrame]

REPORT_PACKAGES = (
    "activity",
    "ledger",
    "meetups",
    "music",
    "pageviews",
    "people",
    "texts",
    "votes",
)
STORED_RESULTS = {
    "ledger": Ledger,
    "voters": VoterTable,
    "tally": LiveTally,
    "traffic": TrafficCounts,
    "pageviews": HourlyRanking,
    "logins": LiveLoginCounts,
}


def discover_reports() -> dict[str, Report]:
    """Return the public functions of each package's `queries` module, keyed by `package.function`."""
    modules = {
        package: import_module(f"tallyworks.{package}.queries")
        for package in REPORT_PACKAGES
    }
    return {
        f"{package}.{name}": function
        for package, module in modules.items()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def list_reports(spark: SparkSession, args: Namespace) -> None:
    """List the reports with their parameters."""
    for name, function in discover_reports().items():
        print(
            name,
            *(
                f"{key}={json.dumps(value)}"
                for key, value in _get_parameter_defaults(function).items()
            ),
        )
        print(f"    {function.__doc__}")


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report on a directory of Parquet tables."""
    function = discover_reports()[args.name]
    parameters = _get_parameter_defaults(function)
    for name, raw_value in args.set:
        if name not in parameters:
            raise ValueError(
                f"{args.name} has no parameter {name!r}; it has {list(parameters)}"
            )
        parameters[name] = (
            raw_value if isinstance(parameters[name], str) else json.loads(raw_value)
        )
    output_result(function(spark, args.data, **parameters), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against typed views over a directory of Parquet tables."""
    register_views(spark, args.data)
    output_result(spark.sql(args.query, args=dict(args.set)), args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Show the current contents of a table maintained by a job."""
    output_result(STORED_RESULTS[args.kind](spark, args.source).read(), args)


def _get_parameter_defaults(function: Report) -> dict[str, object]:
    parameters = inspect.signature(function).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


REPORT_NAME_OPTION = option(
    "name", choices=discover_reports(), metavar="NAME", help="see list-reports"
)
DATA = option(
    "--data", required=True, help="folder that holds the tables as NAME.parquet"
)
SET_OPTION = option(
    "--set",
    nargs="+",
    type=name_and_value,
    default=[],
    metavar="NAME=VALUE",
    help="parameter values",
)

COMMANDS = {
    list_reports: [],
    report: [REPORT_NAME_OPTION, DATA, SET_OPTION, *OUTPUT_OPTIONS],
    sql: [
        option("query", help="may name parameters as :NAME"),
        DATA,
        SET_OPTION,
        *OUTPUT_OPTIONS,
    ],
    show: [option("kind", choices=STORED_RESULTS), SOURCE_OPTION, *OUTPUT_OPTIONS],
}
