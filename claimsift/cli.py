"""CLI with one subcommand per job, plus ``query`` for running reports on a data directory."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from types import NoneType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from claimsift.functions.clock import default_to_now
from claimsift.index import JOBS, QUERIES
from claimsift.session import build_session

_MAX_DISPLAY_ROWS = 100


def query(
    spark: SparkSession, name: str, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Run a report on the tables in a data directory, or dry-run a job on a copy of them."""
    query_func = QUERIES[name]
    accepts_now = "now" in inspect.signature(query_func).parameters
    return query_func(
        spark, data_dir, **({"now": default_to_now(now)} if accepts_now else {})
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving subcommands, arguments and help from the job functions."""
    parser = argparse.ArgumentParser(
        prog="claimsift",
        description="Claim intake, fraud scoring and monitoring on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in {**JOBS, "query": query}.items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        signature = inspect.signature(job)
        for parameter in list(signature.parameters.values())[1:]:
            argument = _add_argument(subparser, parameter)
            if job is query and parameter.name == "name":
                argument.choices, argument.metavar = QUERIES, "name"
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write all rows to this new Parquet folder"
            )
    subparsers.choices["query"].epilog = "names:\n" + "\n".join(
        f"  {name:32}{_get_docstring_summary(func)}" for name, func in QUERIES.items()
    )
    return parser


def _get_docstring_summary(func: Callable[..., Any]) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> argparse.Action:
    """Parameters without a default become positional arguments, the others options."""
    type_args = get_args(parameter.annotation)
    if get_origin(parameter.annotation) is Literal:
        kwargs = {"choices": type_args}
    else:
        (arg_type,) = set(type_args or [parameter.annotation]) - {NoneType}
        kwargs = {"type": datetime.fromisoformat if arg_type is datetime else arg_type}
    if parameter.default is parameter.empty:
        return parser.add_argument(parameter.name, **kwargs)
    option = f"--{parameter.name.replace('_', '-')}"
    help_text = None if parameter.default is None else "default: %(default)s"
    return parser.add_argument(
        option, default=parameter.default, help=help_text, **kwargs
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, logging to stderr and printing the result to stdout."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output", None)
    logging.basicConfig(
        stream=sys.stderr, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("claimsift").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(
        f"claimsift {job.__name__}"
    )
    result = job(spark, **arguments)
    if output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    elif result is not None:
        print(result)
