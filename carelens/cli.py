"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from carelens.dashboard.refresh import publish_dashboard
from carelens.jobs import discover_jobs, summary
from carelens.session import build_session
from carelens.sources.snapshot import write_current_snapshot
from carelens.warehouse.from_raw import refresh_from_raw
from carelens.warehouse.layout import Warehouse

# Help text for options that default to None, where showing the default would be uninformative.
_OPTION_HELP = {
    "target": "the warehouse folder; a new trial folder if omitted",
    "schema": "the catalog schema for the views; dm if omitted, or dm_trial without a target",
    "every": "keep running and look for new files at this interval, such as '5 minutes'",
    "landing_dir": "a folder to watch for CSV files",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using job docstrings as help text. Reporting dates default to today."""
    parser = argparse.ArgumentParser(
        prog="carelens", description="Build and query the appointment warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    today = date.today()
    for job in discover_jobs().values():
        subparser = _add_command(subparsers, job, today)
        subparser.add_argument(
            "--output",
            help="write the whole result to this new Parquet folder instead of showing it",
        )
    for handler in (write_current_snapshot, refresh_from_raw, publish_dashboard):
        _add_command(subparsers, handler, today)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carelens").setLevel(logging.INFO)
    handler = options.pop("run")
    output_path = options.pop("output", None)
    spark = build_session()
    if "warehouse" in options:
        result = handler(
            Warehouse(spark, options.pop("warehouse"), options.pop("schema")), **options
        )
    else:
        result = handler(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(truncate=False)


def _add_command(
    subparsers: Any, handler: Callable[..., Any], today: date
) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(
        handler.__name__,
        help=summary(handler).replace("%", "%%"),
        description=inspect.getdoc(handler),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(run=handler)
    first_parameter, *parameters = inspect.signature(handler).parameters.values()
    if first_parameter.name == "warehouse":
        subparser.add_argument("warehouse", help="the warehouse folder")
        subparser.add_argument("--schema", help=_OPTION_HELP["schema"])
    else:
        subparser.add_argument(
            parameters.pop(0).name,
            help="the folder of the source extract, or catalog:<schema>",
        )
    for parameter in parameters:
        default = today if parameter.name.endswith("as_of") else parameter.default
        arg_type = (
            date.fromisoformat
            if isinstance(default, date)
            else str if default is None else type(default)
        )
        help_text = _OPTION_HELP.get(parameter.name, f"default: {default}")
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=arg_type,
            default=default,
            help=help_text,
        )
    return subparser
