"""Command-line interface. Job parameters become CLI arguments unless they are injected from the session or config."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedtally.catalog import ARCHIVE_JOBS, CONFIGURED_JOBS
from feedtally.config import CONFIG_ENV_VAR, Config, ConfigError, load_config
from feedtally.session import build_session
from feedtally.sources.streams import open_feed, open_table

Job = Callable[..., DataFrame]

# Providers for job parameters that are injected rather than passed on the command line.
_INJECTED_ARGS: dict[str, Callable[[SparkSession, Config], Any]] = {
    "spark": lambda spark, _: spark,
    "config": lambda _, config: config,
    "settings": lambda _, config: config.require("job"),
    "feed": lambda spark, config: open_feed(spark, config.require("source")),
    "parcel_changes": lambda spark, config: open_table(
        spark, config.require("source"), "parcel_changes"
    ),
    "capture_jobs": lambda spark, config: open_table(
        spark, config.require("source"), "capture_jobs", streaming=False
    ),
    "table_dump": lambda spark, config: open_table(
        spark, config.require("source"), "table_dump", streaming=False
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    description = "Counts, audits and mirrors of database change feeds."
    run_command(
        build_job_parser("feedtally", description, (*CONFIGURED_JOBS, *ARCHIVE_JOBS)),
        argv,
    )


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse the arguments, run the selected job, and save or show its result."""
    args = vars(parser.parse_args(argv))
    job, config_path, output_path, num_rows = (
        args.pop(name) for name in ("job", "config", "save", "rows")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("feedtally").setLevel(logging.INFO)
    try:
        result_df = _run(job, config_path, args)
    except ConfigError as error:
        parser.exit(2, f"{parser.prog} {job.__name__}: {error}\n")
    if output_path:
        result_df.write.parquet(output_path)
    elif num_rows:
        result_df.show(num_rows, truncate=60)


def _run(job: Job, config_path: str | None, job_args: Mapping[str, Any]) -> DataFrame:
    """Run a job. String arguments become config variables, so one file using ``${database}`` works for any database."""
    injected_params = [
        name for name in inspect.signature(job).parameters if name in _INJECTED_ARGS
    ]
    variables = {
        name: value for name, value in job_args.items() if isinstance(value, str)
    }
    config = (
        Config()
        if injected_params == ["spark"]
        else load_config(config_path, **variables)
    )
    spark = build_session(f"feedtally {job.__name__}")
    return job(
        **{name: _INJECTED_ARGS[name](spark, config) for name in injected_params},
        **job_args,
    )


def build_job_parser(
    program: str, description: str, jobs: Sequence[Job]
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job, config=None)
        if job in CONFIGURED_JOBS:
            subparser.add_argument(
                "--config",
                metavar="FILE",
                help=f"the settings (default: ${CONFIG_ENV_VAR})",
            )
        type_hints = typing.get_type_hints(job)
        for name, parameter in inspect.signature(job).parameters.items():
            if name not in _INJECTED_ARGS:
                _add_argument(subparser, parameter, type_hints[name])
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="rows to print of a result that isn't saved",
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, type_hint: Any
) -> None:
    """Add a CLI argument for a job parameter. ``type_hint`` is a scalar type ``T``, ``T | None`` or ``Sequence[T]``."""
    scalar_type = (typing.get_args(type_hint) or [type_hint])[0]
    arg_options = {
        "type": dt.date.fromisoformat if scalar_type is dt.date else scalar_type,
        "nargs": "+" if typing.get_origin(type_hint) is Sequence else None,
    }
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **arg_options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **arg_options
        )
