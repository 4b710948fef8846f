"""Run the shop's streaming jobs, batch reports and dashboard requests."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from tillflow.catalog import BATCH_JOBS, REPLAYS, STREAM_JOBS
from tillflow.options import add_options, build_kwargs
from tillflow.plans.dashboard import hour_response, total_response
from tillflow.plans.responses import get_response_text
from tillflow.plans.sales import map_response
from tillflow.plans.search import grid_response, search_response
from tillflow.plans.upkeep import compact_table
from tillflow.session import build_session, log
from tillflow.streaming.monitoring import progress_logged
from tillflow.streaming.runtime import run_to_end

_REQUEST_HANDLERS = {
    "total": total_response,
    "hours": hour_response,
    "search": search_response,
    "grid": grid_response,
    "map": map_response,
}

# Trigger intervals in seconds. The active device count refreshes more often than other jobs.
_TRIGGER_SECONDS = {"daily_active": 3}
_DEFAULT_TRIGGER_SECONDS = 5


def _run_stream(
    spark: SparkSession, options: Namespace, arguments: dict[str, Any]
) -> int:
    config = arguments.pop("config")
    start = partial(options.function, **arguments)
    with progress_logged(spark):
        if options.to_end:
            run_to_end(spark, config, start)
        else:
            start(
                spark, replace(config, trigger_seconds=None) if options.once else config
            ).wait()
    return 0


def _run_report(
    spark: SparkSession, options: Namespace, arguments: dict[str, Any]
) -> int:
    result_df = options.function(spark, **arguments)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)
    return 0


def _answer(spark: SparkSession, options: Namespace, arguments: dict[str, Any]) -> int:
    text = get_response_text(options.function(spark, **arguments))
    if text is None:
        print("There is no such metric.", file=sys.stderr)
        return 1
    print(text)
    return 0


def _compact(spark: SparkSession, options: Namespace, arguments: dict[str, Any]) -> int:
    for directory in options.function(spark, **arguments):
        print(directory)
    return 0


def _add_command(
    subparsers: Any, name: str, function: Callable, runner: Callable
) -> ArgumentParser:
    help_text = inspect.getdoc(function).replace("%", "%%")
    command = subparsers.add_parser(
        name, help=help_text.splitlines()[0], description=help_text
    )
    add_options(command, function)
    command.set_defaults(function=function, run=runner)
    return command


def build_parser() -> ArgumentParser:
    """Build the CLI parser, using each job's docstring as help and its parameters as options."""
    parser = ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="KIND")

    def add_group(name: str, help_text: str) -> Any:
        group_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        return group_parser.add_subparsers(required=True, metavar="NAME")

    stream_commands = add_group("stream", "Run a streaming job.")
    for name, start in STREAM_JOBS.items():
        command = _add_command(stream_commands, name, start, _run_stream)
        command.set_defaults(
            trigger_seconds=_TRIGGER_SECONDS.get(name, _DEFAULT_TRIGGER_SECONDS)
        )
        stop_mode = command.add_mutually_exclusive_group()
        stop_mode.add_argument(
            "--once", action="store_true", help="catch up with the feed and stop"
        )
        stop_mode.add_argument(
            "--to-end",
            action="store_true",
            help="the feed is complete: close all windows and stop",
        )

    for group_name, help_text, jobs in (
        ("batch", "Run a batch job or report on the input tables.", BATCH_JOBS),
        (
            "replay",
            "Run a streaming job over a recorded feed and show what it stored.",
            REPLAYS,
        ),
    ):
        report_commands = add_group(group_name, help_text)
        for name, job in jobs.items():
            command = _add_command(report_commands, name, job, _run_report)
            command.add_argument(
                "--save", help="write the result to this new Parquet folder"
            )

    request_commands = add_group(
        "ask", "Answer a dashboard request from the stored tables, as JSON."
    )
    for name, handler in _REQUEST_HANDLERS.items():
        _add_command(request_commands, name, handler, _answer)
    _add_command(subparsers, "compact", compact_table, _compact)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    log.setLevel(logging.INFO)
    app_name = f"tillflow {options.function.__name__}"
    spark = SparkSession.getActiveSession() or build_session(app_name)
    return options.run(spark, options, build_kwargs(options.function, options, spark))
