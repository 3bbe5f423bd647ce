"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
import re
from collections.abc import Sequence
from datetime import date
from pathlib import Path
from typing import Any

from quilltally.catalog import JOBS, Job
from quilltally.session import build_session
from quilltally.sources.database import Database
from quilltally.streaming.runner import TriggerConfig


def positive_number(text: str) -> int:
    if not re.fullmatch(r"\+?[0-9]+", text) or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a whole number from 1 up, got {text!r}"
        )
    return int(text)


def iso_date(text: str) -> date:
    return date.fromisoformat(text)


def database_settings(path: str) -> Database:
    """Load database settings from a JSON file, which keeps passwords off the command line."""
    try:
        return Database(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot use {path}: {error}") from error


def _job_options(today: date) -> dict[str, dict[str, Any]]:
    """Return argparse settings per job parameter. Today overrides the library's default dates."""
    date_arg = {"type": iso_date, "metavar": "YYYY-MM-DD", "default": today}
    int_arg = {"type": positive_number, "metavar": "N"}
    return {
        "store": {
            "required": True,
            "metavar": "FOLDER",
            "help": "where the job keeps its tables",
        },
        "as_of": {**date_arg, "help": "the period ends at 00:00 on this date"},
        "days": {**int_arg, "help": "the length of the period"},
        "first": {**date_arg, "help": "the first date of the range"},
        "last": {**date_arg, "help": "the last date of the range"},
        "cutoff": {**date_arg, "help": "learn only from before 00:00 on this date"},
        "commit_after": {
            **date_arg,
            "nargs": "*",
            "default": (),
            "help": "dates that end a batch",
        },
        "retire_before": {
            **date_arg,
            "required": True,
            "help": "summarise the days before this date",
        },
        "training_lags": {
            **int_arg,
            "nargs": "+",
            "help": "learn from months so many days back",
        },
        "tables": {
            "nargs": "+",
            "help": "the streams to follow: actions, jobs or both",
        },
        "size": {**int_arg, "help": "the number of places on the board"},
        "patterns": {
            "nargs": "+",
            "help": "job implementations, with %% and _ as wildcards",
        },
        "table": {"help": "the table to extract"},
        "engine": {"help": "the engine whose board is followed"},
        "activated_only": {
            "action": argparse.BooleanOptionalAction,
            "help": "count only activated accounts as new",
        },
        "distinct": {"action": "store_true", "help": "count each image once"},
        "pause_minutes": {**int_arg, "help": "a longer pause ends a session"},
        "quota_hours": {
            **int_arg,
            "help": "the machine time allowed per user and month",
        },
        "silent_hours": {**int_arg, "help": "a longer silence raises an alert"},
        "wait_hours": {**int_arg, "help": "how long a day stays open for late rows"},
        "segments": {**int_arg, "help": "the number of segments"},
        "horizon_days": {**int_arg, "help": "the number of days to forecast"},
        "threshold": {
            "type": float,
            "help": "standard deviations from which an account is listed",
        },
    }


def _add_job_arguments(
    subparser: argparse.ArgumentParser, job: Job, today: date
) -> None:
    _spark, _source, *parameters = inspect.signature(job).parameters.values()
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", metavar="FOLDER", help="the folder of NAME.parquet tables"
    )
    if any(parameter.name == "pace" for parameter in parameters):
        int_arg = {"type": positive_number, "metavar": "N"}
        subparser.add_argument(
            "--files-per-batch", **int_arg, help="the most files in one batch"
        )
        subparser.add_argument(
            "--poll-seconds", **int_arg, help="keep running and poll this often"
        )
    else:
        source_group.add_argument(
            "--database",
            dest="source",
            type=database_settings,
            metavar="FILE",
            help="a JSON file with the settings of the database to read",
        )
    options = _job_options(today)
    for parameter in parameters:
        if parameter.name != "pace":
            settings = {"default": parameter.default, **options[parameter.name]}
            subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **settings)
    subparser.add_argument(
        "--output", metavar="FOLDER", help="write the result to this new folder"
    )
    subparser.add_argument(
        "--show", type=int, default=100, metavar="N", help="or print N rows"
    )


def build_parser(today: date) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quilltally", description="Usage reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        _add_job_arguments(subparser, job, today)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job. Exceptions propagate so that the process exits with a non-zero status."""
    options = vars(build_parser(date.today()).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("output")
    rows_to_show = options.pop("show")
    if "poll_seconds" in options:
        options["pace"] = TriggerConfig(
            options.pop("files_per_batch"), options.pop("poll_seconds")
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quilltally").setLevel(logging.INFO)
    result_df = JOBS[job_name](build_session(f"quilltally {job_name}"), **options)
    if output_path is not None:
        result_df.write.parquet(output_path)
    elif rows_to_show > 0:
        result_df.show(rows_to_show, truncate=False)
