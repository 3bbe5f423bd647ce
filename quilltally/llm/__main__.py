"""CLI entry point: ``python -m quilltally.llm JOB --source FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from quilltally.llm.jobs import JOBS
from quilltally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="quilltally.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--source", required=True, help="the folder of NAME.parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = build_session(f"quilltally {options.job.__name__}")
    options.job(spark, options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
