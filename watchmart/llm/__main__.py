"""Run a corpus job on a data directory: `python -m watchmart.llm JOB --data FOLDER --output FOLDER`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from inspect import signature

from pyspark.sql import SparkSession

from watchmart.llm.jobs import JOBS
from watchmart.session import build_session

# Job-specific parameters, mapped to their CLI flag and help text.
_OPTIONS = {
    "folder": ("--files", "a new folder that keeps the written files"),
    "tokenizer_file": (
        "--tokenizer",
        "a tokenizer file, in place of the usual one from TOKENIZER_DIR",
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        "watchmart.llm", description="Prepare text for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data",
            required=True,
            metavar="LOCATION",
            help="a folder of <table>.parquet",
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="LOCATION",
            help="a new Parquet folder for the result",
        )
        for name, (flag, help_text) in _OPTIONS.items():
            if name in signature(job).parameters:
                subparser.add_argument(
                    flag, dest=name, metavar="LOCATION", help=help_text
                )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    args.job(
        spark or build_session("watchmart-llm"), args.data, **options
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
