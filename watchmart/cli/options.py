"""Argument definitions for each CLI command."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from dataclasses import fields

from watchmart.cli import commands
from watchmart.jobs import JOBS, OPTION_TYPES
from watchmart.loads.history import DELETE_MODES
from watchmart.loads.schema_drift import REJECTED_BY_POLICY
from watchmart.settings import ReportSettings
from watchmart.sinks.partitioned import TIME_GRAINS
from watchmart.sources.ingest import INGESTION_JOBS
from watchmart.sources.schemas import VIEW_TABLES


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "watchmart",
        description="Audience analytics for a video-streaming service.",
        epilog="The exit status is 1 if a job fails, and 3 if the data is built but an assertion is in error.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[..., int], *path_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="LOCATION")
        return subparser

    ingest = add_command("ingest", commands.ingest, "source", "destination")
    ingest.add_argument("table", choices=INGESTION_JOBS)
    ingest_all = add_command("ingest-all", commands.ingest_everything, "raw", "bronze")

    register = add_command("register", commands.register, "bronze")
    register.add_argument(
        "--select", nargs="+", default=(), help="raw, or tables such as raw.log_search"
    )
    register.add_argument(
        "--full-refresh", action="store_true", help="recreate tables that exist"
    )

    build = add_command("build", commands.build, "bronze", "warehouse")
    check = add_command("check", commands.check, "warehouse")
    refresh = add_command("refresh", commands.refresh, "raw", "bronze", "warehouse")
    for subparser in (check, refresh):
        subparser.add_argument(
            "--store-failures",
            action="store_true",
            help="keep the failing rows of each assertion",
        )
    for subparser in (ingest, ingest_all, refresh):
        _add_source_formats(subparser)

    update = add_command("update", commands.update, "bronze", "folder")
    update.add_argument(
        "--run",
        type=int,
        required=True,
        help="rising; repeat it to redo a run that stopped",
    )
    update.add_argument(
        "--tables",
        nargs="+",
        choices=INGESTION_JOBS,
        default=list(INGESTION_JOBS),
        help="what was delivered",
    )
    for subparser in (build, refresh, update):
        _add_report_settings(subparser)

    load = add_command("load", commands.load, "source", "target")
    load.add_argument("strategy", choices=["append", *commands.KEYED_LOADS])
    load.add_argument("--key", nargs="+", default=(), metavar="COLUMN")
    load.add_argument("--on-schema-change", choices=REJECTED_BY_POLICY, default="fail")
    load.add_argument(
        "--full-refresh", action="store_true", help="start the target afresh"
    )
    load.add_argument(
        "--partition-by",
        metavar="COLUMN",
        help="a date or time; only touched partitions are rewritten",
    )
    load.add_argument(
        "--grain", choices=TIME_GRAINS, default="day", help="of the partitions"
    )

    snapshot = add_command("snapshot", commands.snapshot, "source", "target")
    snapshot.add_argument("--key", nargs="+", required=True, metavar="COLUMN")
    strategy = snapshot.add_mutually_exclusive_group()
    strategy.add_argument(
        "--updated-at", metavar="COLUMN", help="a later value is a change"
    )
    strategy.add_argument(
        "--check",
        nargs="+",
        metavar="COLUMN",
        help="another value is a change; default: all",
    )
    snapshot.add_argument("--deletes", choices=DELETE_MODES, default="ignore")

    superseded = add_command("superseded", commands.superseded, "folder")
    superseded.add_argument(
        "--keep",
        type=int,
        default=2,
        help="versions of each table to spare; default: 2",
    )

    stream = add_command("stream", commands.stream, "source", "folder")
    stream.add_argument("stream", choices=commands.STREAMS)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )
    stream.add_argument(
        "--keywords",
        metavar="LOCATION",
        help="the bronze keyword mapping, for top-searches",
    )

    run = add_command("run", commands.run, "data")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument(
        "--set",
        nargs="+",
        default=(),
        metavar="OPTION=VALUE",
        help="options that `jobs` lists",
    )
    run.add_argument(
        "--output", metavar="LOCATION", help="a new Parquet folder for the result"
    )

    add_command("jobs", commands.list_jobs)
    return parser


def _add_source_formats(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quoted-line-breaks",
        nargs="+",
        default=(),
        choices=["user_registrations", *VIEW_TABLES.values()],
        metavar="TABLE",
        help="the CSV sources that have line breaks within quoted fields",
    )
    parser.add_argument(
        "--dated-by-path",
        action="store_true",
        help="date viewing files by their folders too",
    )


def _add_report_settings(parser: ArgumentParser) -> None:
    for setting in fields(ReportSettings):
        flag = f"--{setting.name.replace('_', '-')}"
        parse = OPTION_TYPES[setting.type]
        parser.add_argument(
            flag, type=parse, default=setting.default, help="default: %(default)s"
        )
