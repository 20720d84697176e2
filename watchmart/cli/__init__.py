"""Command-line entry point."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from watchmart.cli import commands
from watchmart.cli.options import build_parser
from watchmart.session import build_session

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = build_parser().parse_args(argv)
    if arguments.action is commands.list_jobs:
        return commands.list_jobs()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        return arguments.action(spark or build_session(), arguments)
    except Exception:
        logger.exception("the command failed")
        return commands.JOB_FAILED
