"""Registry of all jobs that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from watchmart.analytics import jobs as analytics
from watchmart.loads import jobs as loads
from watchmart.models import jobs as models
from watchmart.plans import jobs as plans
from watchmart.quality import jobs as quality
from watchmart.reports import (
    billing,
    customers,
    searches,
    sessions,
    value_lists,
    viewing,
)
from watchmart.sinks import jobs as sinks
from watchmart.sources import jobs as sources

# Parsers for the job parameter types that can be passed as strings.
OPTION_TYPES: dict[str, Callable[[str], object]] = {
    "str": str,
    "int": int,
    "float": float,
    "bool": lambda text: {"true": True, "false": False}[text.lower()],
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


def discover_public_functions(
    *modules: ModuleType,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_job_options(
    job: Callable[..., DataFrame],
) -> dict[str, Callable[[str], object]]:
    """Map each optional job parameter that can be passed as a string to its parser."""
    optional_params = [
        param
        for param in inspect.signature(job).parameters.values()
        if param.default is not param.empty
    ]
    param_types = {
        param.name: param.annotation.removesuffix(" | None")
        for param in optional_params
    }
    return {
        name: OPTION_TYPES[type_name]
        for name, type_name in param_types.items()
        if type_name in OPTION_TYPES
    }


REPORT_MODULES = billing, customers, searches, sessions, value_lists, viewing
JOBS = discover_public_functions(
    sources, models, plans, quality, loads, sinks, analytics, *REPORT_MODULES
)
