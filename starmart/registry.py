"""Registry of named queries for the CLI: every public function in a `queries` or `steps` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "starmart.plans.intake.queries",
    "starmart.plans.profiling.queries",
    "starmart.plans.warehouse.queries",
    "starmart.plans.reports.queries",
    "starmart.plans.workforce.queries",
    "starmart.plans.matching.queries",
    "starmart.plans.models.queries",
    "starmart.streaming.queries",
    "starmart.plans.intake.steps",
    "starmart.plans.warehouse.steps",
    "starmart.plans.reports.steps",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions by name. Each takes a SparkSession and a data folder and returns a DataFrame."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
