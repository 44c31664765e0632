"""Registry of built-in queries. Each takes a SparkSession and the directory of the input tables."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

type Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "sources",
    "cleaning",
    "plans",
    "warehouse",
    "reports",
    "dashboard",
    "advice",
    "assistant",
    "incremental",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each topic's ``queries`` module, keyed by name."""
    modules = (importlib.import_module(f"adtally.{topic}.queries") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
