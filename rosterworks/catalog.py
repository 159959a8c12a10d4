"""Catalog of named queries: functions that take a session and data folder and return a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "operators",
    "sources",
    "plans",
    "reports",
    "quality",
    "changes",
    "streaming",
    "models",
    "privacy",
)


def discover_queries(
    packages: tuple[str, ...] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"rosterworks.{package}.queries") for package in packages]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
