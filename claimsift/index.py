"""Registry of all jobs and queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from typing import Any


def _discover_public_functions(
    package: str, *modules: str
) -> dict[str, Callable[..., Any]]:
    return {
        name: member
        for module in (import_module(f"claimsift.{package}.{name}") for name in modules)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = _discover_public_functions(
    "jobs",
    "streams",
    "warehouse",
    "feeds",
    "store",
    "lookups",
    "monitoring",
    "training",
    "scoring",
)
QUERIES = _discover_public_functions(
    "queries", "streams", "intake", "operations", "monitoring", "patterns", "learning"
)
