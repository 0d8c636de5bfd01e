"""Registry of the built-in jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "collection",
    "layers",
    "curation",
    "quality",
    "hourly",
    "climate",
    "spatial",
    "streams",
    "learning",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each area's ``jobs`` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.jobs") for area in AREAS]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
