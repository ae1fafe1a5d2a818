"""Registry of all batch jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "ingest",
    "ledger",
    "sheets",
    "audits",
    "performance",
    "portfolio",
    "market",
    "models",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each area's ``jobs`` module, keyed by name."""
    modules = (import_module(f"fillbook.plans.{area}.jobs") for area in AREAS)
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
