"""Job discovery. A job is a function that takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = ("plans", "audits", "analytics", "networks", "learning", "streaming")


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in the library, keyed by function name."""
    jobs = {}
    for package in (import_module(f"orderloom.{name}") for name in PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if (
                    not name.startswith("_")
                    and _is_job(member)
                    and member.__module__ == module_info.name
                ):
                    jobs[name] = member
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "folder"]
