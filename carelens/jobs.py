"""Job discovery. A job is a public function that takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("warehouse", "dashboard", "quality", "analysis", "models", "streaming")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (import_module(f"carelens.{name}") for name in JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(import_module(module_info.name)).items()
            jobs.update(
                {
                    name: member
                    for name, member in members
                    if _is_job(member, module_info.name)
                }
            )
    return jobs


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "source_dir"]
        and signature.return_annotation == "DataFrame"
    )
