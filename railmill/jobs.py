"""Discover the library's jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "reports",
    "audits",
    "changes",
    "network",
    "models",
    "streaming",
    "plans",
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions in ``JOB_PACKAGES`` that take ``spark`` and ``source`` first."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                has_job_signature = [*inspect.signature(func).parameters][:2] == [
                    "spark",
                    "source",
                ]
                if (
                    has_job_signature
                    and func.__module__ == module_info.name
                    and name[0] != "_"
                ):
                    jobs[name] = func
    return jobs
