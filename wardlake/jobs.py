"""Discovery and configuration of jobs that run on a data directory.

A job is a public function in one of the job packages that requires only `spark` and `data_dir` and returns a
DataFrame. Its optional parameters are its settings. Any such function is automatically available from the
command line.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterable
from datetime import date
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = ("plans", "quality", "reports", "learning", "streaming")

_PARSERS_BY_TYPE = {
    "date": date.fromisoformat,
    "float": float,
    "int": int,
    "Sequence[int]": lambda text: [int(part) for part in text.split(",")],
    "str": str,
}


def _is_job(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required = [param.name for param in parameters if param.default is param.empty]
    return required == ["spark", "data_dir"] and not func.__name__.startswith("_")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, ordered by package and module."""
    jobs = {}
    for package in (import_module(f"wardlake.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            jobs |= {
                name: func
                for name, func in functions
                if func.__module__ == module.name and _is_job(func)
            }
    return jobs


def get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's configurable parameters, keyed by name."""
    return {
        name: param
        for name, param in inspect.signature(job).parameters.items()
        if param.default is not param.empty
    }


def parse_job_settings(job: Job, overrides: Iterable[str]) -> dict[str, Any]:
    """Parse NAME=VALUE overrides and merge them with the job's defaults. The run date defaults to today.

    Raises ValueError for an unknown name or an invalid value.
    """
    parameters = get_job_parameters(job)
    settings = {
        name: date.today() if name == "run_date" else param.default
        for name, param in parameters.items()
    }
    for name, _, raw_value in (override.partition("=") for override in overrides):
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no setting {name}; it has {', '.join(parameters) or 'none'}"
            )
        settings[name] = _PARSERS_BY_TYPE[
            parameters[name].annotation.removesuffix(" | None")
        ](raw_value)
    return settings
