"""Job discovery for the CLI and schedulers."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = ("reports", "plans", "audits", "insights", "streaming", "models")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public functions whose required parameters are ``spark`` and ``folder``, by name."""
    jobs = {}
    for package in (import_module(f"pickpace.{name}") for name in JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                required = [
                    parameter.name
                    for parameter in parameters
                    if parameter.default is parameter.empty
                ]
                if (
                    function.__module__ == module_info.name
                    and not name.startswith("_")
                    and required == ["spark", "folder"]
                ):
                    jobs[name] = function
    return jobs
