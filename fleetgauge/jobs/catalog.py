"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

import fleetgauge.jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function in this package that takes ``(spark, data_dir)``, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(fleetgauge.jobs.__path__):
        if module_info.name.startswith("_"):
            continue
        module = importlib.import_module(f"fleetgauge.jobs.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))
