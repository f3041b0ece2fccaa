"""Job discovery.

A job is a public function `job(spark, data_dir, ...) -> DataFrame` whose other parameters have defaults.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "quality",
    "profiling",
    "reports",
    "matching",
    "learning",
    "streaming",
)


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


def get_module_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in `module`, keyed by name."""
    functions = {
        name: value for name, value in vars(module).items() if inspect.isfunction(value)
    }
    defined_functions = {
        name: func
        for name, func in functions.items()
        if func.__module__ == module.__name__
    }
    return {
        name: func
        for name, func in defined_functions.items()
        if not name.startswith("_") and _is_job(func)
    }


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs in `PACKAGES`, keyed by name and ordered by package, module and definition order."""
    jobs = {}
    for package_name in PACKAGES:
        package = importlib.import_module(f"tillhouse.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs
