"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from spokecast import plans
from spokecast.streaming import backfills

Jobs = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Find public functions that take ``(spark, data_dir)``, excluding shared ``load_`` helpers."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "load_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_jobs() -> Jobs:
    """Return the batch and streaming demand analytics jobs, keyed by name."""
    names = (
        f"{plans.__name__}.{module.name}"
        for module in pkgutil.iter_modules(plans.__path__)
    )
    return discover_jobs(*map(importlib.import_module, names), backfills)
