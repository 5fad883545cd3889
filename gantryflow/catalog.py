"""Entry point discovery for the command-line interface."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from gantryflow import jobs, models, plans, streaming


def _is_entry_point(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]


@cache
def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions that require only ``spark`` and ``data_dir``, keyed by name."""
    registry = {}
    for package in (jobs, plans, streaming, models):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module_info.name and _is_entry_point(
                    function
                ):
                    registry[name] = function
    return registry
