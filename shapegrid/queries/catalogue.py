"""Discover the built-in analyses and run them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shapegrid import queries
from shapegrid.sources.store import Store, publish


def discover_analyses() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every function in this package with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def stated_sql(analysis: Callable) -> str | None:
    """Return an analysis' brute-force reference SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(
        inspect.getmodule(analysis), f"{analysis.__name__.upper()}_SQL", None
    )


def run_analysis(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> Store:
    """Run a built-in analysis on a data folder and write its ``result`` table."""
    if name not in (analyses := discover_analyses()):
        raise ValueError(
            f"there is no analysis named {name}; choose from {', '.join(sorted(analyses))}"
        )
    return publish(spark, output_path, {"result": analyses[name](spark, data_dir)})
