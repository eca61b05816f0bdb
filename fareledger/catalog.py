"""Discovery of the package's jobs and their equivalent reference SQL queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from fareledger import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return the public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            registry |= {
                name: function
                for name, function in functions
                if _is_job_function(function)
            }
    return dict(sorted(registry.items()))


def sql_statements() -> dict[str, str]:
    """Return the DuckDB queries keyed by file stem. They read views named after input tables."""
    return {
        path.stem: path.read_text()
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def _is_job_function(function: Job) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [p.name for p in parameters if p.default is inspect.Parameter.empty]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
