"""Job discovery and loading of the reference SQL that defines each job's expected result."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("starmill.plans", "starmill.streaming", "starmill.models")


def discover_jobs() -> dict[str, Job]:
    """Return every public function in the job packages with the signature `(spark, data_dir, ...)`, keyed by name."""
    jobs = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and _is_job(job)
    }


def load_reference_sql(job: Job) -> str | None:
    """Load a simple DuckDB query that reproduces the job's result from the raw tables, or None if it has none.

    The query is read from the `sql` directory next to the job's module and may use CTEs from `shared_definitions.sql`.
    """
    sql_file = files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(query: str) -> str:
    ctes_file = files("starmill.plans") / "sql" / "shared_definitions.sql"
    return f"{ctes_file.read_text('utf-8')}SELECT * FROM (\n{query})"


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "data_dir",
    ]
