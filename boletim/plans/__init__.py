"""Built-in jobs, grouped by domain.

A job takes a SparkSession and a data directory (see `boletim.sources.tables`) and returns a
DataFrame. Anything it writes goes to a new location in the shared scratch space. Its underlying
functions take DataFrames and paths, so they can also be used with a persistent warehouse.

If a job can be expressed in plain SQL, `<job>.sql` next to its module holds the DuckDB equivalent.
"""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOBS: dict[str, Job] = {}


def job(func: Job) -> Job:
    """Register a function as a job under its own name."""
    _JOBS[func.__name__] = func
    return func


def all_jobs() -> dict[str, Job]:
    for module in pkgutil.walk_packages(__path__, f"{__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda entry: entry[1].__module__))


def get_job_sql(func: Job) -> str | None:
    """Return the job's equivalent SQL query, or None if it has none."""
    package = func.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package).joinpath(f"{func.__name__}.sql")
    return sql_file.read_text("utf-8") if sql_file.is_file() else None
