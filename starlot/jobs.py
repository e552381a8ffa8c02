"""Registry of built-in jobs, and the reference SQL that independently defines their expected output."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "streaming", "quality", "reports", "analytics")
SQL_FRAGMENTS = Path(__file__).parent / "operators" / "sql"


@cache
def all_jobs() -> dict[str, Job]:
    """Discover all public functions in the job packages whose first parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (import_module(f"starlot.{name}") for name in JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, value in vars(import_module(module_info.name)).items():
                if _is_job(value) and not name.startswith("_"):
                    jobs[name] = value
    return jobs


def load_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query for the job's default output, or None if it cannot be expressed in SQL.

    The query reads the input tables and is stored in the ``sql`` directory next to the job's module. It omits columns
    with implementation-defined values, such as new surrogate keys.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return (
        expand_sql_fragments(path.read_text(encoding="utf-8"))
        if path.exists()
        else None
    )


def _is_job(value: object) -> bool:
    return inspect.isfunction(value) and list(inspect.signature(value).parameters)[
        :2
    ] == ["spark", "data_dir"]


def expand_sql_fragments(sql: str) -> str:
    """Recursively replace each ``$name`` placeholder with the matching subquery from ``operators/sql``."""

    def load_fragment(match: re.Match) -> str:
        return (
            "(\n"
            + expand_sql_fragments(
                (SQL_FRAGMENTS / f"{match[1]}.sql").read_text(encoding="utf-8")
            )
            + ")"
        )

    return re.sub(r"\$([a-z_]+)", load_fragment, sql)
