"""Discover the named queries and their reference SQL.

A query that can be expressed in SQL has a reference implementation in ``sql/NAME.sql`` next to its
code, written as simply as possible in the DuckDB dialect. Tests compare each query with its
reference. A first line ``-- uses: a, b`` declares other SQL files whose results it reads as tables.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame

from tickmart.plans import coins, feeds, jobs, models, quality, streams, ticks

_USES_PREFIX = "-- uses:"


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (feeds, jobs, models, quality, ticks, coins, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    """Return whether a reference SQL file exists for ``name``."""
    return name in _load_sql_files()


def get_reference_sql(name: str) -> str:
    """Build a standalone SQL statement over the input tables, with dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parents[1].glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    first_line = _load_sql_files()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_USES_PREFIX).split(",")
        if first_line.startswith(_USES_PREFIX)
        else []
    )
    all_deps = [
        cte for dep in direct_deps for cte in _resolve_dependencies(dep.strip())
    ]
    return list(dict.fromkeys([*all_deps, name]))
