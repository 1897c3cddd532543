"""DuckDB reference queries, independent of the Spark code, for validating job results on any dataset.

Each query is stored next to the code it validates, in a file named after its result. It reads the input tables as
views and may reference other queries in this package by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


def load_all(folder: Path = PACKAGE_DIR) -> dict[str, str]:
    """Load all queries under ``folder``, keyed by name, with their dependencies included."""
    return {
        name: prepend_dependencies(query)
        for name, query in _read_sql_files(folder).items()
    }


def prepend_dependencies(query: str) -> str:
    """Return ``query`` with its dependencies prepended as CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_read_sql_files(PACKAGE_DIR)[name]})"
        for name in _resolve_dependencies(query)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query}\n)" if ctes else query


def _resolve_dependencies(query: str) -> list[str]:
    """Return the names of the query's direct and transitive dependencies in topological order."""
    queries = _read_sql_files(PACKAGE_DIR)
    direct_deps = sorted(set(re.findall(r"\w+", query)) & queries.keys())
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(queries[name]), name)
        )
    )


@cache
def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.rglob("*.sql"))
    }
