"""DuckDB reference queries that define each job's expected output independently of Spark.

A statement may begin with ``-- uses: a, b`` to reference other statements as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


def build_statement(name: str) -> str:
    """Build self-contained SQL for ``name`` that queries views named after the dataset's tables."""
    ctes = [
        f"{cte} AS (\n{_load_sql_scripts()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def names() -> set[str]:
    """Return the names of all statements."""
    return set(_load_sql_scripts())


def _resolve_dependencies(name: str) -> list[str]:
    header = re.search(r"^-- uses: (.+)$", _load_sql_scripts()[name], re.MULTILINE)
    dependencies = header.group(1).split(", ") if header else []
    return [
        resolved
        for dependency in dependencies
        for resolved in _resolve_dependencies(dependency)
    ] + [name]


@cache
def _load_sql_scripts() -> dict[str, str]:
    subdirs = [
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    ]
    scripts = [
        entry
        for subdir in subdirs
        for entry in subdir.iterdir()
        if entry.name.endswith(".sql")
    ]
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }
