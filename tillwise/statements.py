"""Load the DuckDB reference queries stored alongside the jobs to independently verify their results.

Each ``.sql`` file can read the input tables and any queries it declares in a ``-- uses: a, b`` line.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_load_sql_texts())


def build_statement(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies included as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_load_sql_texts()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_sql_texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return ``name`` and its transitive dependencies, deduplicated and in topological order."""
    lines = [
        line.removeprefix(_USES_PREFIX)
        for line in _load_sql_texts()[name].splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    dependencies = [
        dep
        for line in lines
        for direct_dep in line.split(",")
        for dep in _resolve_dependencies(direct_dep.strip())
    ]
    return list(dict.fromkeys([*dependencies, name]))
