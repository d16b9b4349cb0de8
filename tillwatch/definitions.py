"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each ``.sql`` file is stored next to the code it describes, contains one ``SELECT``, and lists its dependencies in a
``-- uses:`` line. The definitions favour clear correctness over performance, and the tests compare against them.
"""

from __future__ import annotations

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"
_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def has_sql_definition(name: str) -> bool:
    """Return whether ``<name>.sql`` exists."""
    return name in _SQL_FILES


def build_sql_statement(name: str) -> str:
    """Build the SQL statement for ``name`` over views of the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_SQL_FILES[cte_name].read_text()})"
        for cte_name in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
    lines = [
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in _SQL_FILES[name].read_text().splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    dependencies = [
        dep
        for line in lines
        for direct_dep in line.split(",")
        for dep in _resolve_dependencies(direct_dep.strip())
    ]
    return list(dict.fromkeys([*dependencies, name]))
