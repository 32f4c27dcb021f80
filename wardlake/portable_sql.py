"""Plain SQL equivalents of the jobs, used to validate their results on a second engine (DuckDB).

Each statement is a file in the `sql` directory next to its job. A first line of the form `-- uses: a, b` declares
other statements that it reads as CTEs, and a `{{name}}` placeholder inlines the named statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _load_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"{{(\w+)}}",
        lambda match: load_statement(match[1]),
        path.read_text(encoding="utf-8"),
    )


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> dict[str, str]:
    header = sql.lstrip().partition("\n")[0]
    for name in (
        header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if header.startswith(_USES_DIRECTIVE)
        else ()
    ):
        if name not in dependencies:
            cte_sql = _load_sql(name)
            _collect_dependencies(cte_sql, dependencies)
            dependencies[name] = cte_sql
    return dependencies


def resolve_dependencies(sql: str) -> str:
    """Return the statement with its transitive dependencies prepended as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _collect_dependencies(sql, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statement(name: str) -> str:
    """Load the named statement with dependencies resolved, ready to run against a data directory's tables."""
    return resolve_dependencies(_load_sql(name))


def list_statement_names() -> set[str]:
    """Return all statement names. A statement named after a job reproduces that job's full result."""
    return {path.stem for path in Path(__file__).parent.glob("*/sql/*.sql")}
