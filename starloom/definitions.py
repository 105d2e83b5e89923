"""Reference implementations of the queries in DuckDB SQL, used as documentation and test oracles.

Each package stores these statements in its `sql` directory, one file per result. They favor
readability over performance. A statement can reference others as tables by declaring them as
dependencies in a `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def _resolve_dependencies(name: str) -> dict[str, str]:
    """Return the SQL for `name` and its transitive dependencies, in topological order."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
        for dependency in line.split(", "):
            statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def build_definition_sql(name: str) -> str:
    """Build a self-contained CTE query for `name` over views named after the source tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
