"""Reference SQL definitions of report and job outputs, in the DuckDB dialect.

Each definition is named after its job, is stored in the adjacent `sql` directory, and queries views
named after the input tables. The queries favour clarity over performance, so they serve as readable
specifications and as an independent check on the Spark code.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "plans" / "sql" / "shared"


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def list_definition_names() -> list[str]:
    """Return the names of the reports and jobs that have a SQL definition."""
    return list(_find_sql_files())


def definition(name: str) -> str:
    """Return a self-contained query for `name`, with its shared dependencies prepended as CTEs."""
    shared_sql = {
        path.stem: path.read_text(encoding="utf-8")
        for path in _SHARED_SQL_DIR.glob("*.sql")
    }
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for relation in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
            if relation in shared_sql and relation not in dependencies:
                collect_dependencies(shared_sql[relation])
                dependencies[relation] = shared_sql[relation]

    query = _find_sql_files()[name].read_text(encoding="utf-8")
    collect_dependencies(query)
    ctes = (
        f"{relation} AS (\n{sql})"
        for relation, sql in {**dependencies, "answer": query}.items()
    )
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM answer"
