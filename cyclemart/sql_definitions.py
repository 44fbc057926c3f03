"""DuckDB SQL reference implementations that document the models and validate them independently.

Queries live alongside the code in ``<package>/sql/<model>.sql``. They reference source tables
by name and declare dependencies on other queries with lines like ``-- uses: a, b``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile("^-- uses: (.*)$", re.MULTILINE)


def has_sql(model: str) -> bool:
    """Return whether the model has a SQL definition. Estimates and ML models cannot be expressed in SQL."""
    return model in _SQL_FILES


def _collect_statements(model: str, statements: dict[str, str]) -> None:
    sql = _SQL_FILES[model].read_text(encoding="utf-8")
    for dependencies in _USES_PATTERN.findall(sql):
        for dependency in dependencies.split(", "):
            if dependency not in statements:
                _collect_statements(dependency, statements)
    statements[model] = sql


def sql_for(model: str) -> str:
    """Build a self-contained query that computes ``model`` from the source tables, with dependencies as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(model, statements)
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {model}"
