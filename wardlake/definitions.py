"""Reference SQL definitions of the queries, stored in each package's ``sql`` folder.

They run on DuckDB against views named after the input datasets, and favor clarity over speed. Tests compare the
Spark jobs' output with their results. A ``-- uses: a, b`` directive includes other definitions as CTEs, and
``a as b`` aliases ``a`` so that it shadows table ``b`` in subsequent CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a query has a reference SQL definition. Estimates, samples and fitted models have none."""
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement for the named definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(definition_name: str, alias: str | None = None) -> None:
        sql = _SQL_FILES[definition_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(*dependency.split(" as "))
        ctes.setdefault(alias or definition_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
