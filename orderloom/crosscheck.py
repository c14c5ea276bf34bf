"""DuckDB reference queries for verifying the Spark jobs that produce exact results.

The queries live in `sql/` next to the jobs. They favour readability over performance, and refer to
source tables by file name. A query can also select from another query by using its file name.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path


@functools.cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    direct_deps = [table for table in tables if table in _load_statements()]
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in (*_resolve_dependencies(table), table)
        )
    )


def duckdb_sql(name: str) -> str:
    """Return the SQL for query `name`, with its dependencies included as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_load_statements()[cte_name]}\n)"
        for cte_name in (*_resolve_dependencies(name), name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
