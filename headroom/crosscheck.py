"""DuckDB SQL reference implementations of each query, used to test the Spark code.

Each package keeps its queries in a `sql` directory, one file per result. A file references input
tables by name and can declare dependencies on other files with a `-- uses: a, b` line. The
queries assume a run date of 2025-06-26 and EUR as the reference currency.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql(name: str) -> bool:
    return name in _SQL_FILES


def _resolve_dependencies(name: str) -> dict[str, list[str]]:
    """Return the transitive dependency graph of query `name`."""
    lines = re.findall("^-- uses: (.*)$", _SQL_FILES[name].read_text(), re.MULTILINE)
    graph = {name: [dependency for line in lines for dependency in line.split(", ")]}
    for dependency in graph[name]:
        graph |= _resolve_dependencies(dependency)
    return graph


def duckdb_sql(name: str) -> str:
    """Build a self-contained SQL statement that computes `name` from the input tables."""
    order = TopologicalSorter(_resolve_dependencies(name)).static_order()
    ctes = ",\n".join(f"{cte} AS (\n{_SQL_FILES[cte].read_text()})" for cte in order)
    return f"WITH {ctes}\nSELECT * FROM {name}"
