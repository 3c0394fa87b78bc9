"""Reference SQL definitions in the DuckDB dialect, used by the tests to verify query results.

Each package stores them in its `sql` directory, one SELECT per file, named after its result. They
favor readability over scalability. A definition may select from another by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_definitions() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    table_refs = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_sql_definitions()[name])
    dependencies = [
        dep
        for table in table_refs
        if exists(table)
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def exists(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _load_sql_definitions()


def build_statement(name: str) -> str:
    """Build a single statement over the snapshot tables, with `name` and its dependencies as CTEs."""
    ctes = [
        f"{dep} AS MATERIALIZED (\n{_load_sql_definitions()[dep]})"
        for dep in _resolve_dependencies(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
