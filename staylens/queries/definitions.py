"""Reference implementations of the queries in plain DuckDB SQL.

The statements in ``sql/`` favour clarity over speed, and the tests compare the queries with them.
They read the scraped tables as views of the same names, and may select from one another.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add_with_dependencies(name, ctes)
    clauses = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _add_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for dependency in _TABLE_REFERENCE_PATTERN.findall(sql):
        if dependency not in ctes and has_definition(dependency):
            _add_with_dependencies(dependency, ctes)
    ctes[name] = sql
