"""Reference implementations of the built-in queries in plain DuckDB SQL.

The statements favour clarity and correctness over speed, and the tests compare each query with its reference.
``<name>.sql`` holds one ``SELECT`` over the landing tables. A first line ``-- uses: a, b`` declares dependencies on
other files, which become CTEs of the same name. Files in ``shared`` are intermediate results, not queries.
"""

from graphlib import TopologicalSorter
from importlib.resources import files

_USES_PREFIX = "-- uses:"


def has_sql_statement(name: str) -> bool:
    """Return whether a query has reference SQL. Approximate, sampling and ML queries do not."""
    return (files(__name__) / f"{name}.sql").is_file()


def _read_sql_file(name: str) -> tuple[list[str], str]:
    """Return a SQL file's dependency names and its ``SELECT`` statement."""
    sql_dir = files(__name__) if has_sql_statement(name) else files(__name__) / "shared"
    sql_text = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    if not sql_text.startswith(_USES_PREFIX):
        return [], sql_text
    header, select_sql = sql_text.removeprefix(_USES_PREFIX).split("\n", 1)
    return [dep.strip() for dep in header.split(",")], select_sql


def statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its transitive dependencies as CTEs."""
    dependencies = {}
    sql_by_name = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current], sql_by_name[current] = _read_sql_file(current)
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = (
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
