"""Independent reference implementations of the queries in DuckDB SQL, used by the tests to verify query results.

Each SQL file is named after its query and lives in the `sql` directory next to the query's module. It may reference
the input tables and the shared CTEs in this package's top-level `sql` directory, which are prepended as needed.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if the query can't be expressed in SQL."""
    sql_file = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    return (
        add_shared_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def add_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            sql_file = files(__package__) / "sql" / f"{name}.sql"
            if name not in ctes and sql_file.is_file():
                definition = sql_file.read_text(encoding="utf-8")
                collect_dependencies(definition)
                ctes[name] = definition

    collect_dependencies(statement)
    cte_sql = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if ctes else statement
