"""Reference implementations of the queries in plain SQL (DuckDB dialect) over the same tables.

The SQL favors readability over scalability, and the tests compare the Spark job results against it. A
``-- uses: a, b`` directive includes other statements as CTEs; those in ``shared/`` are only used as CTEs.
"""

from __future__ import annotations

import re
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(
        item.name.removesuffix(".sql")
        for item in files(__name__).iterdir()
        if item.name.endswith(".sql")
    )


def get_query_sql(name: str) -> str:
    """Return the full SQL for a query, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        query_path = files(__name__) / f"{cte_name}.sql"
        sql = (
            query_path
            if query_path.is_file()
            else files(__name__) / "shared" / f"{cte_name}.sql"
        ).read_text("utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
