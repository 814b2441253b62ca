"""DuckDB SQL equivalents of the built-in pipelines over flat tables, used to verify their results independently.

Each file contains one query, named after what it computes. A query may reference raw tables and other query files.
"""

import re
from importlib.resources import files


def exists(name: str) -> bool:
    """Return whether a query with the given name exists."""
    return (files(__name__) / f"{name}.sql").is_file()


def _read_sql_file(name: str) -> str:
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    referenced_tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_sql_file(name))
    direct_deps = [table for table in referenced_tables if exists(table)]
    return list(
        dict.fromkeys(
            cte for dep in direct_deps for cte in (*_resolve_dependencies(dep), dep)
        )
    )


def build_sql_statement(name: str) -> str:
    """Build a single SQL statement for the named query, inlining its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql_file(cte)})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
