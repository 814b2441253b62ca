"""DuckDB SQL reference implementations of some predefined pipelines, used to verify their results independently."""

from importlib.resources import files


def load_query(name: str) -> str:
    """Return the SQL text of the named query, which reads from the corpus tables."""
    return (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
