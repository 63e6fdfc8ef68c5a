"""Reference implementations of the queries in plain DuckDB SQL. The tests compare each query with its reference.

The statements access the tables through views of the same names, on a connection whose time zone is UTC.
A ``{{name}}`` placeholder expands to the common table expressions in ``shared/name.sql``.
"""

import re
from importlib.resources import files


def load_statement(query_name: str) -> str:
    """Load the reference SQL for the named query and expand its placeholders."""
    template = files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: load_statement(f"shared/{match[1]}").rstrip(),
        template,
    )


def list_sql_queries() -> list[str]:
    """List the names of the queries that have reference SQL; approximate and model-based queries have none."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
