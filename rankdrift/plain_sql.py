"""Plain SQL reference implementations of the queries.

Each query with an exactly defined result has a ``sql/<name>.sql`` file in its package. The files
use the DuckDB dialect, read from views named after the feeds, and favour clarity over speed. The
tests compare the Spark results against them.
"""

from collections.abc import Callable
from importlib.resources import files


def get_plain_sql(query: Callable) -> str | None:
    """Return the standalone SQL for a query with default parameters, or None if it has none."""
    package = query.__module__.rpartition(".")[0]
    sql_file = files(package) / "sql" / f"{query.__name__}.sql"
    return (
        prepend_shared_definitions(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_shared_definitions(statement: str) -> str:
    """Prepend the shared SQL definitions to ``statement``."""
    shared_sql = (files("rankdrift.plans") / "sql" / "shared_terms.sql").read_text(
        "utf-8"
    )
    return f"{shared_sql}\nSELECT * FROM (\n{statement})"
