"""DuckDB reference SQL for the queries with exact results, not optimized for scale.

The statements document each result concisely and let the tests cross-check it against a second engine.
They expect each input table to be registered as a view of the same name.
"""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"

# Views in ``sql/shared`` available to every statement, in dependency order.
_SHARED_VIEWS = (
    "transactions",
    "replies",
    "scored",
    "legs",
    "features",
    "windows",
    "closed_windows",
    "links",
)


def build_duckdb_sql(query_name: str) -> str:
    """Build the complete DuckDB statement for a query."""
    return with_shared_views(_read_sql(f"{query_name}.sql"))


def with_shared_views(statement: str) -> str:
    """Prepend the shared views to a statement as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{_read_sql('shared', f'{name}.sql')})" for name in _SHARED_VIEWS
    )
    return f"WITH {ctes}\nFROM (\n{statement})"


def list_checked_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def _read_sql(*path_parts: str) -> str:
    return _SQL_DIR.joinpath(*path_parts).read_text(encoding="utf-8")
