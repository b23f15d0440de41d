"""Reference implementations of the named queries in plain DuckDB SQL.

The statements are brute force and share no code with the Spark jobs, so the tests can use them as
an independent check. They read the tables of a data directory as views of the same names, and
build on the common table expressions (CTEs) in ``cleaned_inputs.sql``.
"""

from importlib.resources import files

_SHARED_CTE_FILE = "cleaned_inputs"
_ID_PATTERN = r"'^[ \t\r\n]*([+-]?[0-9]+)(\.[0-9]*)?[ \t\r\n]*$'"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    file_names = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted(
        {name.removesuffix(".sql") for name in file_names} - {_SHARED_CTE_FILE}
    )


def build_statement(query_name: str) -> str:
    """Build the complete SQL statement for a named query."""
    return prepend_shared_ctes(_read_sql_file(query_name))


def prepend_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs to a ``SELECT`` statement."""
    shared_ctes = _read_sql_file(_SHARED_CTE_FILE).replace("$id_pattern", _ID_PATTERN)
    return f"{shared_ctes}\nSELECT * FROM (\n{select_sql}\n)"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
