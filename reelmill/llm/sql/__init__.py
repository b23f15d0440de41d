"""DuckDB SQL equivalents of selected corpus queries, written against a ``documents`` view."""

from importlib.resources import files


def get_statement(query_name: str) -> str:
    """Return the SQL for the named function in ``reelmill.llm.queries``."""
    return files(__name__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
