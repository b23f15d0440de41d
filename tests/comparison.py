"""Helpers to inspect Spark results and compare them with DuckDB on the same data directory."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmill.plans.sql import prepend_shared_ctes


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in Path(data_dir).glob("*.parquet"):
        pattern = table / "*.parquet" if table.is_dir() else table
        connection.sql(f"CREATE VIEW {table.stem} AS FROM read_parquet('{pattern}')")
    return connection


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a ``SELECT`` over the cleaned inputs of a data directory and return the rows."""
    return connect(data_dir).sql(prepend_shared_ctes(sql)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as tuples, sorted by all columns with nulls first."""
    rows = map(tuple, df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches DuckDB's result for ``sql`` on the data directory."""
    assert_tables_equal(df.toArrow(), connect(data_dir).sql(sql).to_arrow_table())


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-12."""
    assert actual.column_names == expected.column_names
    assert [_format_type(t) for t in actual.schema.types] == [
        _format_type(t) for t in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col.cast(actual_col.type)):
            mismatch_index = next(
                i
                for i in range(len(actual_col))
                if actual_col[i].as_py() != expected_col[i].as_py()
            )
            rows = [
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            ]
            raise AssertionError(f"Column {name} differs: {rows[0]} != {rows[1]}")


def _format_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_table(table: pa.Table) -> pa.Table:
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by(
        [(f.name, "ascending") for f in fields if not pa.types.is_nested(f.type)]
    )
