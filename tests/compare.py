"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aerogrid.sources.tables import TABLES, table_path


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection and load the tables from ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {name} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting ``columns`` from a DataFrame."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in result.columns)), key=_row_sort_key
    )


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else sorted(actual, key=_row_sort_key)
    )
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual_rows, sorted(expected, key=_row_sort_key)):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"{row} is not {expected_row}"


def assert_matches_sql(
    got: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that column names, types and rows match the result of ``sql``, ignoring row order."""
    expected = pa.table(connection.sql(sql))
    assert got.column_names == expected.column_names
    assert list(map(_normalize_type, got.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert got.num_rows == expected.num_rows
    got = _sort_table(got.cast(expected.schema))
    expected = _sort_table(expected)
    for name in got.column_names:
        if not got[name].equals(expected[name]):
            for value, expected_value in zip(
                got[name].to_pylist(), expected[name].to_pylist()
            ):
                assert _is_close(
                    value, expected_value
                ), f"{name}: {value} is not {expected_value}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan from ``explain``, with one section per operator."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot change the order."""
    exact_keys, float_keys = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            float_keys[name] = pc.round(column, 6)
        else:
            exact_keys[name] = (
                pc.list_value_length(column)
                if pa.types.is_list(column.type)
                else column
            )
    keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def _normalize_type(kind: pa.DataType) -> object:
    if pa.types.is_list(kind):
        return [_normalize_type(kind.value_type)]
    if pa.types.is_struct(kind):
        return {field.name: _normalize_type(field.type) for field in kind}
    return str(kind)


def _row_sort_key(row: tuple) -> tuple:
    exact_keys, float_keys = [], []
    for value in row:
        if isinstance(value, float):
            float_keys.append((1, 0.0) if math.isnan(value) else (2, round(value, 6)))
            exact_keys.append((1, 0))
        elif isinstance(value, (list, dict)):
            exact_keys.append((1, len(value)))
        else:
            exact_keys.append((0, 0) if value is None else (1, value))
    return exact_keys, float_keys


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted
