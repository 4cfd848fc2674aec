"""Compare a DataFrame with DuckDB results or expected rows, ignoring row order and allowing a float tolerance."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from roadbeat.sources import tables


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a statement in an in-process DuckDB that has a view for each input table."""
    with duckdb.connect() as connection:
        for table in tables.ALL:
            path = table.path(data_dir)
            file_pattern = (
                os.path.join(path, "*.parquet") if os.path.isdir(path) else path
            )
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(statement))


def collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                column.cast(_normalize_arrow_type(column.type)).to_pylist()
                for column in table.columns
            )
        )
    )


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, statement: str
) -> None:
    """Assert that ``result`` has the same column names, types and rows as ``statement`` returns in DuckDB."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(data_dir, statement)
    actual_columns, expected_columns = (
        [(f.name, _normalize_arrow_type(f.type)) for f in t.schema]
        for t in (actual, expected)
    )
    assert (
        actual_columns == expected_columns
    ), f"{actual_columns} instead of {expected_columns}"
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows, expected_rows = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row} ({len(actual_rows)} rows, {len(expected_rows)} expected)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalize_arrow_type(arrow_type: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(arrow_type):
        return pa.timestamp("us")
    return (
        pa.list_(arrow_type.value_type) if pa.types.is_list(arrow_type) else arrow_type
    )


def _sort_key(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, (float, list))]
    return repr(exact_values), [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        )
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
