"""Test helpers for comparing DataFrames and inspecting query plans."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in `data_dir` and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        result = connection.sql(query)
        spark_types = [
            DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        [value is None for value in row],
        non_float_keys,
        [float(f"{value:.9g}") for value in row if isinstance(value, float)],
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as tuples, sorted by value with nulls last."""
    collected_rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected_rows),
        key=lambda row: [(value is None, value) for value in row],
    )


def collect_column(df: DataFrame, column: str) -> list:
    """Collect one column's values, preserving row order."""
    return [row[column] for row in df.collect()]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list, expected: list, *, ordered: bool = False) -> None:
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, *, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    expected_dtypes, expected = run_sql(query, data_dir)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected, ordered=ordered)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df: DataFrame) -> list[list[tuple[str, str]]]:
    """Return the column names and types of each shuffle exchange, starting with the last shuffle.

    Requires adaptive query execution to be disabled.
    """

    def collect_exchange_schemas(node) -> list[list[tuple[str, str]]]:
        child_schemas = [
            schema
            for i in range(node.children().size())
            for schema in collect_exchange_schemas(node.children().apply(i))
        ]
        if node.nodeName() != "Exchange":
            return child_schemas
        return [
            [
                (field.name(), field.dataType().catalogString())
                for field in node.schema().fields()
            ],
            *child_schemas,
        ]

    return collect_exchange_schemas(df._jdf.queryExecution().executedPlan())


def assert_within_rank_error(
    estimate: float, values: list[float], percentile: int, relative_error: float
) -> None:
    """Assert that the estimate is in `values` and its rank is within `relative_error` of the percentile."""
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (percentile / 100 + relative_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (percentile / 100 - relative_error) * len(values) - 1
    )


def count_scanned_rows(df: DataFrame, table_name: str) -> int:
    """Run the query and count the rows read by its Parquet scans of the given table.

    Requires adaptive query execution to be disabled.
    """
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    table_scans = [
        scan
        for scan in scans
        if f"/{table_name}/" in scan.relation().location().rootPaths().head().toString()
    ]
    assert table_scans, f"no scan of {table_name}"
    return sum(scan.metrics().apply("numOutputRows").value() for scan in table_scans)
