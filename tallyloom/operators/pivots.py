"""Pivoting tables from long to wide format."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain, count
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, lit, raise_error, struct, to_json, when

from tallyloom.functions.names import ColumnNames, col, as_columns, as_name_list
from tallyloom.functions.text import concat
from tallyloom.operators.aggregates import group_aggregate
from tallyloom.operators.missing import drop_missing_rows

Headers = Mapping[Any, str]


def pivot_strict(
    df: DataFrame,
    index: ColumnNames,
    pivot_columns: ColumnNames,
    value: str,
    headers: Headers | None = None,
    *,
    fill: Any = 0,
) -> DataFrame:
    """One row per `index` and one column per value of `across`. A repeated cell fails the job.

    `headers` maps each wanted value, a tuple if `across` has several levels, to its column name. Without it
    a job looks the values up and joins their levels with `_`. Cells without a value get `fill`.
    """
    cell_key = to_json(struct(*as_columns(index), *as_columns(pivot_columns)))
    duplicate_error = raise_error(concat("cannot pivot: repeated cell ", cell_key))
    single_value = when(F.count("*") > 1, duplicate_error).otherwise(F.max(col(value)))
    return _pivot(
        df,
        as_name_list(index),
        as_name_list(pivot_columns),
        single_value,
        headers,
        fill,
    )


def pivot_mean(
    df: DataFrame,
    index: ColumnNames,
    pivot_columns: ColumnNames,
    value: str,
    headers: Headers | None = None,
    *,
    fill: Any = 0,
) -> DataFrame:
    """Like `pivot_strict`, but repeated cells are averaged."""
    return _pivot(
        df,
        as_name_list(index),
        as_name_list(pivot_columns),
        avg(col(value)),
        headers,
        fill,
    )


def _pivot(
    df: DataFrame,
    index: list[str],
    pivot_columns: list[str],
    agg_expr: Column,
    headers: Headers | None,
    fill: Any,
) -> DataFrame:
    headers = (
        infer_pivot_headers(df, index, pivot_columns) if headers is None else headers
    )
    names = [name.lower() for name in [*index, *headers.values()]]
    if len(set(names)) < len(names):
        raise ValueError(f"pivoted column names collide: {names}")
    if not headers:
        return (
            drop_missing_rows(df, index + pivot_columns)
            .select(*as_columns(index))
            .distinct()
        )

    def build_output_column(value: Any, name: str) -> Column:
        cell_value = F.col("__cell")
        for column, pivot_value in zip(
            pivot_columns, value if isinstance(value, tuple) else (value,), strict=True
        ):
            cell_value = when(col(column) == pivot_value, cell_value)
        return coalesce(F.max(cell_value), lit(fill)).alias(name)

    cells = group_aggregate(df, index + pivot_columns, agg_expr.alias("__cell"))
    return cells.groupBy(*as_columns(index)).agg(
        *[build_output_column(value, name) for value, name in headers.items()]
    )


def infer_pivot_headers(
    df: DataFrame, index: ColumnNames, pivot_columns: ColumnNames, *, prefix: str = ""
) -> Headers:
    """Name each distinct pivot value by joining its parts with `_`, skipping rows missing an index or pivot value."""
    max_values = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    pivot_values = (
        drop_missing_rows(df, as_name_list(index) + as_name_list(pivot_columns))
        .select(*as_columns(pivot_columns))
        .distinct()
        .take(max_values + 1)
    )
    if len(pivot_values) > max_values:
        raise ValueError(
            f"{pivot_columns} has more than {max_values} values; name the wanted ones in `headers`"
        )
    return {
        tuple(row): prefix + "_".join(map(str, row)) for row in sorted(pivot_values)
    }


def disambiguate_headers(headers: Headers) -> Headers:
    """Append `_2`, `_3` and so on to names that collide with an earlier one. Case is ignored, as in Spark."""
    unique_headers, used_names = {}, set()
    for value, base_name in headers.items():
        candidates = chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in count(2))
        )
        unique_headers[value] = next(
            name for name in candidates if name.lower() not in used_names
        )
        used_names.add(unique_headers[value].lower())
    return unique_headers
