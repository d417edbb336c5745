"""Cell and row updates. DataFrames are immutable, so every operation returns a new one."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at, when

from tallyloom.functions.names import ColumnLike, ColumnNames, col
from tallyloom.operators.aggregates import group_size
from tallyloom.operators.columns import other_columns, rename_columns, require_columns
from tallyloom.operators.constraints import KeyViolationError
from tallyloom.operators.joins import drop_keys
from tallyloom.operators.missing import nan_to_null
from tallyloom.operators.skew import lookup_join


def recode(value: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Look up `value` in `mapping`, returning null if it has no entry."""
    lookup_map = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(lookup_map, col(value))


def recode_values(
    df: DataFrame, column: str, mapping: Mapping[Any, Any], *, name: str | None = None
) -> DataFrame:
    """Map a column's values, in place or into a new column `name`. Unmapped values become null."""
    return df.withColumn(name or column, recode(column, mapping))


def replace_values(
    df: DataFrame, column: str, replacements: Mapping[Any, Any]
) -> DataFrame:
    """Replace exact matches without chaining replacements. Other values are unchanged."""
    replaced = when(col(column).isin(list(replacements)), recode(column, replacements))
    return df.withColumn(column, replaced.otherwise(col(column)))


def replace_from_table(
    df: DataFrame, column: str, replacements: DataFrame
) -> DataFrame:
    """Like `replace_values`, using a lookup table of any size with two non-null columns: unique old value, new value."""
    joined = lookup_join(df, replacements.toDF(column, "__new"), column)
    return joined.withColumn(column, coalesce("__new", col(column))).drop("__new")


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Any]
) -> DataFrame:
    """Set columns to constants or expressions in the rows that match the condition. Other rows are not updated."""
    require_columns(df, list(assignments))
    return nan_to_null(df).withColumns(
        {
            name: when(condition, lit(value)).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def update_by_key(df: DataFrame, updates: DataFrame, key: ColumnNames) -> DataFrame:
    """Update existing rows from a table with one row per key. Null updates are ignored and no rows are inserted.

    Raises KeyViolationError if `updates` contains a duplicate key.
    """
    if duplicates := group_size(updates, key).filter(F.col("row_count") > 1).take(1):
        raise KeyViolationError(f"the changes repeat the label {duplicates[0][:-1]}")
    temp_names = {
        name: f"__new_{name}"
        for name in require_columns(df, other_columns(updates, key))
    }
    joined = lookup_join(df, rename_columns(nan_to_null(updates), temp_names), key)
    update_exprs = {
        name: coalesce(col(temp_name), col(name))
        for name, temp_name in temp_names.items()
    }
    return joined.withColumns(update_exprs).drop(*temp_names.values())


def upsert_rows(df: DataFrame, new_rows: DataFrame, key: ColumnNames) -> DataFrame:
    """Insert `new_rows`, replacing all existing rows with the same key."""
    return drop_keys(df, new_rows, key).unionByName(new_rows)
