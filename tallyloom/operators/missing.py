"""Counting, filling and dropping missing values. Empty strings and 0 are not treated as missing."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, nanvl, when
from pyspark.sql.types import StringType

from tallyloom.functions.formats import format_plain_decimal
from tallyloom.functions.names import ColumnNames, col, as_columns, as_name_list
from tallyloom.operators.columns import (
    drop_columns,
    floating_columns,
    other_columns,
    require_columns,
)

How = Literal["any", "all"]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark would otherwise count it, propagate it into means and sort it above every number."""
    cleaned = {
        name: when(~isnan(col(name)), col(name)) for name in floating_columns(df)
    }
    return df.withColumns(cleaned) if cleaned else df


def fill_missing(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace missing values in each named column with its fill value.

    A string fill value casts the column to string even if nothing is missing, so the schema never depends on data.
    """
    require_columns(df, list(fill_values))
    float_columns = floating_columns(df)

    def fill_column(name: str, fill_value: Any) -> Column:
        if isinstance(fill_value, str) or isinstance(
            df.schema[name].dataType, StringType
        ):
            as_string = (
                format_plain_decimal(name)
                if name in float_columns
                else col(name).cast("string")
            )
            return coalesce(as_string, lit(fill_value).cast("string"))
        return coalesce(col(name), lit(fill_value))

    return nan_to_null(df).withColumns(
        {
            name: fill_column(name, fill_value)
            for name, fill_value in fill_values.items()
        }
    )


def fill_missing_all(
    df: DataFrame, fill_value: Any, *, key: ColumnNames = ()
) -> DataFrame:
    """Replace missing values in every non-key column with `fill_value`."""
    return fill_missing(df, dict.fromkeys(other_columns(df, key), fill_value))


def fill_from_column(
    df: DataFrame, column: str, fallback: str, *, name: str | None = None
) -> DataFrame:
    """Fill missing values in `column` from `fallback`, in place or as a new column `name`."""
    return nan_to_null(df).withColumn(
        name or column, coalesce(col(column), col(fallback))
    )


def drop_missing_rows(
    df: DataFrame, columns: ColumnNames | None = None, *, how: How = "any"
) -> DataFrame:
    """Drop rows where any or all of the columns are missing. Unlike `dropna`, this supports predicate pushdown."""
    subset = df.columns if columns is None else require_columns(df, columns)
    float_columns = floating_columns(df)
    not_null_checks = [
        (
            nanvl(col(name), lit(None)) if name in float_columns else col(name)
        ).isNotNull()
        for name in subset
    ]
    return df.filter(
        reduce(
            {"any": operator.and_, "all": operator.or_}[how],
            not_null_checks,
            lit(how == "any"),
        )
    )


@dataclass(frozen=True)
class NullCounts:
    """A table's row count and the number of missing values in each of its columns."""

    rows: int
    missing: dict[str, int]

    def dropped(self, how: How) -> list[str]:
        """Return the columns in which any or all values are missing, depending on `how`."""
        threshold = {"any": 1, "all": self.rows}[how]
        return [name for name, count in self.missing.items() if count >= threshold]


def count_nulls(df: DataFrame, *, key: ColumnNames = ()) -> NullCounts:
    """Count the missing values in every non-key column in a single pass."""
    names = other_columns(df, as_name_list(key))
    row_count, *non_null_counts = (
        nan_to_null(df).agg(F.count("*"), *map(F.count, as_columns(names))).first()
    )
    return NullCounts(
        row_count,
        {name: row_count - count for name, count in zip(names, non_null_counts)},
    )


def drop_missing_columns(
    df: DataFrame, *, how: How = "any", key: ColumnNames = ()
) -> DataFrame:
    """Drop columns where any or all values are missing. Triggers a job, since the schema depends on the data."""
    return drop_columns(df, count_nulls(df, key=key).dropped(how))
