"""Row filters based on column values."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit, when

from tallyloom.functions.names import ColumnNames, col
from tallyloom.functions.predicates import is_not_true, is_true
from tallyloom.operators.columns import select_columns
from tallyloom.operators.missing import nan_to_null


def with_predicate_column(df: DataFrame, name: str, condition: Column) -> DataFrame:
    """Add the result of the condition as a boolean column that is never null."""
    return nan_to_null(df).withColumn(name, is_true(condition))


def filter_rows(
    df: DataFrame, condition: Column, columns: ColumnNames | None = None
) -> DataFrame:
    """Return the rows that match the condition, optionally selecting only `columns`."""
    matching = nan_to_null(df).filter(condition)
    return matching if columns is None else select_columns(matching, columns)


def filter_not(
    df: DataFrame, condition: Column, columns: ColumnNames | None = None
) -> DataFrame:
    """Return the rows that `filter_rows` excludes, including those where the condition is null."""
    return filter_rows(df, is_not_true(condition), columns)


def split_rows(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into matching and non-matching rows. Every row is in exactly one of the two results."""
    return filter_rows(df, condition), filter_not(df, condition)


def select_group(df: DataFrame, group_key: Mapping[str, Any]) -> DataFrame:
    """Return the rows of one group, given a mapping from each grouping column to its value."""
    for name, value in group_key.items():
        df = df.filter(col(name) == value)
    return df


def tag_matches(
    df: DataFrame, conditions: Mapping[str, Column], tag_column: str
) -> DataFrame:
    """Apply several filters in one scan, returning each row once per matching condition, tagged with its name."""
    tags = array(*[when(condition, lit(tag)) for tag, condition in conditions.items()])
    return (
        nan_to_null(df)
        .select(explode(tags).alias(tag_column), "*")
        .filter(col(tag_column).isNotNull())
    )
