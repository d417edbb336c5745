"""Choosing, naming and arranging columns. These only change the projection, so they cost no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import DoubleType, FloatType, NumericType

from tallyloom.functions.names import (
    ColumnNames,
    col,
    as_columns,
    find_header_by_keywords,
    as_name_list,
)


def require_columns(df: DataFrame, names: ColumnNames) -> list[str]:
    """The names as a list; raises KeyError if the table lacks any of them."""
    unknown = [name for name in as_name_list(names) if name not in df.columns]
    if unknown:
        raise KeyError(f"unknown columns {unknown}; the table has {df.columns}")
    return as_name_list(names)


def other_columns(df: DataFrame, names: ColumnNames) -> list[str]:
    """All columns but the named ones, in table order."""
    excluded = set(require_columns(df, names))
    return [name for name in df.columns if name not in excluded]


def numeric_columns(df: DataFrame, *, exclude: ColumnNames = ()) -> list[str]:
    """The numeric columns, in table order."""
    return [
        name
        for name in other_columns(df, exclude)
        if isinstance(df.schema[name].dataType, NumericType)
    ]


def floating_columns(df: DataFrame) -> list[str]:
    """The columns that can hold NaN."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]


def select_columns(df: DataFrame, names: ColumnNames) -> DataFrame:
    """The named columns, in the given order."""
    return df.select(*as_columns(require_columns(df, names)))


def select_column_positions(
    df: DataFrame, positions: int | slice | Sequence[int], *, key: ColumnNames = ()
) -> DataFrame:
    """The key columns and the other columns at `positions`, which count from 0 or, negative, from the end."""
    names = other_columns(df, key)
    chosen = (
        names[positions]
        if isinstance(positions, (int, slice))
        else [names[at] for at in positions]
    )
    return select_columns(df, as_name_list(key) + as_name_list(chosen))


def select_column_range(
    df: DataFrame, first: str, last: str, *, key: ColumnNames = ()
) -> DataFrame:
    """The key columns and those from `first` to `last` in table order, both included."""
    require_columns(df, [first, last])
    names = other_columns(df, key)
    return select_column_positions(
        df, slice(names.index(first), names.index(last) + 1), key=key
    )


def select_by_keyword(
    df: DataFrame, keywords: Mapping[str, ColumnNames], *, key: ColumnNames = ()
) -> DataFrame:
    """The key columns and, under each name in `keywords`, the leftmost column whose header has a keyword."""
    headers = other_columns(df, key)
    found = {
        name: find_header_by_keywords(headers, words)
        for name, words in keywords.items()
    }
    unbound = {name: keywords[name] for name, header in found.items() if header is None}
    if unbound:
        raise KeyError(f"no header for {unbound}; the table has {headers}")
    return df.select(
        *as_columns(key), *[col(header).alias(name) for name, header in found.items()]
    )


def drop_columns(df: DataFrame, names: ColumnNames) -> DataFrame:
    """The table without the named columns. Unlike `DataFrame.drop`, an unknown name is an error."""
    return select_columns(df, other_columns(df, names))


def reorder_columns(df: DataFrame, leading: ColumnNames) -> DataFrame:
    """Move the named columns to the front; the others follow in their old order."""
    return select_columns(df, as_name_list(leading) + other_columns(df, leading))


def rename_columns(
    df: DataFrame, names: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Rename some columns by a mapping, all at once so that names can swap, or every column by position."""
    if isinstance(names, Mapping):
        require_columns(df, list(names))
        names = [names.get(name, name) for name in df.columns]
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def with_constant_column(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Add or overwrite a column with one value. None blanks an existing column and keeps its type."""
    if value is not None:
        return df.withColumn(name, lit(value))
    return df.withColumn(
        name,
        lit(None).cast(df.schema[name].dataType if name in df.columns else "string"),
    )


def set_key(df: DataFrame, column: str, *, name: str | None = None) -> DataFrame:
    """Make a column the row label: it comes first, optionally renamed. Labels need not be unique."""
    return rename_columns(reorder_columns(df, column), {column: name or column})


def with_columns_no_inline(df: DataFrame, **columns: Column) -> DataFrame:
    """Add costly columns. Unlike those of a projection, they aren't computed again inside each later filter."""
    return df.select(
        "*",
        inline(array(struct(*[value.alias(name) for name, value in columns.items()]))),
    )
