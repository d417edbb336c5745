"""Joins by key or by row position."""

from __future__ import annotations

import warnings
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallyloom.functions.names import (
    ColumnNames,
    col,
    as_columns,
    as_name_list,
    quote_identifier,
)
from tallyloom.operators.columns import other_columns, rename_columns, reorder_columns
from tallyloom.operators.numbering import number_rows
from tallyloom.operators.ordering import Order
from tallyloom.operators.skew import salted_join

MAX_KEY_RANGES = 64

_KEY_BUCKETS = 4_096


class LengthMismatchWarning(UserWarning):
    """The two sides of a positional join have different row counts."""


def suffix_colliding_columns(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> tuple[DataFrame, DataFrame]:
    """Add a suffix to each non-key column present in both tables. Matching is case-insensitive, as in Spark."""

    def add_suffix(df: DataFrame, other_df: DataFrame, suffix: str) -> DataFrame:
        other_names = {name.lower() for name in other_df.columns}
        colliding = [
            name for name in other_columns(df, on) if name.lower() in other_names
        ]
        return rename_columns(df, {name: name + suffix for name in colliding})

    left, right = add_suffix(left, right, suffixes[0]), add_suffix(
        right, left, suffixes[1]
    )
    names = [name.lower() for name in left.columns + other_columns(right, on)]
    if len(set(names)) < len(names):
        raise ValueError(
            f"the suffixes {suffixes} leave repeated column names: {names}"
        )
    return left, right


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    how: Literal["inner", "left"] = "inner",
    *,
    suffixes: tuple[str, str] = ("_x", "_y"),
    match_nulls: bool = False,
) -> DataFrame:
    """Join on one or more keys, adding suffixes to colliding column names.

    A key with m left rows and n right rows produces m * n rows. With `match_nulls` this also applies to null
    keys; otherwise null keys never match, as in SQL.
    """
    left, right = suffix_colliding_columns(left, right, on, suffixes)
    return reorder_columns(
        salted_join(left, right, on, how, match_nulls=match_nulls), on
    )


def key_range_filter(keys: DataFrame, column: str) -> Column:
    """Build a range predicate covering every value of an integer column in `keys`, with few false positives.

    Uses at most MAX_KEY_RANGES ranges, split at the widest gaps. Unlike a join, the predicate is pushed down to
    the scan, which can skip files and pages when the table is stored in key order.
    """
    min_max = F.min(col(column)), F.max(col(column))
    min_key, max_key = keys.agg(*min_max).first()
    if min_key is None:
        return lit(False)
    bucket = expr(
        f"{quote_identifier(column)} div {(max_key - min_key) // _KEY_BUCKETS + 1}"
    )
    bounds = sorted(
        row[1:]
        for row in keys.filter(col(column).isNotNull())
        .groupBy(bucket)
        .agg(*min_max)
        .collect()
    )
    split_indices = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )[: MAX_KEY_RANGES - 1]
    ranges = [
        (bounds[start][0], bounds[stop - 1][1])
        for start, stop in pairwise([0, *sorted(split_indices), len(bounds)])
    ]
    return expr(
        " OR ".join(
            f"{quote_identifier(column)} >= {low} AND {quote_identifier(column)} <= {high}"
            for low, high in ranges
        )
    )


def drop_keys(df: DataFrame, keys_to_drop: DataFrame, key: ColumnNames) -> DataFrame:
    """Remove every row whose key appears in `keys_to_drop`, using a null-safe anti join."""
    return salted_join(df, keys_to_drop, key, "left_anti", match_nulls=True)


def reindex_by_keys(
    df: DataFrame, requests: DataFrame, key: ColumnNames, *, strict: bool = False
) -> DataFrame:
    """Left join each row of `requests` to all rows of `df` with the same key.

    Columns of `requests`, such as an ordering column, are preserved. An unmatched key produces one row with
    `found` false and null values, or raises KeyError eagerly in `strict` mode.
    """
    if strict:
        missing_keys = salted_join(
            requests.select(*as_columns(key)).distinct(), df, key, "left_anti"
        ).take(5)
        if missing_keys:
            raise KeyError(
                f"unknown labels, among them {[tuple(row) for row in missing_keys]}"
            )
    joined = salted_join(
        requests, df.select(lit(True).alias("found"), "*"), key, "left"
    )
    return joined.withColumn("found", col("found").isNotNull())


def attach_by_position(
    df: DataFrame,
    order: Order,
    values: DataFrame,
    values_order: Order,
    columns: ColumnNames,
    *,
    position: str = "pos",
    strict: bool = False,
) -> DataFrame:
    """Join `columns` from the k-th row of `values` to the k-th row of `df`, adding a zero-based `position` column.

    Different row counts raise ValueError in `strict` mode. Otherwise a LengthMismatchWarning is issued,
    unmatched rows of `df` get nulls and extra values are ignored.
    """
    row_count = df.count()
    value_count = values.count()
    if row_count != value_count:
        message = (
            f"{value_count} values of {as_name_list(columns)} for {row_count} rows"
        )
        if strict:
            raise ValueError(message)
        warnings.warn(message, LengthMismatchWarning, stacklevel=2)
    numbered_values = number_rows(
        values, values_order, position, rows=value_count
    ).select(col(position), *as_columns(columns))
    return number_rows(
        df.drop(*as_name_list(columns)), order, position, rows=row_count
    ).join(numbered_values, position, "left")
