"""Sorting and ranking. Missing values sort last in either direction, and strings sort by code point."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, nanvl, row_number

from tallyloom.functions.names import ColumnLike, ColumnNames, col, as_columns
from tallyloom.functions.periods import calendar_sort_keys
from tallyloom.operators.columns import floating_columns


@dataclass(frozen=True, eq=False)
class SortKey:
    """A column or expression to sort by, with its direction."""

    value: ColumnLike
    descending: bool = False

    def forwards(self) -> Column:
        """Return the Spark sort expression for this key, with nulls last."""
        return (
            col(self.value).desc_nulls_last()
            if self.descending
            else col(self.value).asc_nulls_last()
        )

    def backwards(self) -> Column:
        """Return the exact reverse of `forwards`, with nulls first."""
        return (
            col(self.value).asc_nulls_first()
            if self.descending
            else col(self.value).desc_nulls_first()
        )


Order = ColumnLike | SortKey | Sequence[ColumnLike | SortKey]


def descending(value: ColumnLike) -> SortKey:
    """Create a descending sort key. Plain names and columns sort ascending."""
    return SortKey(value, descending=True)


def resolve_sort_keys(df: DataFrame, order: Order) -> list[SortKey]:
    """Normalize `order` to a list of sort keys, treating NaN as null in columns referenced by name."""
    float_columns = floating_columns(df)
    keys = []
    for item in order if isinstance(order, (list, tuple)) else [order]:
        key = item if isinstance(item, SortKey) else SortKey(item)
        if isinstance(key.value, str) and key.value in float_columns:
            key = SortKey(nanvl(col(key.value), lit(None)), key.descending)
        keys.append(key)
    return keys


def _sort_exprs(df: DataFrame, order: Order) -> list[Column]:
    return [key.forwards() for key in resolve_sort_keys(df, order)]


def sort_rows(df: DataFrame, order: Order) -> DataFrame:
    """Sort the whole table by one or more keys."""
    return df.orderBy(*_sort_exprs(df, order))


def sort_by_period(df: DataFrame, period_column: str) -> DataFrame:
    """Sort by a period label in calendar order, so that September precedes October."""
    return sort_rows(df, calendar_sort_keys(period_column))


def head_rows(df: DataFrame, order: Order, n: int = 5) -> DataFrame:
    """Return the first `n` rows. Each task keeps only its own top `n`, which avoids a full sort."""
    return sort_rows(df, order).limit(n)


def tail_rows(df: DataFrame, order: Order, n: int = 5) -> DataFrame:
    """Return the last `n` rows, sorted by `order`."""
    tail_df = df.orderBy(
        *[key.backwards() for key in resolve_sort_keys(df, order)]
    ).limit(n)
    return sort_rows(tail_df, order)


def rank_top_n(
    df: DataFrame, order: Order, n: int, *, name: str = "rank_no"
) -> DataFrame:
    """Return the first `n` rows with a one-based rank column prepended. Ties get different ranks."""
    rank = row_number().over(Window.orderBy(*_sort_exprs(df, order)))
    return head_rows(df, order, n).select(rank.cast("bigint").alias(name), "*")


def top_k(df: DataFrame, measure: ColumnLike, k: int, *, ties: ColumnLike) -> DataFrame:
    """Rank the `k` rows with the largest measure, breaking ties by `ties` ascending."""
    return rank_top_n(df, [descending(measure), ties], k)


def bottom_k(
    df: DataFrame, measure: ColumnLike, k: int, *, ties: ColumnLike
) -> DataFrame:
    """Rank the `k` rows with the smallest measure, breaking ties by `ties` ascending."""
    return rank_top_n(df, [measure, ties], k)


def rank_top_n_per_group(
    df: DataFrame, by: ColumnNames, order: Order, n: int, *, name: str = "rank_no"
) -> DataFrame:
    """Return the first `n` rows of each group, ranked from 1.

    For `n` up to the window group limit threshold (1,000), Spark also applies the limit before the shuffle,
    so each task shuffles at most `n` rows per group, however large the group is.
    """
    rank = row_number().over(
        Window.partitionBy(*as_columns(by)).orderBy(*_sort_exprs(df, order))
    )
    return (
        df.withColumn(name, rank)
        .filter(col(name) <= n)
        .withColumn(name, col(name).cast("bigint"))
    )
