"""Row selection by key or by position."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, posexplode, when

from tallyloom.functions.names import col
from tallyloom.operators.filters import tag_matches
from tallyloom.operators.numbering import number_rows
from tallyloom.operators.ordering import Order, rank_top_n, tail_rows

Positions = int | slice | Sequence[int]

SHALLOW_ROWS = 1_000


def lookup_by_key(
    df: DataFrame, key: str, key_values: Sequence[Any], *, strict: bool = False
) -> DataFrame:
    """Return the rows for a short list of keys using a pushed-down filter, ordered by `request_no`.

    A key that is not found returns no row, or raises KeyError in `strict` mode. For a DataFrame of keys, use
    `joins.reindex_by_keys`.
    """
    matching = df.filter(col(key).isin(list(key_values)))
    if strict:
        found_keys = {row[0] for row in matching.select(col(key)).distinct().collect()}
        if missing_keys := [value for value in key_values if value not in found_keys]:
            raise KeyError(f"unknown labels {missing_keys}")
    requested_keys = posexplode(lit(list(key_values))).alias("request_no", "__label")
    return (
        matching.select(requested_keys, "*")
        .filter(col("__label") == col(key))
        .drop("__label")
        .sort("request_no")
    )


def slice_by_key(
    df: DataFrame, key: str, start_key: Any, end_key: Any, *, order: str
) -> DataFrame:
    """Return the rows from the first occurrence of `start_key` to the first occurrence of `end_key`, inclusive.

    Keys are never compared lexicographically. The result is empty if either key is absent or they are out of
    order. Both bounds are looked up eagerly so that the returned plan can skip files by the order column.
    """
    bound_exprs = [
        F.min(when(col(key) == value, col(order))) for value in (start_key, end_key)
    ]
    start, stop = df.filter(col(key).isin(start_key, end_key)).agg(*bound_exprs).first()
    return df.filter(col(order).between(lit(start), lit(stop)))


def take_positions(
    df: DataFrame, order: Order, positions: Positions, *, name: str = "pos"
) -> DataFrame:
    """Return the rows at a position, a list of positions or a slice, with a zero-based position column.

    Negative positions count from the end, slices exclude their stop, and out-of-range positions are ignored.
    Positions near either end need only the first or last rows of each task, which avoids numbering the table.
    """
    rows = df.count()
    indices = _resolve_positions(positions, rows)
    split = bisect_left(indices, SHALLOW_ROWS)
    head_size = indices[split - 1] + 1 if split else 0
    tail_size = rows - indices[split] if split < len(indices) else 0
    if tail_size <= SHALLOW_ROWS:
        head_df = rank_top_n(df, order, head_size, name=name)
        tail_df = rank_top_n(
            tail_rows(df, order, tail_size), order, tail_size, name=name
        )
        numbered = head_df.withColumn(name, col(name) - 1).union(
            tail_df.withColumn(name, col(name) + (rows - tail_size - 1))
        )
    else:
        numbered = number_rows(df, order, name, rows=rows)
    return numbered.filter(_position_in_range(col(name), indices))


def tag_positions(
    df: DataFrame,
    order: Order,
    selections: Mapping[str, Positions],
    tag: str,
    *,
    name: str = "pos",
) -> DataFrame:
    """Apply several named positional selections, numbering rows once. The `tag` column holds the selection name."""
    rows = df.count()
    conditions = {
        label: _position_in_range(col(name), _resolve_positions(positions, rows))
        for label, positions in selections.items()
    }
    return tag_matches(number_rows(df, order, name, rows=rows), conditions, tag)


def _resolve_positions(positions: Positions, rows: int) -> Sequence[int]:
    """Resolve `positions` to ascending, non-negative indices for a table with `rows` rows."""
    if isinstance(positions, slice):
        indices = range(rows)[positions]
        return indices if indices.step > 0 else indices[::-1]
    position_list = [positions] if isinstance(positions, int) else positions
    return sorted(
        {position % rows for position in position_list if -rows <= position < rows}
    )


def _position_in_range(position: Column, indices: Sequence[int]) -> Column:
    if not isinstance(indices, range):
        return position.isin(indices)
    return position.between(indices.start, indices.stop - 1) & (
        (position - indices.start) % indices.step == 0
    )
