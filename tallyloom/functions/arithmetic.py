"""Totals, rates and ratios. Division by zero returns null unless documented otherwise."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    shiftrightunsigned,
    try_add,
    try_divide,
    try_multiply,
    when,
    xxhash64,
)

from tallyloom.functions.names import ColumnLike, col


def _as_double(value: ColumnLike) -> Column:
    return col(value).cast("double")


def row_sum(*values: ColumnLike) -> Column:
    """Sum across columns, returning null if any is null. Integer inputs give an integer, or null on overflow."""
    # Start from a zero of the widest input type, so integer partial sums can't overflow before promotion to double.
    zero = coalesce(lit(0).cast("bigint"), *map(col, values))
    return reduce(try_add, map(col, values), zero)


def linear_transform(value: ColumnLike, *, times: float = 1, plus: float = 0) -> Column:
    """Return `value * times + plus`. Integer inputs give an integer, or null on overflow."""
    return try_add(try_multiply(col(value), lit(times)), lit(plus))


def percent(part: ColumnLike, total: ColumnLike) -> Column:
    """Return `part` as an unrounded percentage of `total`."""
    return try_divide(_as_double(part) * 100, col(total))


def safe_rate(positive: ColumnLike, negative: ColumnLike) -> Column:
    """Return the fraction of votes that are positive, or 0 if there are no votes."""
    return coalesce(
        try_divide(_as_double(positive), row_sum(_as_double(positive), negative)),
        when(col(negative).isNotNull(), _as_double(positive)),
    )


def smoothed_ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return `numerator / (denominator + 1)`, which is defined for a zero denominator (a free or unplayed game)."""
    return try_divide(_as_double(numerator), _as_double(denominator) + 1)


def min_max_normalize(value: ColumnLike, low: Column, high: Column) -> Column:
    """Scale the value so that `low` maps to 0 and `high` to 1. Returns null if the bounds are equal."""
    return try_divide(_as_double(value) - low, _as_double(high) - low)


def uniform_by_key(*key: ColumnLike, scale: float = 1.0, seed: int = 0) -> Column:
    """Return a uniform value in [0, scale) derived from a hash of the key, so task retries are deterministic."""
    top_bits = shiftrightunsigned(xxhash64(lit(seed), *map(col, key)), 16)
    return top_bits * (scale / 2**48)


def stable_sort_key(mean: ColumnLike) -> Column:
    """Round a computed mean to 13 significant digits for use as a sort key.

    The last digits of a distributed sum depend on the summation order. Without rounding, equal means would
    be ranked by floating-point error instead of by their tie-breaker.
    """
    return format_string("%.12e", _as_double(mean)).try_cast("double")
