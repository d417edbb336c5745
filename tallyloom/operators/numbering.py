"""Consecutive row numbers and running totals over a whole table, without a single-partition window.

Rows are range-partitioned by sort key into ranges of similar size. Each range is numbered independently and
offset by the total of the preceding ranges. The boundaries and offsets are literals in the plan, so task retries
and later queries over the result assign the same numbers without persisting anything.
"""

from __future__ import annotations

import json
import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    from_json,
    get,
    lit,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tallyloom.functions.names import col, as_columns
from tallyloom.operators.ordering import Order, SortKey, resolve_sort_keys
from tallyloom.runtime import checkpoint, get_parallelism

SMALLEST_RANGE_ROWS = 5_000
LARGEST_RANGE_ROWS = 4_000_000
MOST_RANGES = 32_768
PROBES_PER_RANGE = 32

_RANGE, _CUT = "__range", "__cut"


def number_rows(
    df: DataFrame, order: Order, name: str, *, start: int = 0, rows: int | None = None
) -> DataFrame:
    """Prepend a row number column that counts from `start` in the given order.

    The sort key should be unique and `df` must be deterministic. Up to three small jobs run eagerly over the
    sort columns; passing the row count as `rows` skips one of them.
    """
    return _cumulative_sum(df, order, None, name, start - 1, rows)


def number_summary(
    df: DataFrame, order: Order, name: str, *, start: int = 1
) -> DataFrame:
    """Apply `number_rows` to an aggregation result, checkpointing it so it is computed only once."""
    return number_rows(checkpoint(df), order, name, start=start)


def running_total(
    df: DataFrame,
    order: Order,
    count_column: str,
    name: str,
    *,
    rows: int | None = None,
) -> DataFrame:
    """Prepend the cumulative sum of the non-null integer column `count_column`, including the current row."""
    return _cumulative_sum(df, order, col(count_column), name, 0, rows)


def reset_key(
    df: DataFrame, order: Order, *, name: str = "pos", drop: str | None = None
) -> DataFrame:
    """Assign a new zero-based sequential key. The old key column is kept unless it is named in `drop`."""
    numbered = number_rows(df, order, name)
    return numbered if drop is None else numbered.drop(drop)


def _cumulative_sum(
    df: DataFrame,
    order: Order,
    weight: Column | None,
    name: str,
    initial: int,
    rows: int | None,
) -> DataFrame:
    keys_by_alias = {
        f"__level{index}": key for index, key in enumerate(resolve_sort_keys(df, order))
    }
    sort_keys = [SortKey(alias, key.descending) for alias, key in keys_by_alias.items()]
    keyed_df = df.withColumns(
        {alias: col(key.value) for alias, key in keys_by_alias.items()}
    )
    window = Window.orderBy(*[key.forwards() for key in keys_by_alias.values()])
    offset = lit(initial).cast("bigint")

    bounds = _sample_range_bounds(
        keyed_df.select(*keys_by_alias), sort_keys, df.count() if rows is None else rows
    )
    if bounds:
        num_ranges = len(bounds) + 1
        keyed_df = _with_range_id(keyed_df, sort_keys, bounds)
        totals = dict(
            keyed_df.groupBy(_RANGE)
            .agg(count("*") if weight is None else F.sum(weight))
            .collect()
        )
        offsets = list(
            accumulate(
                (totals.get(index, 0) for index in range(num_ranges)), initial=initial
            )
        )
        offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[F.col(_RANGE)]
        keyed_df = keyed_df.repartitionById(num_ranges, _RANGE)
        window = window.partitionBy(_RANGE)

    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_total = (row_number() if weight is None else F.sum(weight)).over(window)
    return keyed_df.select((offset + local_total).alias(name), *as_columns(df.columns))


def _sample_range_bounds(
    keys_df: DataFrame, sort_keys: list[SortKey], rows: int
) -> list[str]:
    """Return JSON-encoded boundaries that split the table into even ranges, or an empty list if one range is enough.

    Boundaries come from a random sample of the keys. A poor sample skews the ranges but cannot change the result.
    """
    parallel_ranges = min(
        math.ceil(rows / SMALLEST_RANGE_ROWS), get_parallelism(keys_df.sparkSession)
    )
    num_ranges = min(
        max(parallel_ranges, math.ceil(rows / LARGEST_RANGE_ROWS)), MOST_RANGES
    )
    if num_ranges <= 1:
        return []
    sample_size = num_ranges * PROBES_PER_RANGE
    samples = (
        keys_df.sample(min(1.0, sample_size / rows), seed=0)
        .orderBy(*[key.forwards() for key in sort_keys])
        .select(to_json(struct("*")))
        .take(2 * sample_size)
    )
    return (
        [
            samples[len(samples) * index // num_ranges][0]
            for index in range(1, num_ranges)
        ]
        if samples
        else []
    )


def _with_range_id(
    df: DataFrame, sort_keys: list[SortKey], bounds: list[str]
) -> DataFrame:
    """Add each row's range ID, the number of boundaries that precede it, using binary search.

    Each step is a projection that determines one bit of the ID and embeds only the boundaries reachable at that
    step, which keeps the plan small.
    """
    bounds_type = ArrayType(df.select(*[key.value for key in sort_keys]).schema)
    df = df.withColumn(_RANGE, lit(0))
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = from_json(
            lit(f"[{','.join(bounds[2**bit - 1 :: 2 ** (bit + 1)])}]"), bounds_type
        )
        is_after_bound = F.col(_CUT).isNotNull() & _sorts_after(sort_keys, F.col(_CUT))
        df = df.withColumn(_CUT, get(midpoints, _RANGE))
        df = df.withColumn(_RANGE, 2 * F.col(_RANGE) + is_after_bound.cast("int"))
    return df


def _sorts_after(sort_keys: list[SortKey], cut: Column) -> Column:
    is_after = lit(False)
    for key in reversed(sort_keys):
        value, bound = col(key.value), cut[key.value]
        key_is_after = value < bound if key.descending else value > bound
        is_after = when(value.eqNullSafe(bound), is_after).otherwise(
            coalesce(key_is_after, value.isNull())
        )
    return is_after
