"""Column and group aggregations.

Missing values are ignored, rows with a missing group key are dropped, and an empty sum is 0. Every
operator does a partial aggregation before the shuffle, so groups can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, max_by, min_by, struct

from tallyloom.functions.names import ColumnNames, col, as_columns, as_name_list
from tallyloom.operators.columns import numeric_columns, other_columns, reorder_columns
from tallyloom.operators.missing import drop_missing_rows, nan_to_null
from tallyloom.operators.numbering import number_rows, number_summary, running_total
from tallyloom.operators.ordering import descending
from tallyloom.operators.skew import lookup_join
from tallyloom.runtime import checkpoint


def avg_exprs(columns: ColumnNames) -> list[Column]:
    """Build a mean expression for each column, aliased `avg_<column>`."""
    return [avg(col(name)).alias(f"avg_{name}") for name in as_name_list(columns)]


def sum_exprs(columns: ColumnNames) -> list[Column]:
    """Build a sum expression for each column, aliased `sum_<column>`."""
    return [
        coalesce(F.sum(col(name)), lit(0)).alias(f"sum_{name}")
        for name in as_name_list(columns)
    ]


def non_null_count_exprs(columns: ColumnNames) -> list[Column]:
    """Build a non-null count expression for each column, aliased `with_<column>`."""
    return [count(col(name)).alias(f"with_{name}") for name in as_name_list(columns)]


def column_aggregates(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with a column's minimum, maximum, mean, sum and non-missing count."""
    min_max_exprs = [
        F.min(col(column)).alias(f"min_{column}"),
        F.max(col(column)).alias(f"max_{column}"),
    ]
    return nan_to_null(df).agg(
        *min_max_exprs,
        *avg_exprs(column),
        *sum_exprs(column),
        *non_null_count_exprs(column),
    )


def count_distinct(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with a column's exact distinct count."""
    return nan_to_null(df).agg(
        F.count_distinct(col(column)).alias(f"distinct_{column}")
    )


def group_aggregate(df: DataFrame, by: ColumnNames, *aggregates: Column) -> DataFrame:
    """Compute the given aggregates in a single pass, returning one row per group."""
    return (
        drop_missing_rows(nan_to_null(df), by).groupBy(*as_columns(by)).agg(*aggregates)
    )


def group_mean(
    df: DataFrame, by: ColumnNames, columns: ColumnNames | None = None
) -> DataFrame:
    """Compute the per-group mean of `columns` (default: all numeric columns)."""
    return group_aggregate(
        df, by, *avg_exprs(columns or numeric_columns(df, exclude=by))
    )


def group_sum(
    df: DataFrame, by: ColumnNames, columns: ColumnNames | None = None
) -> DataFrame:
    """Compute the per-group sum of `columns` (default: all numeric columns)."""
    return group_aggregate(
        df, by, *sum_exprs(columns or numeric_columns(df, exclude=by))
    )


def group_size(df: DataFrame, by: ColumnNames, *, name: str = "row_count") -> DataFrame:
    """Count the rows in each group."""
    return group_aggregate(df, by, count("*").alias(name))


def group_count(df: DataFrame, by: ColumnNames, columns: ColumnNames) -> DataFrame:
    """Count the non-missing values of `columns` in each group."""
    return group_aggregate(df, by, *non_null_count_exprs(columns))


def group_value_counts(df: DataFrame, by: ColumnNames, column: str) -> DataFrame:
    """Return each value's frequency (`row_count`), relative frequency (`share`) and `rank_no` within its group.

    Values are ranked by descending frequency, with ties broken by ascending value. Ranks are range-partitioned global
    row numbers minus each group's offset, so a group can have any number of distinct values.
    """
    counts = checkpoint(group_size(df, [*as_name_list(by), column]))
    group_totals = counts.groupBy(*as_columns(by)).agg(
        F.sum("row_count").alias("__rows"), count("*").alias("__values")
    )
    numbered_df = number_rows(
        counts, [*as_name_list(by), descending("row_count"), column], "__place", start=1
    )
    return lookup_join(
        numbered_df,
        running_total(checkpoint(group_totals), by, "__values", "__end"),
        by,
    ).select(
        *as_columns(counts.columns),
        (F.col("row_count") / F.col("__rows")).alias("share"),
        (F.col("__place") - F.col("__end") + F.col("__values")).alias("rank_no"),
    )


def distinct_values(
    df: DataFrame, column: str, order: ColumnNames, *, name: str = "first_seen_no"
) -> DataFrame:
    """Return a column's distinct values, including missing, numbered from 1 in order of first occurrence."""
    first_seen_df = (
        nan_to_null(df)
        .groupBy(col(column))
        .agg(F.min(_ordering_key(order)).alias("__first"))
    )
    return number_summary(first_seen_df, ["__first", column], name).drop("__first")


def encode_categories(
    df: DataFrame, column: str, order: ColumnNames, *, name: str = "category_no"
) -> DataFrame:
    """Label-encode a column in order of first occurrence. Missing values get a null code."""
    categories = distinct_values(
        drop_missing_rows(df, column), column, order, name=name
    )
    return lookup_join(df, checkpoint(categories), column)


def keep_first(
    df: DataFrame,
    key: ColumnNames,
    order: ColumnNames,
    *extra_aggs: Column,
    prunable: bool = True,
) -> DataFrame:
    """Deduplicate by key, keeping each group's first row and adding any `extra_aggs`. Missing keys form one group.

    The order columns must be non-null and unique within a key, except for exact duplicate rows. Disable `prunable`
    when all columns will be read: the shuffle is smaller, but Spark can no longer prune unused columns from it.
    """
    return _keep_one_per_key(df, key, order, min_by, extra_aggs, prunable)


def keep_last(
    df: DataFrame, key: ColumnNames, order: ColumnNames, *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key, keeping each group's last row; see `keep_first`."""
    return _keep_one_per_key(df, key, order, max_by, extra_aggs)


def _keep_one_per_key(
    df: DataFrame,
    key: ColumnNames,
    order: ColumnNames,
    agg_func: Callable[[Column, Column], Column],
    extra_aggs: tuple[Column, ...],
    prunable: bool = True,
) -> DataFrame:
    grouped = df.groupBy(*as_columns(key))
    value_columns = other_columns(df, key)
    if prunable and len(as_name_list(order)) == 1:
        # One aggregate per column allows column pruning, but each aggregate shuffles its own copy of the ordering key.
        deduplicated_df = grouped.agg(
            *[
                agg_func(col(name), _ordering_key(order)).alias(name)
                for name in value_columns
            ],
            *extra_aggs,
        )
    else:
        deduplicated_df = grouped.agg(
            agg_func(struct(*as_columns(value_columns)), _ordering_key(order)).alias(
                "__row"
            ),
            *extra_aggs,
        )
        deduplicated_df = deduplicated_df.select("*", "__row.*").drop("__row")
    return reorder_columns(deduplicated_df, df.columns)


def _ordering_key(order: ColumnNames) -> Column:
    order_columns = as_columns(order)
    return order_columns[0] if len(order_columns) == 1 else struct(*order_columns)
