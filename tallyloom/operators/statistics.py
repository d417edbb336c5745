"""Table profiling: shape, column profiles, summary statistics and quantiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    count_if,
    covar_pop,
    floor,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tallyloom.functions.names import ColumnNames, col, as_columns, as_name_list
from tallyloom.operators.columns import numeric_columns
from tallyloom.operators.missing import nan_to_null
from tallyloom.operators.numbering import running_total
from tallyloom.runtime import checkpoint, get_parallelism
from tallyloom.sources.tables import table_from_values

QUARTILES = (25, 50, 75)
SKETCHES_PER_CORE = 4


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and column count."""
    return df.agg(
        F.count("*").alias("table_rows"), lit(len(df.columns)).alias("table_columns")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, non-null count, distinct count and the table's shape.

    All columns are counted in a single scan by unpivoting them into structs with one field per data type.
    """
    types = [data_type for _, data_type in df.dtypes]
    fields_by_type = {
        data_type: f"slot{index}"
        for index, data_type in enumerate(dict.fromkeys(types))
    }

    def build_cell_struct(index: int, name: str) -> Column:
        values = [
            (col(name) if field_type == types[index] else lit(None)).alias(field)
            for field_type, field in fields_by_type.items()
        ]
        return struct(
            lit(index).alias("column_no"),
            col(name).isNotNull().alias("filled"),
            *values,
        )

    counts = (
        nan_to_null(df)
        .select(
            inline(
                array(
                    *[
                        build_cell_struct(index, name)
                        for index, name in enumerate(df.columns)
                    ]
                )
            )
        )
        .groupBy("column_no", "filled", *fields_by_type.values())
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(when(F.col("filled"), F.col("count"))).alias("value_count"),
            count_if("filled").alias("distinct_count"),
            F.sum("count").alias("table_rows"),
        )
    )
    column_metadata = [
        (name, index, types[index]) for index, name in enumerate(df.columns)
    ]
    return (
        table_from_values(
            df.sparkSession,
            column_metadata,
            "column_name string, column_no int, data_type string",
        )
        .join(counts, "column_no", "left")
        .fillna(0)
        .select("column_name", "column_no", "data_type", *counts.columns[1:])
        .withColumn("table_columns", lit(len(types)))
    )


def describe_numeric(df: DataFrame, columns: ColumnNames | None = None) -> DataFrame:
    """Return the count, sum, mean, sample standard deviation, min, max and exact quartiles of each numeric column.

    Spark's `percentile` collects all distinct values of a column in one task. To avoid that, this builds a
    histogram in one scan, uses a distributed running total to find each value's range of sorted positions, and
    interpolates the quartiles from the values at the quartile positions.
    """
    names = as_name_list(columns or numeric_columns(df))
    values = posexplode(array(*[column.cast("double") for column in as_columns(names)]))
    histogram = checkpoint(
        df.select(values.alias("column_no", "value"))
        .dropna()
        .groupBy("column_no", "value")
        .count()
    )
    value, count = F.col("value"), F.col("count")
    column_totals = (
        histogram.groupBy("column_no")
        .agg(F.sum(count).alias("value_count"), F.sum(value * count).alias("total"))
        .withColumn("mean", F.col("total") / F.col("value_count"))
        .withColumn(
            "earlier",
            F.sum("value_count").over(Window.orderBy("column_no"))
            - F.col("value_count"),
        )
    )
    last_position = F.col("reached") - F.col("earlier") - 1

    def value_at(position: Column) -> Column:
        return F.min(when(last_position >= position, value))

    def interpolate_quartile(pct: int) -> Column:
        position = (F.col("value_count") - 1) * (pct / 100)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return (lower + (upper - lower) * (position - floor(position))).alias(f"q{pct}")

    sum_of_squares = F.sum(count * (value - F.col("mean")) ** 2)
    summary = (
        running_total(histogram, ["column_no", "value"], "count", "reached")
        .join(broadcast(column_totals), "column_no")
        .groupBy("column_no", "value_count", "total", "mean")
        .agg(
            sqrt(try_divide(sum_of_squares, F.col("value_count") - 1)).alias("std"),
            F.min(value).alias("min_value"),
            *map(interpolate_quartile, QUARTILES),
            F.max(value).alias("max_value"),
        )
    )
    return (
        table_from_values(
            df.sparkSession, list(enumerate(names)), "column_no int, column_name string"
        )
        .join(summary, "column_no", "left")
        .fillna(0, ["value_count", "total"])
        .drop("column_no")
    )


def approximate_quantiles(
    df: DataFrame,
    columns: ColumnNames,
    percentiles: Sequence[int],
    *,
    rank_error: float,
    by: ColumnNames = (),
) -> DataFrame:
    """Return one row per group, column and percentile, with the exact `value_count` and an `estimate`.

    The estimate is an actual column value whose rank is off by at most `rank_error`, as a fraction of the count.
    The input is coalesced first, so the number of sketches to merge scales with cluster size, not data size.
    """
    fractions = [pct / 100 for pct in percentiles]
    sketches = [
        struct(
            lit(name).alias("column_name"),
            F.count(col(name)).alias("value_count"),
            percentile_approx(col(name), fractions, math.ceil(2 / rank_error)).alias(
                "estimates"
            ),
        )
        for name in as_name_list(columns)
    ]
    return (
        nan_to_null(df)
        .coalesce(SKETCHES_PER_CORE * get_parallelism(df.sparkSession))
        .groupBy(*as_columns(by))
        .agg(array(*sketches).alias("sketches"))
        .select(*as_columns(by), inline("sketches"))
        .select("*", posexplode(lit(list(percentiles))).alias("place", "pct"))
        .select(
            *as_columns(by),
            "column_name",
            "pct",
            "value_count",
            get("estimates", "place").alias("estimate"),
        )
    )


def pearson_correlation(x_column: str, y_column: str) -> Column:
    """Return a Pearson correlation aggregate over rows where both values are non-null; null if either is constant."""
    x, y = (
        when(col(other).isNotNull(), col(name))
        for name, other in ((x_column, y_column), (y_column, x_column))
    )
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
