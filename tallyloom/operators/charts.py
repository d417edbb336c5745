"""Chart data preparation: stacked and grouped bars, percentage shares, labelled series and scatter points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct, when

from tallyloom.functions.arithmetic import (
    linear_transform,
    percent,
    min_max_normalize,
    row_sum,
)
from tallyloom.functions.formats import format_fixed, format_percent
from tallyloom.functions.names import ColumnNames, col, as_columns
from tallyloom.functions.text import concat
from tallyloom.operators.missing import drop_missing_rows, nan_to_null
from tallyloom.operators.numbering import number_rows
from tallyloom.operators.ordering import Order


def _series_struct(
    index: int, name: str, amount: Column, *extra_fields: Column
) -> Column:
    return struct(
        lit(index).alias("series_no"),
        lit(name).alias("series_name"),
        amount.alias("amount"),
        *extra_fields,
    )


def stacked_series(
    df: DataFrame, id_columns: ColumnNames, measures: Sequence[str]
) -> DataFrame:
    """Return one bar segment per row and measure, stacked on the preceding measures. Requires no shuffle.

    A missing amount gives its segment a null `bar_top`, and all later segments a null `bar_bottom` and `bar_top`.
    """
    segments = [
        _series_struct(
            index,
            name,
            col(name).cast("double"),
            row_sum(lit(0.0), *measures[:index]).alias("bar_bottom"),
        )
        for index, name in enumerate(measures)
    ]
    stacked_df = nan_to_null(df).select(
        *as_columns(id_columns), inline(array(*segments))
    )
    return stacked_df.withColumn("bar_top", row_sum("bar_bottom", "amount"))


def grouped_series(
    df: DataFrame,
    order: Order,
    id_columns: ColumnNames,
    measures: Sequence[str],
    *,
    bar_width: float = 0.25,
) -> DataFrame:
    """Return one bar per row and measure, with each row's bars side by side and centred on its position `pos`."""
    bars = [
        _series_struct(index, name, col(name)) for index, name in enumerate(measures)
    ]
    centre_index = (len(measures) - 1) / 2
    return (
        number_rows(nan_to_null(df), order, "pos")
        .select("pos", *as_columns(id_columns), inline(array(*bars)))
        .withColumn(
            "bar_x", F.col("pos") + (F.col("series_no") - centre_index) * bar_width
        )
    )


def long_series(
    df: DataFrame, order: Order, label: str, measures: Sequence[str], *, digits: int = 0
) -> DataFrame:
    """Unpivot to one labelled point per row and measure, for line, bar and panel charts. Missing values are kept."""
    points = [
        _series_struct(index, name, col(name).cast("double"))
        for index, name in enumerate(measures)
    ]
    return (
        number_rows(nan_to_null(df), order, "pos")
        .select("pos", col(label).alias("x_label"), inline(array(*points)))
        .drop("series_no")
        .withColumn("amount_text", format_fixed("amount", digits))
    )


def share_of_total(df: DataFrame, amount: str, *, name: str = "share_pct") -> DataFrame:
    """Add each row's amount as a percentage of the column total."""
    df = nan_to_null(df)
    return df.withColumn(name, percent(amount, df.agg(F.sum(col(amount))).scalar()))


def add_share_labels(
    df: DataFrame,
    share: str = "share_pct",
    *,
    digits: int = 0,
    min_share_pct: float = 10,
) -> DataFrame:
    """Add the pie chart labels `share_text` and `wedge_text`. The latter is empty for shares below `min_share_pct`."""
    wedge_label = when(
        col(share) >= min_share_pct, concat(" ", F.col("share_text"))
    ).otherwise("")
    return df.withColumn("share_text", format_percent(share, digits)).withColumn(
        "wedge_text", wedge_label
    )


def min_max_scale(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add `column` min-max scaled to [0, 1] as `name`. The result is null if the column is constant."""
    df = nan_to_null(df)
    bounds = df.agg(
        struct(F.min(col(column)).alias("low"), F.max(col(column)).alias("high"))
    ).scalar()
    return df.withColumn(name, min_max_normalize(column, bounds["low"], bounds["high"]))


def scatter_points(
    df: DataFrame,
    id_columns: ColumnNames,
    x: str,
    y: str,
    by: str,
    *,
    size_factor: float = 500,
) -> DataFrame:
    """Return one point per row that has both coordinates, with marker size and colour (0 to 1) derived from `by`."""
    return drop_missing_rows(min_max_scale(df, by, "colour_value"), [x, y]).select(
        *as_columns(id_columns),
        col(x).alias("x"),
        col(y).alias("y"),
        linear_transform(by, times=size_factor).alias("marker_size"),
        "colour_value",
    )
