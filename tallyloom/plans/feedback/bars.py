"""Plot-ready data for the two market bar charts: region mix (stacked) and sentiment by region (grouped)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, explode, lit, sequence

from tallyloom.operators.numbering import number_summary
from tallyloom.plans.feedback.reports import add_period_number
from tallyloom.runtime import checkpoint

# Each period's x-axis position is centred on a group of four bars of this width: two markets times two sentiments.
BAR_WIDTH, MIDDLE_BAR = 0.18, 1.5


def build_market_bars(
    region_summary_df: DataFrame, market_sentiment_df: DataFrame
) -> DataFrame:
    """Return one row per chart, period and series, with the coordinates `bar_x`, `bar_bottom` and `bar_top`."""
    stack_window = (
        Window.partitionBy("pos")
        .orderBy("series_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stacked_df = _build_chart_bars(
        "region_mix", region_summary_df, ["region_label"], full_dates_only=False
    ).withColumns(
        {
            "bar_x": col("pos").cast("double"),
            "bar_bottom": coalesce(F.sum("share_pct").over(stack_window), lit(0.0)),
        }
    )
    grouped_df = _build_chart_bars(
        "market_sentiment",
        market_sentiment_df,
        ["region_label", "sentiment_name"],
        full_dates_only=True,
    )
    grouped_x = col("pos") + (col("series_no") - MIDDLE_BAR) * BAR_WIDTH
    bars_df = stacked_df.unionByName(
        grouped_df.withColumns({"bar_x": grouped_x, "bar_bottom": lit(0.0)})
    )
    return bars_df.withColumn("bar_top", col("bar_bottom") + col("share_pct"))


def _build_chart_bars(
    chart_name: str,
    view_df: DataFrame,
    series_cols: list[str],
    *,
    full_dates_only: bool,
) -> DataFrame:
    """Return the view's share for every period and series, filling missing combinations with 0."""
    view_df = checkpoint(view_df)
    series_df = checkpoint(
        number_summary(
            view_df.select(*series_cols).distinct(), series_cols, "series_no", start=0
        )
    )
    return (
        add_period_number(
            view_df.select("period_label").distinct(), full_dates_only=full_dates_only
        )
        .withColumn("series_no", explode(sequence(lit(0), lit(series_df.count() - 1))))
        .join(series_df, "series_no")
        .join(view_df, ["period_label", *series_cols], "left")
        .select(
            lit(chart_name).alias("chart_name"),
            "period_label",
            (col("period_no") - 1).alias("pos"),
            "series_no",
            concat_ws("-", *series_cols).alias("series_name"),
            coalesce("share_pct", lit(0.0)).alias("share_pct"),
        )
    )
