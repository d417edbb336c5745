"""The seven standard reports, each built from one view, and the job that writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyloom.functions.arithmetic import percent, stable_sort_key
from tallyloom.functions.formats import format_percent
from tallyloom.functions.periods import calendar_sort_keys
from tallyloom.operators.aggregates import group_aggregate, avg_exprs
from tallyloom.operators.columns import reorder_columns
from tallyloom.operators.numbering import number_summary
from tallyloom.operators.ordering import descending
from tallyloom.operators.pivots import pivot_mean, pivot_strict
from tallyloom.plans.feedback.posts import (
    DOMESTIC,
    FOCUS_PERIOD,
    NEGATIVE,
    OFFICIAL_FORUM,
    OVERSEAS,
    POSITIVE,
    SENTIMENT_NAMES,
)
from tallyloom.plans.feedback.schema import TABLES, build_view_definitions
from tallyloom.plans.feedback.star import load_star
from tallyloom.plans.feedback.views import (
    build_all_views,
    build_counts_from_star,
    is_negative,
)
from tallyloom.runtime import checkpoint, map_concurrently
from tallyloom.sources.catalog_tables import publish
from tallyloom.sources.warehouse import Warehouse

MARKET_HEADERS = {DOMESTIC: "domestic", OVERSEAS: "overseas"}
SENTIMENT_HEADERS = {
    SENTIMENT_NAMES[POSITIVE]: "positive_pct",
    SENTIMENT_NAMES[NEGATIVE]: "negative_pct",
}


def add_period_number(
    periods_df: DataFrame, *, full_dates_only: bool = False
) -> DataFrame:
    """Add a 1-based `period_no` in calendar order to a DataFrame with one row per period."""
    sort_keys = calendar_sort_keys("period_label", full_dates_only=full_dates_only)
    return reorder_columns(
        number_summary(periods_df, sort_keys, "period_no"), "period_label"
    )


def volume_trend(period_summary: DataFrame) -> DataFrame:
    """Return the post count per update period, with periods numbered in calendar order."""
    return add_period_number(period_summary)


def region_mix(region_summary: DataFrame) -> DataFrame:
    """Pivot the domestic, overseas and other shares of posts to one row per period."""
    with_total_df = region_summary.withColumn(
        "total", F.sum("posts").over(Window.partitionBy("period_label"))
    )
    pivoted_df = pivot_strict(
        with_total_df,
        ["period_label", "total"],
        "region_label",
        "posts",
        MARKET_HEADERS,
    )
    pivoted_df = pivoted_df.withColumn(
        "other", col("total") - col("domestic") - col("overseas")
    )
    share_exprs = [
        percent(market, "total").alias(f"{market}_pct")
        for market in ("domestic", "overseas", "other")
    ]
    return add_period_number(pivoted_df.select("period_label", *share_exprs))


def sentiment_mix(sentiment_summary: DataFrame) -> DataFrame:
    """Pivot the positive and negative shares to one row per period."""
    pivoted_df = pivot_strict(
        sentiment_summary,
        "period_label",
        "sentiment_name",
        "share_pct",
        SENTIMENT_HEADERS,
    )
    return add_period_number(pivoted_df)


def source_ranking(source_summary: DataFrame) -> DataFrame:
    """Rank sources by their unweighted mean share over the periods in which they have posts."""
    sources_df = group_aggregate(
        source_summary,
        "source_label",
        count("*").alias("periods"),
        *avg_exprs("share_pct"),
    )
    ranked_df = number_summary(
        sources_df,
        [descending(stable_sort_key("avg_share_pct")), "source_label"],
        "rank_no",
    )
    return reorder_columns(ranked_df, sources_df.columns)


def negative_trend(sentiment_summary: DataFrame) -> DataFrame:
    """Return the negative share for each period that has negative posts."""
    negative_df = sentiment_summary.filter(is_negative()).select(
        "period_label", "posts", "share_pct"
    )
    return add_period_number(
        negative_df.toDF("period_label", "negative_posts", "negative_pct")
    )


def market_matrix(market_sentiment: DataFrame) -> DataFrame:
    """Pivot the domestic and overseas sentiment shares to one row per period."""
    headers = {
        (region, sentiment): f"{market}_{header}"
        for region, market in MARKET_HEADERS.items()
        for sentiment, header in SENTIMENT_HEADERS.items()
    }
    pivoted_df = pivot_mean(
        market_sentiment,
        "period_label",
        ["region_label", "sentiment_name"],
        "share_pct",
        headers,
    )
    return add_period_number(pivoted_df, full_dates_only=True)


def type_breakdown(negative_type_summary: DataFrame) -> DataFrame:
    """Rank one period's complaint types by descending post count and add percentage labels for a pie chart."""
    types_df = negative_type_summary.drop("period_label").withColumn(
        "share_text", format_percent("share_pct", 1)
    )
    return reorder_columns(
        number_summary(types_df, [descending("posts"), "type_label"], "rank_no"),
        types_df.columns,
    )


REPORTS = {
    "post_volume_trend": (volume_trend, "vw_period_summary"),
    "region_mix_by_period": (region_mix, "vw_region_summary"),
    "sentiment_mix_by_period": (sentiment_mix, "vw_sentiment_summary"),
    "source_average_share": (source_ranking, "vw_source_summary"),
    "negative_rate_trend": (negative_trend, "vw_sentiment_summary"),
    "market_sentiment_matrix": (market_matrix, "vw_market_sentiment"),
    "negative_type_breakdown": (type_breakdown, "vw_negative_type"),
}


def write_reports(
    warehouse: Warehouse, *, source: str = OFFICIAL_FORUM, period: str = FOCUS_PERIOD
) -> dict[str, DataFrame]:
    """Overwrite the seven report tables from a single scan of the fact table. Returns the six views by name.

    The stored views are redefined with the same `source` and `period` filters.
    """
    publish(warehouse, TABLES, build_view_definitions(source, period), redefine=True)
    views = build_all_views(
        checkpoint(build_counts_from_star(warehouse)), source=source, period=period
    )

    def build_report(report_name: str) -> DataFrame:
        report_fn, view_name = REPORTS[report_name]
        return report_fn(views[view_name])

    warehouse.replace_all(map_concurrently(warehouse.spark, build_report, REPORTS))
    return views


def run_analysis(
    sheet_df: DataFrame,
    warehouse: Warehouse,
    *,
    source: str = OFFICIAL_FORUM,
    period: str = FOCUS_PERIOD,
) -> dict[str, DataFrame]:
    """Load a posts sheet into the star schema and write the reports. Returns the six views by name."""
    load_star(sheet_df, warehouse)
    return write_reports(warehouse, source=source, period=period)
