"""Breakdowns of negative posts by region, source and type, built on the post counts from `views`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, grouping, lag, lit, when

from tallyloom.functions.arithmetic import percent
from tallyloom.functions.text import empty_to_null
from tallyloom.operators.aggregates import group_aggregate
from tallyloom.operators.ordering import descending, rank_top_n_per_group
from tallyloom.plans.feedback.posts import FOCUS_PERIOD, NEGATIVE
from tallyloom.plans.feedback.reports import MARKET_HEADERS, add_period_number
from tallyloom.plans.feedback.star import STAR_TABLES
from tallyloom.plans.feedback.views import (
    is_negative,
    count_posts_where,
    compute_shares,
)
from tallyloom.runtime import checkpoint
from tallyloom.sources.warehouse import Warehouse

GROUPING_COLUMN_CODES = {"period_label": "p", "region_label": "r", "source_label": "s"}

# Use a scalar subquery instead of a join so the period_id filter is pushed down to the fact table scan.
POSTS_BY_SENTIMENT_SQL = """
SELECT f.post_id, r.region_name, s.source_name, t.type_name, x.title, x.url
FROM fact_user_feedback f
JOIN raw_post x ON x.post_id = f.post_id
LEFT JOIN d_region r ON r.region_id = f.region_id
LEFT JOIN d_source s ON s.source_id = f.source_id
LEFT JOIN d_type t ON t.type_id = f.type_id
WHERE f.period_id = (SELECT period_id FROM d_period WHERE period_name = :period) AND f.sentiment_id = :sentiment
"""


def query_negative_posts(warehouse: Warehouse, period: str = FOCUS_PERIOD) -> DataFrame:
    """Query the stored star schema with SQL for one period's negative posts."""
    return warehouse.sql(
        POSTS_BY_SENTIMENT_SQL, STAR_TABLES, {"period": period, "sentiment": NEGATIVE}
    )


def sentiment_count_aggregates() -> list[Column]:
    """Return the `posts`, `labelled_posts` and `negative_posts` aggregate expressions over post counts."""
    return [
        F.sum("posts").alias("posts"),
        count_posts_where(col("sentiment_name").isNotNull()).alias("labelled_posts"),
        count_posts_where(is_negative()).alias("negative_posts"),
    ]


def previous_period_share(item_col: str) -> Column:
    """Return the item's `share_pct` in the previous period: 0 if it has no row there, null in the first period."""
    window = Window.partitionBy(item_col).orderBy("period_no")
    is_consecutive = lag("period_no").over(window) == col("period_no") - 1
    return when(is_consecutive, lag("share_pct").over(window)).when(
        col("period_no") > 1, 0.0
    )


def compute_region_gap(counts_df: DataFrame) -> DataFrame:
    """Compute domestic and overseas negative rates per period across all sources, and the gap in percentage points."""
    labelled_df = counts_df.filter(
        col("sentiment_name").isNotNull() & col("region_label").isin(*MARKET_HEADERS)
    )
    market_filters = {
        market: col("region_label") == region
        for region, market in MARKET_HEADERS.items()
    }
    count_exprs = [
        count_posts_where(in_market).alias(f"{market}_posts")
        for market, in_market in market_filters.items()
    ]
    rate_exprs = [
        percent(
            count_posts_where(in_market & is_negative()), count_posts_where(in_market)
        ).alias(f"{market}_negative_pct")
        for market, in_market in market_filters.items()
    ]
    gap = col("domestic_negative_pct") - col("overseas_negative_pct")
    return add_period_number(
        group_aggregate(
            labelled_df, "period_label", *count_exprs, *rate_exprs
        ).withColumn("gap_points", gap)
    )


def get_top_complaint_types(counts_df: DataFrame, leaders: int = 3) -> DataFrame:
    """Return the top `leaders` complaint types per period, with each type's share in the previous period."""
    shares_df = checkpoint(
        compute_shares(counts_df.filter(is_negative()), ["period_label"], "type_label")
    )
    numbered_df = shares_df.join(
        add_period_number(shares_df.select("period_label").distinct()), "period_label"
    )
    with_previous_df = numbered_df.withColumn(
        "previous_share_pct", previous_period_share("type_label")
    )
    return rank_top_n_per_group(
        with_previous_df, "period_label", [descending("posts"), "type_label"], leaders
    ).select(
        "period_label",
        "period_no",
        "rank_no",
        "type_label",
        "posts",
        "share_pct",
        "previous_share_pct",
    )


def compute_subtotals(counts_df: DataFrame) -> DataFrame:
    """Cube post counts and negative rates by period, region and source; `grouped_by` identifies the grouping set.

    `negative_weight_pct` is the row's share of all negative posts. The input is pre-aggregated to the finest
    grain, so the cube's eightfold row expansion applies to those totals rather than to individual posts.
    """
    preaggregated_df = checkpoint(
        counts_df.groupBy(*GROUPING_COLUMN_CODES).agg(*sentiment_count_aggregates())
    )
    measures = ["posts", "labelled_posts", "negative_posts"]
    grouping_codes = [
        when(grouping(col_name) == 0, code)
        for col_name, code in GROUPING_COLUMN_CODES.items()
    ]
    cube_df = preaggregated_df.cube(*GROUPING_COLUMN_CODES).agg(
        concat_ws("", *grouping_codes).alias("letters"),
        *[F.sum(name).alias(name) for name in measures],
    )
    return cube_df.select(
        coalesce(empty_to_null("letters"), lit("all")).alias("grouped_by"),
        *GROUPING_COLUMN_CODES,
        *measures,
        percent("negative_posts", "labelled_posts").alias("negative_pct"),
        percent(
            "negative_posts", preaggregated_df.agg(F.sum("negative_posts")).scalar()
        ).alias("negative_weight_pct"),
    )
