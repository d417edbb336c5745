"""Six summary views of posts by period.

Each view aggregates a post counts DataFrame with the four label columns, `sentiment_name` and a `posts` count.
The counts are built from either the flat posts table or the stored star schema.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyloom.functions.arithmetic import percent
from tallyloom.operators.aggregates import group_aggregate
from tallyloom.operators.edits import recode
from tallyloom.plans.feedback.posts import (
    FOCUS_PERIOD,
    NEGATIVE,
    OFFICIAL_FORUM,
    SENTIMENT_NAMES,
    sentiment_id,
)
from tallyloom.plans.feedback.schema import FACT, DIMENSIONS, build_view_definitions
from tallyloom.plans.feedback.star import LABEL_COLUMNS, join_dimension_names
from tallyloom.sources.catalog_tables import open_database, qualified_name
from tallyloom.sources.warehouse import Warehouse


def build_counts_from_posts(posts: DataFrame) -> DataFrame:
    """Assign each post a count of 1 without pre-aggregating, so each view reads and groups only the columns it needs."""
    sentiment = recode(sentiment_id(), SENTIMENT_NAMES).alias("sentiment_name")
    return posts.select(*LABEL_COLUMNS.values(), sentiment, lit(1).alias("posts"))


def build_counts_from_star(warehouse: Warehouse) -> DataFrame:
    """Count posts per combination of dimension IDs. Names are joined after aggregation, never to the full fact table."""
    counts = (
        warehouse.read(FACT)
        .groupBy(*[f"{role}_id" for role in DIMENSIONS])
        .agg(count("*").alias("posts"))
    )
    label_columns = [
        col(f"{role}_name").alias(label) for role, label in LABEL_COLUMNS.items()
    ]
    return join_dimension_names(counts, warehouse).select(
        *label_columns, "sentiment_name", "posts"
    )


def is_negative() -> Column:
    """Return a predicate that matches post count rows with negative sentiment."""
    return col("sentiment_name") == SENTIMENT_NAMES[NEGATIVE]


def count_posts_where(condition: Column) -> Column:
    """Return an aggregate expression that sums `posts` over the rows matching `condition`."""
    return F.sum(when(condition, col("posts")).otherwise(0))


def compute_shares(
    counts: DataFrame, partition_by: list[str], item_column: str
) -> DataFrame:
    """Compute each item's post count and percentage of its `partition_by` group, excluding rows with a null grouping key."""
    grouped = group_aggregate(
        counts, [*partition_by, item_column], F.sum("posts").alias("posts")
    )
    return grouped.withColumn(
        "share_pct",
        percent("posts", F.sum("posts").over(Window.partitionBy(*partition_by))),
    )


def build_period_summary(counts: DataFrame) -> DataFrame:
    """Count posts per period."""
    return group_aggregate(counts, "period_label", F.sum("posts").alias("posts"))


def build_region_summary(counts: DataFrame) -> DataFrame:
    """Compute each region's share of posts per period."""
    return compute_shares(counts, ["period_label"], "region_label")


def build_sentiment_summary(counts: DataFrame) -> DataFrame:
    """Compute each sentiment's share of labelled posts per period."""
    return compute_shares(counts, ["period_label"], "sentiment_name")


def build_source_summary(counts: DataFrame) -> DataFrame:
    """Compute each source site's share of posts per period."""
    return compute_shares(counts, ["period_label"], "source_label")


def market_sentiment(counts: DataFrame, source: str = OFFICIAL_FORUM) -> DataFrame:
    """Compute each sentiment's share of labelled posts per period and region for the given source site."""
    return compute_shares(
        counts.filter(col("source_label") == source),
        ["period_label", "region_label"],
        "sentiment_name",
    )


def build_negative_type_summary(
    counts: DataFrame, period: str = FOCUS_PERIOD
) -> DataFrame:
    """Compute each type's share of negative posts in the given period."""
    return compute_shares(
        counts.filter(is_negative() & (col("period_label") == period)),
        ["period_label"],
        "type_label",
    )


def build_all_views(
    counts: DataFrame, *, source: str = OFFICIAL_FORUM, period: str = FOCUS_PERIOD
) -> dict[str, DataFrame]:
    """Build all six views from the same post counts, keyed by view name."""
    return {
        "vw_period_summary": build_period_summary(counts),
        "vw_region_summary": build_region_summary(counts),
        "vw_sentiment_summary": build_sentiment_summary(counts),
        "vw_source_summary": build_source_summary(counts),
        "vw_market_sentiment": market_sentiment(counts, source),
        "vw_negative_type": build_negative_type_summary(counts, period),
    }


def read_stored_views(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Read the six views stored with the star schema at `location`, keyed by view name."""
    database = open_database(spark, location)
    return {
        name: spark.table(qualified_name(database, name))
        for name in build_view_definitions()
    }


def union_views(views: Mapping[str, DataFrame]) -> DataFrame:
    """Union the views in long format, mapping each view's last label column to `item` and the previous one to `market`."""

    def align_schema(name: str, view: DataFrame) -> DataFrame:
        label_columns = [
            col(column)
            for column in view.columns
            if column not in ("period_label", "posts", "share_pct")
        ]
        *_, market, item = [lit(""), lit(""), *label_columns]
        share = col("share_pct") if label_columns else lit(100.0)
        return view.select(lit(name), "period_label", market, item, "posts", share)

    unioned = reduce(
        DataFrame.union, [align_schema(name, view) for name, view in views.items()]
    )
    return unioned.toDF(
        "view_name", "period_label", "market", "item", "posts", "share_pct"
    )
