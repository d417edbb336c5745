"""The four analytical views of the game catalog.

The builders take `games_df` (one row per game) or `links_df` (one row per game and listed genre). They run
directly on the source feeds; `schema` defines the equivalent views stored with the star schema.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    lit,
    when,
)

from tallyloom.functions.arithmetic import smoothed_ratio
from tallyloom.functions.text import tokens
from tallyloom.operators.aggregates import group_aggregate, avg_exprs
from tallyloom.operators.dimensions import build_token_dimension
from tallyloom.operators.skew import lookup_join
from tallyloom.runtime import stage

LINK_COLUMNS = ("appid", "genre_id", "genre_name", "name")
PLAYTIME_COLUMNS = ("price", "avg_playtime", "median_playtime")
REVIEW_COLUMNS = ("positive_cnt", "negative_cnt", "positive_rate")


def value_score() -> Column:
    """Return minutes played per dollar, adding 1 to the price to avoid division by zero for free games."""
    return smoothed_ratio("avg_playtime", "price")


def build_genre_summary(links_df: DataFrame) -> DataFrame:
    """Return the link count and the unweighted mean playtime, price and positive rate per genre."""
    avg_playtime = avg("avg_playtime").alias("avg_playtime")
    return group_aggregate(
        links_df,
        "genre_name",
        count("*").alias("links"),
        avg_playtime,
        *avg_exprs(["price", "positive_rate"]),
    )


def build_playtime_stats(links_df: DataFrame) -> DataFrame:
    """Return price and playtime per game and genre."""
    return links_df.select(*LINK_COLUMNS, *PLAYTIME_COLUMNS)


def build_review_stats(links_df: DataFrame) -> DataFrame:
    """Return review counts and positive rate per game and genre."""
    return links_df.select(*LINK_COLUMNS, *REVIEW_COLUMNS)


def build_market_opportunity(games_df: DataFrame, index_expr: Column) -> DataFrame:
    """Return each game's price, playtime and positive rate, plus `index_expr` over them (null if not finite)."""
    measures_df = games_df.select("appid", "price", "avg_playtime", "positive_rate")
    value = index_expr.cast("double")
    return measures_df.withColumn(
        "market_opportunity_index", when(F.abs(value) < float("inf"), value)
    )


def build_genre_links(games_df: DataFrame) -> DataFrame:
    """Explode the joined feeds into game-genre links, with `genre_list` and the `genre_id` an initial load assigns."""
    games_df = stage(games_df)
    links_df = games_df.withColumn("genre_list", tokens("genres")).withColumn(
        "genre_name", explode_outer("genre_list")
    )
    return lookup_join(
        links_df,
        build_token_dimension(games_df, "genres", "genre"),
        "genre_name",
        "inner",
    )


def game_genre_stats(games_df: DataFrame) -> DataFrame:
    """Return the playtime and review views joined on game and genre; a genre listed k times yields k * k rows.

    Both views derive from the same game row, so repeating each link once per occurrence of its genre reproduces
    the join result without shuffling either view.
    """
    occurrences = F.filter("genre_list", lambda genre: genre == col("genre_name"))
    exploded_df = build_genre_links(games_df).withColumn(
        "mention", explode(occurrences)
    )
    return exploded_df.select(*LINK_COLUMNS, *PLAYTIME_COLUMNS, *REVIEW_COLUMNS)


def compute_view_totals(views: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals: row count and mean measures per view and genre, using "" where there is no genre."""
    measure_aliases = {
        "price": "avg_price",
        "avg_playtime": "avg_playtime",
        "positive_rate": "avg_positive_rate",
    }
    tagged_dfs = [
        view.withColumnsRenamed(measure_aliases).withColumn("view_name", lit(name))
        for name, view in views.items()
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
        .groupBy("view_name", coalesce("genre_name", lit("")).alias("genre_name"))
        .agg(
            count("*").alias("view_rows"),
            *[avg(name).alias(name) for name in measure_aliases.values()],
        )
    )
