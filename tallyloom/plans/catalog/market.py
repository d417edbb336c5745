"""Market analysis: value rankings per genre, correlations, playtime quantiles, regression effects and segmentation.

All functions take the joined feeds and count a game once per distinct genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exp,
    ln,
    log1p,
)

from tallyloom.functions.text import tokens
from tallyloom.learning.ridge import fit_tag_model
from tallyloom.learning.segments import assign_segments
from tallyloom.operators.missing import drop_missing_rows
from tallyloom.operators.ordering import descending, rank_top_n_per_group
from tallyloom.operators.statistics import approximate_quantiles, pearson_correlation
from tallyloom.plans.catalog.feeds import explode_genres
from tallyloom.plans.catalog.views import value_score
from tallyloom.runtime import checkpoint
from tallyloom.sources.tables import table_from_values


def rank_games_by_value_per_genre(games: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` games by value score in each genre, breaking ties by lowest appid."""
    scored = drop_missing_rows(
        games.withColumn("value_score", value_score()), "value_score"
    )
    order_by = [descending("value_score"), "appid"]
    top_games = rank_top_n_per_group(
        explode_genres(scored, distinct=True), "genre_name", order_by, n
    )
    return top_games.select("genre_name", "rank_no", "appid", "name", "value_score")


def compute_genre_correlations(games: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of price with playtime, and of playtime with rating, per genre."""
    return (
        explode_genres(games, distinct=True)
        .groupBy("genre_name")
        .agg(
            count("*").alias("games"),
            pearson_correlation("price", "avg_playtime").alias("price_playtime_corr"),
            pearson_correlation("avg_playtime", "positive_rate").alias(
                "playtime_rating_corr"
            ),
        )
    )


def estimate_playtime_quantiles(
    games: DataFrame,
    percentiles: tuple[int, ...] = (50, 90, 99),
    rank_error: float = 0.005,
) -> DataFrame:
    """Estimate playtime percentiles per genre, which are more robust to outliers than the mean."""
    exploded = explode_genres(drop_missing_rows(games, "avg_playtime"), distinct=True)
    quantiles = approximate_quantiles(
        exploded, "avg_playtime", percentiles, rank_error=rank_error, by="genre_name"
    )
    return quantiles.select(
        "genre_name", "pct", col("value_count").alias("games"), "estimate"
    )


def estimate_playtime_effects(games: DataFrame) -> DataFrame:
    """Estimate each genre's multiplicative effect on playtime, all else equal, plus the price and intercept factors.

    Fits a ridge regression of ln(playtime) on ln(price + 1) and the genres, using games with positive playtime and
    a non-negative price.
    """
    training_df = games.filter((col("avg_playtime") > 0) & (col("price") >= 0)).select(
        ln("avg_playtime").alias("log_playtime"),
        log1p("price").alias("log_price"),
        coalesce(array_distinct(tokens("genres")), array()).alias("genres"),
    )
    model = fit_tag_model(
        checkpoint(training_df), "log_playtime", "log_price", "genres"
    )
    terms = [
        ("base", "", model.rows, model.base),
        ("price", "", model.rows, model.slope),
    ]
    terms += [
        ("genre", genre, model.tag_rows[genre], effect)
        for genre, effect in model.tag_effects.items()
    ]
    schema = "term string, genre_name string, games bigint, coefficient double"
    effects = table_from_values(games.sparkSession, terms, schema)
    return effects.withColumn("factor", exp("coefficient")).drop("coefficient")


def segment_games(games: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster games by price, playtime and rating. Price and playtime are long-tailed, so they are log-transformed."""
    valid_df = games.filter(
        (col("price") >= 0)
        & (col("avg_playtime") >= 0)
        & col("positive_rate").isNotNull()
    )
    features = valid_df.select(
        "appid",
        log1p("price").alias("log_price"),
        log1p("avg_playtime").alias("log_playtime"),
        "positive_rate",
    )
    return assign_segments(checkpoint(features), features.columns[1:], num_segments)
