"""The six standard genre and game reports, and the pipeline that writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyloom.functions.arithmetic import (
    min_max_normalize,
    stable_sort_key,
    smoothed_ratio,
)
from tallyloom.functions.formats import format_fixed
from tallyloom.functions.text import concat
from tallyloom.operators.ordering import bottom_k, top_k
from tallyloom.plans.catalog.loading import load_star
from tallyloom.plans.catalog.schema import GameStar, count_table_rows
from tallyloom.plans.catalog.views import value_score
from tallyloom.runtime import checkpoint

# Separator between rank and name in a chart label; 위 is Korean for "place", as in "1st place".
RANK_LABEL_SEPARATOR = "위 | "


def get_most_played_genres(summary: DataFrame, n: int = 15) -> DataFrame:
    """Return the `n` genres with the highest mean playtime."""
    return top_k(
        summary.select("genre_name", "avg_playtime"),
        "avg_playtime",
        n,
        ties="genre_name",
    )


def get_best_value_genres(summary: DataFrame, n: int = 20) -> DataFrame:
    """Return the `n` genres with the lowest price per minute played."""
    price_per_minute = smoothed_ratio("avg_price", "avg_playtime").alias(
        "price_time_gap"
    )
    genres = summary.select("genre_name", "avg_price", "avg_playtime", price_per_minute)
    return bottom_k(genres, stable_sort_key("price_time_gap"), n, ties="genre_name")


def get_worst_rated_genres(summary: DataFrame, n: int = 15) -> DataFrame:
    """Return the `n` genres with the lowest mean positive rate."""
    genres = summary.select("genre_name", "avg_positive_rate")
    return bottom_k(genres, stable_sort_key("avg_positive_rate"), n, ties="genre_name")


def build_price_vs_playtime(summary: DataFrame) -> DataFrame:
    """Return scatter plot data of mean price against mean playtime, one row per genre."""
    return summary.select("genre_name", "avg_price", "avg_playtime")


def build_playtime_vs_rating(summary: DataFrame) -> DataFrame:
    """Return scatter plot data of mean playtime against mean positive rate, one row per genre."""
    return summary.select("genre_name", "avg_playtime", "avg_positive_rate")


def get_best_value_games(games: DataFrame, n: int = 20) -> DataFrame:
    """Return the top `n` games by playtime per dollar, with chart labels and scores min-max scaled over those games."""
    top_games = top_k(
        games.select("appid", "name", value_score().alias("value_score")),
        "value_score",
        n,
        ties="appid",
    )
    global_window = Window.partitionBy()
    min_score = F.min("value_score").over(global_window)
    max_score = F.max("value_score").over(global_window)
    return top_games.select(
        "rank_no",
        "appid",
        "name",
        concat(col("rank_no"), RANK_LABEL_SEPARATOR, col("name")).alias("rank_label"),
        "value_score",
        min_max_normalize("value_score", min_score, max_score).alias("scaled_score"),
        format_fixed("value_score").alias("score_text"),
    )


def write_reports(star: GameStar, index_expr: str | None = None) -> DataFrame:
    """Overwrite the six report tables and return row counts for them and for the four stored views.

    If given, `index_expr` (SQL over price, avg_playtime and positive_rate) redefines the opportunity view's index.
    """
    views = star.views(index_expr)
    summary = checkpoint(views["view_genre_summary"])
    games, playtimes, bridge = map(
        star.warehouse.read, ["dim_game", "fact_playtime", "bridge_game_genre"]
    )
    games_with_genres = games.join(playtimes, "appid").join(
        bridge.select("appid").distinct(), "appid", "left_semi"
    )
    reports = star.warehouse.replace_all(
        {
            "genre_playtime_top15": get_most_played_genres(summary),
            "genre_price_vs_playtime": build_price_vs_playtime(summary),
            "genre_value_top20": get_best_value_genres(summary),
            "genre_rating_bottom15": get_worst_rated_genres(summary),
            "genre_playtime_vs_rating": build_playtime_vs_rating(summary),
            "game_value_top20": get_best_value_games(games_with_genres),
        }
    )
    return count_table_rows(views | {"view_genre_summary": summary} | reports)


def run_analysis(
    catalog: DataFrame, usage: DataFrame, star: GameStar, index_expr: str | None = None
) -> DataFrame:
    """Load the star schema from the two feeds and write its reports; see `write_reports`."""
    load_star(catalog, usage, star)
    return write_reports(star, index_expr)
