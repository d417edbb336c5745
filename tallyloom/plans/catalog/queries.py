"""Catalog jobs that run on a directory of input tables. Jobs that persist tables write to the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyloom.operators.joins import join_with_suffixes
from tallyloom.plans.catalog import feeds, loading, market, quality, reports, views
from tallyloom.plans.catalog.feeds import (
    ADDITIONS,
    CATALOG,
    FEED_SUFFIXES,
    USAGE,
    explode_genres,
    join_feeds,
)
from tallyloom.plans.catalog.schema import DEFAULT_OPPORTUNITY_INDEX, GameStar
from tallyloom.plans.reviews.documents import PAYLOADS
from tallyloom.runtime import new_scratch_path, clone_session, stage
from tallyloom.sources.files import land_uploads
from tallyloom.sources.tables import InputTable


def _read_feeds(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return CATALOG.read(spark, sf_dir), USAGE.read(spark, sf_dir)


def _create_and_load_star(spark: SparkSession, sf_dir: str) -> GameStar:
    star = GameStar(spark, new_scratch_path(spark, "games"))
    loading.load_star(*_read_feeds(spark, sf_dir), star)
    return star


def matched_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the games present in both feeds with their star schema attributes, without persisting anything."""
    return join_feeds(*_read_feeds(spark, sf_dir))


def catalog_star_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the star schema from the two feeds and return each game with its facts and genres."""
    return loading.read_games_with_genres(_create_and_load_star(spark, sf_dir)).drop(
        "load_no"
    )


def catalog_append_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the star schema, append the catalog additions, and return each game with its load number and genre ids."""
    star = _create_and_load_star(spark, sf_dir)
    loading.append_delivery(
        ADDITIONS.read(spark, sf_dir), USAGE.read(spark, sf_dir), star, load_no=2
    )
    return loading.read_games_with_genres(star).select(
        "appid", "load_no", "name", "price", "avg_playtime", "genre_ids"
    )


def catalog_uploads_to_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the star schema from the providers' uploaded workbooks and return each game with its facts and genres."""
    star = GameStar(spark, new_scratch_path(spark, "games"))

    def ingest_uploads(uploads: InputTable, feed: InputTable) -> DataFrame:
        landing_dir = new_scratch_path(spark, uploads.name)
        land_uploads(uploads.read(spark, sf_dir), "file_bytes", landing_dir)
        return feeds.ingest_feed_workbooks(landing_dir, feed, star.warehouse)

    loading.load_star(
        ingest_uploads(feeds.CATALOG_UPLOADS, CATALOG),
        ingest_uploads(feeds.USAGE_UPLOADS, USAGE),
        star,
    )
    return loading.read_games_with_genres(star).drop("load_no")


def catalog_stored_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the four stored views per genre from a new session, after the initial load and after the append."""
    star = _create_and_load_star(spark, sf_dir)

    def snapshot_view_totals(load_no: int) -> DataFrame:
        reader = GameStar(clone_session(spark, {}), star.warehouse.location)
        return stage(
            views.compute_view_totals(reader.views()).select(
                lit(load_no).alias("load_no"), "*"
            )
        )

    initial_totals = snapshot_view_totals(1)
    loading.append_delivery(
        ADDITIONS.read(spark, sf_dir), USAGE.read(spark, sf_dir), star, load_no=2
    )
    return initial_totals.union(snapshot_view_totals(2))


def catalog_report_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the star schema, write the six reports, and return the row count of each view and report."""
    return reports.run_analysis(
        *_read_feeds(spark, sf_dir), GameStar(spark, new_scratch_path(spark, "games"))
    )


def genre_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean playtime, price and rating per genre."""
    return views.build_genre_summary(explode_genres(matched_games(spark, sf_dir)))


def playtime_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return price and playtime per game and genre."""
    return views.build_playtime_stats(
        views.build_genre_links(matched_games(spark, sf_dir))
    )


def review_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return review counts and rating per game and genre."""
    return views.build_review_stats(
        views.build_genre_links(matched_games(spark, sf_dir))
    )


def game_genre_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the combined playtime and review statistics per game and genre."""
    return views.game_genre_stats(matched_games(spark, sf_dir))


def market_opportunity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each game's price, playtime, rating and opportunity index (rating-weighted playtime per dollar)."""
    return views.build_market_opportunity(
        matched_games(spark, sf_dir), expr(DEFAULT_OPPORTUNITY_INDEX)
    )


def genre_playtime_top15(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 genres with the highest mean playtime."""
    return reports.get_most_played_genres(genre_summary(spark, sf_dir))


def genre_value_top20(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 genres with the lowest price per minute played."""
    return reports.get_best_value_genres(genre_summary(spark, sf_dir))


def genre_rating_bottom15(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 genres with the lowest mean positive rate."""
    return reports.get_worst_rated_genres(genre_summary(spark, sf_dir))


def genre_price_vs_playtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean price and mean playtime per genre."""
    return reports.build_price_vs_playtime(genre_summary(spark, sf_dir))


def genre_playtime_vs_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the mean playtime and mean positive rate per genre."""
    return reports.build_playtime_vs_rating(genre_summary(spark, sf_dir))


def game_value_top20(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 games with the most playtime per dollar, excluding games with null genres."""
    return reports.get_best_value_games(
        matched_games(spark, sf_dir).dropna(subset="genres")
    )


def genre_best_value_games(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 games by value score in each genre."""
    return market.rank_games_by_value_per_genre(matched_games(spark, sf_dir))


def genre_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the correlation of price with playtime, and of playtime with rating, per genre."""
    return market.compute_genre_correlations(matched_games(spark, sf_dir))


def genre_playtime_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate 50th, 90th and 99th percentiles of playtime per genre."""
    return market.estimate_playtime_quantiles(matched_games(spark, sf_dir))


def genre_playtime_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the effect of price and of each genre on playtime, controlling for the other terms."""
    return market.estimate_playtime_effects(matched_games(spark, sf_dir))


def game_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster games into five market segments by price, playtime and rating."""
    return market.segment_games(matched_games(spark, sf_dir))


def feed_join_suffixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the raw feeds on appid (null-safe), adding suffixes to overlapping column names."""
    return join_with_suffixes(
        *_read_feeds(spark, sf_dir), "appid", suffixes=FEED_SUFFIXES, match_nulls=True
    )


def feed_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the two feeds, flagging missing games and name or price mismatches."""
    return quality.reconcile_feeds(*_read_feeds(spark, sf_dir))


def feed_key_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all appid key violations, within each feed and between the catalog and its additions."""
    catalog, usage = _read_feeds(spark, sf_dir)
    return quality.find_key_violations(catalog, ADDITIONS.read(spark, sf_dir), usage)


def game_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the usage rows and review payloads for each appid that is missing from the catalog."""
    child_tables = {
        table.name: table.read(spark, sf_dir) for table in (USAGE, PAYLOADS)
    }
    return quality.find_orphan_keys(CATALOG.read(spark, sf_dir), child_tables)
