"""Recipes for joining tables, normalising them into dimensions and validating key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import constraints, dimensions, joins
from tallyloom.operators.aggregates import group_size
from tallyloom.operators.numbering import number_rows
from tallyloom.plans.catalog import views
from tallyloom.plans.catalog.feeds import ADDITIONS, CATALOG, FEED_SUFFIXES, USAGE
from tallyloom.plans.catalog.queries import matched_games
from tallyloom.plans.feedback.posts import POSTS
from tallyloom.plans.feedback.star import FIRST_POST_ID
from tallyloom.plans.reviews.documents import PAYLOADS
from tallyloom.plans.roster.tables import GRADE_LIST, LABEL, ORDER, ROSTER
from tallyloom.runtime import checkpoint


def inner_join_suffixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Inner join the additions feed to the usage feed using SQL equality, so null join keys never match."""
    feeds = ADDITIONS.read(spark, sf_dir), USAGE.read(spark, sf_dir)
    return joins.join_with_suffixes(*feeds, "appid", suffixes=FEED_SUFFIXES)


def left_join_composite(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join the playtime view to the review view on a composite key of `appid`, genre ID and genre name."""
    genre_links = views.build_genre_links(matched_games(spark, sf_dir))
    join_keys = ["appid", "genre_id", "genre_name"]
    return joins.join_with_suffixes(
        views.build_playtime_stats(genre_links),
        views.build_review_stats(genre_links),
        join_keys,
        "left",
    )


def left_join_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each review fetch with the game name and price from every matching catalog row."""
    fetches = PAYLOADS.read(spark, sf_dir).select("appid", "fetch_id")
    games = CATALOG.read(spark, sf_dir).select("appid", "game_name", "price")
    return joins.join_with_suffixes(fetches, games, "appid", "left")


def anti_join_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows of the additions feed whose `appid` is not in the catalog."""
    return joins.drop_keys(
        ADDITIONS.read(spark, sf_dir), CATALOG.read(spark, sf_dir), "appid"
    )


def attach_by_position(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join next season's grades to the full roster by row position."""
    roster = ROSTER.read(spark, sf_dir)
    grades = GRADE_LIST.read(spark, sf_dir)
    return joins.attach_by_position(roster, ORDER, grades, ORDER, "new_grade")


def reindex_by_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the review fetch count for each catalog row, flagging games with no fetches."""
    fetch_counts = checkpoint(
        group_size(PAYLOADS.read(spark, sf_dir), "appid", name="fetches")
    )
    return joins.reindex_by_keys(
        fetch_counts, CATALOG.read(spark, sf_dir).select("row_no", "appid"), "appid"
    )


def build_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the school dimension, assigning IDs in lexicographic order."""
    return dimensions.build_dimension(ROSTER.read(spark, sf_dir), "school", "school")


def dimension_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the dimension ID of each applicant's school."""
    schools = ROSTER.read(spark, sf_dir).select(ORDER, "school")
    return dimensions.lookup_dimension_id(
        schools, "school", build_dimension(spark, sf_dir)
    )


def build_token_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the genre dimension from the catalog's genre lists, assigning IDs in lexicographic order."""
    return dimensions.build_token_dimension(
        CATALOG.read(spark, sf_dir), "genres", "genre"
    )


def build_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the bridge table that maps catalog rows to genre IDs."""
    genre_dimension = build_token_dimension(spark, sf_dir)
    return dimensions.build_bridge(
        CATALOG.read(spark, sf_dir), ["row_no", "appid"], "genres", genre_dimension
    )


def check_unique_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report missing or duplicate applicant labels."""
    return constraints.check_unique_key(ROSTER.read(spark, sf_dir), LABEL, ORDER)


def check_foreign_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report catalog games with no matching `appid` in the usage feed."""
    return constraints.check_foreign_key(
        CATALOG.read(spark, sf_dir), USAGE.read(spark, sf_dir), "appid"
    )


def split_text_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split post titles and URLs into a separate text table keyed by a generated `post_id`."""
    posts = number_rows(
        POSTS.read(spark, sf_dir), "row_no", "post_id", start=FIRST_POST_ID
    )
    _, texts = dimensions.split_text_table(posts, "post_id", ["post_title", "post_url"])
    return texts
