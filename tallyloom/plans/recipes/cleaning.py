"""Recipes for handling missing values and updating data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators import edits, missing
from tallyloom.operators.constraints import deduplicate_by_key
from tallyloom.plans.catalog.feeds import ADDITIONS, CATALOG, USAGE
from tallyloom.plans.feedback.posts import POSTS, SENTIMENT_CODES
from tallyloom.plans.roster.queries import BEING_CHECKED, NO_VALUE
from tallyloom.plans.roster.tables import KEY, ROSTER


def fill_missing_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill all missing values in the posts with a placeholder."""
    return missing.fill_missing_all(POSTS.read(spark, sf_dir), NO_VALUE, key="row_no")


def fill_missing_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill missing `blocks` values in the roster with the `BEING_CHECKED` placeholder."""
    return missing.fill_missing(ROSTER.read(spark, sf_dir), {"blocks": BEING_CHECKED})


def fill_from_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive each usage row's typical playtime from the median, falling back to the mean when it is missing."""
    usage = USAGE.read(spark, sf_dir).select(
        "row_no", "appid", "median_forever", "average_forever"
    )
    return missing.fill_from_column(
        usage, "median_forever", "average_forever", name="typical_playtime"
    )


def drop_missing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop catalog rows that contain any missing value."""
    return missing.drop_missing_rows(CATALOG.read(spark, sf_dir))


def drop_columns_any_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop roster columns that contain any missing value."""
    return missing.drop_missing_columns(ROSTER.read(spark, sf_dir), how="any", key=KEY)


def drop_columns_all_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop roster columns in which all values are missing."""
    return missing.drop_missing_columns(ROSTER.read(spark, sf_dir), how="all", key=KEY)


def replace_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the guard positions `PG` and `SG` with `G` in the roster."""
    return edits.replace_values(
        ROSTER.read(spark, sf_dir), "court_position", {"PG": "G", "SG": "G"}
    )


def recode_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each post's manually assigned flag to a sentiment ID."""
    flags = POSTS.read(spark, sf_dir).select("row_no", "negative_flag")
    return edits.recode_values(
        flags, "negative_flag", SENTIMENT_CODES, name="sentiment_id"
    )


def update_where(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set negative catalog prices, which are sentinel values, to null."""
    return edits.update_where(
        CATALOG.read(spark, sf_dir), col("price") < 0, {"price": None}
    )


def update_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update catalog names and prices with the values available in the usage feed, matching on `appid`."""
    updates = deduplicate_by_key(USAGE.read(spark, sf_dir), "appid", "row_no").select(
        "appid", "game_name", "price"
    )
    return edits.update_by_key(CATALOG.read(spark, sf_dir), updates, "appid")


def upsert_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the additions feed into the catalog on `appid`."""
    return edits.upsert_rows(
        CATALOG.read(spark, sf_dir), ADDITIONS.read(spark, sf_dir), "appid"
    )
