"""Recipes for selecting columns and filtering rows, mostly on the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions.predicates import is_in
from tallyloom.operators import columns, filters, numbering, slicing
from tallyloom.plans.feedback.posts import HEADER_KEYWORDS, POSTS
from tallyloom.plans.roster.queries import HOST_SCHOOL, TALL_CM
from tallyloom.plans.roster.tables import KEY, LABEL, ORDER, ROSTER


def select_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each applicant's name and height."""
    return columns.select_columns(
        ROSTER.read(spark, sf_dir), [*KEY, "applicant_name", "height"]
    )


def select_column_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the roster's first, third and second-to-last non-key columns."""
    return columns.select_column_positions(
        ROSTER.read(spark, sf_dir), [0, 2, -2], key=KEY
    )


def select_column_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the roster columns from `rebounds` through `blocks`."""
    return columns.select_column_range(
        ROSTER.read(spark, sf_dir), "rebounds", "blocks", key=KEY
    )


def select_by_keyword(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the post title and URL columns by matching keywords against the column names."""
    keywords_by_column = {
        "title": HEADER_KEYWORDS["post_title"],
        "url": HEADER_KEYWORDS["post_url"],
    }
    return columns.select_by_keyword(
        POSTS.read(spark, sf_dir), keywords_by_column, key="row_no"
    )


def drop_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop the `points`, `rebounds` and `steals` columns from the roster."""
    return columns.drop_columns(
        ROSTER.read(spark, sf_dir), ["points", "rebounds", "steals"]
    )


def reorder_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reorder the roster columns so that `grade` comes first."""
    return columns.reorder_columns(ROSTER.read(spark, sf_dir), "grade")


def rename_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rename the roster's `applicant_name` column to `name` and `court_position` to `role`."""
    return columns.rename_columns(
        ROSTER.read(spark, sf_dir), {"applicant_name": "name", "court_position": "role"}
    )


def constant_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prepare the roster for blind review by setting `school` to null and initialising `outcome` to `Fail`."""
    masked_roster = columns.with_constant_column(
        ROSTER.read(spark, sf_dir), "school", None
    )
    return columns.with_constant_column(masked_roster, "outcome", "Fail")


def set_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use the applicant name as the roster's row key."""
    return columns.set_key(
        ROSTER.read(spark, sf_dir), "applicant_name", name="row_label"
    )


def reset_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the roster's applicant labels with a zero-based sequential index."""
    return numbering.reset_key(ROSTER.read(spark, sf_dir), ORDER, drop=LABEL)


def lookup_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the rebounds and steals of applicants 5, 1 and 2, in that order."""
    roster = ROSTER.read(spark, sf_dir).select(*KEY, "rebounds", "steals")
    return slicing.lookup_by_key(roster, LABEL, ["5번", "1번", "2번"])


def slice_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Slice the roster from applicant 2 through 10 in row order, even though `10번` sorts first lexicographically."""
    return slicing.slice_by_key(
        ROSTER.read(spark, sf_dir), LABEL, "2번", "10번", order=ORDER
    )


def take_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first, fifth and last rows of the roster."""
    return slicing.take_positions(ROSTER.read(spark, sf_dir), ORDER, [0, 4, -1])


def slice_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Slice the roster from the fourth row onwards."""
    return slicing.take_positions(ROSTER.read(spark, sf_dir), ORDER, slice(3, None))


def predicate_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a boolean `is_tall` column that flags applicants whose height is at least `TALL_CM`."""
    heights = ROSTER.read(spark, sf_dir).select(*KEY, "height")
    return filters.with_predicate_column(heights, "is_tall", col("height") >= TALL_CM)


def filter_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the name, points and assists of applicants whose height is at least `TALL_CM`."""
    output_columns = [*KEY, "applicant_name", "points", "assists"]
    return filters.filter_rows(
        ROSTER.read(spark, sf_dir), col("height") >= TALL_CM, output_columns
    )


def filter_not(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return applicants whose height is below `TALL_CM` or null."""
    return filters.filter_not(ROSTER.read(spark, sf_dir), col("height") >= TALL_CM)


def filter_and_or(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return host school applicants with a height of at least `TALL_CM` or at least 7 assists."""
    meets_height_or_assists = (col("height") >= TALL_CM) | (col("assists") >= 7)
    return filters.filter_rows(
        ROSTER.read(spark, sf_dir),
        (col("school") == HOST_SCHOOL) & meets_height_or_assists,
    )


def filter_in(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return power forwards and centres, matching the court position case-insensitively."""
    return filters.filter_rows(
        ROSTER.read(spark, sf_dir),
        is_in("court_position", ["PF", "C"], ignore_case=True),
    )


def select_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return applicants from the host school."""
    return filters.select_group(ROSTER.read(spark, sf_dir), {"school": HOST_SCHOOL})
