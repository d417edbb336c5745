"""Recipes for summary statistics, grouped aggregations, pivots and shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import aggregates, charts, pivots, statistics
from tallyloom.operators.columns import numeric_columns
from tallyloom.plans.catalog.feeds import CATALOG, USAGE
from tallyloom.plans.feedback.posts import POSTS
from tallyloom.plans.roster.tables import ORDER, ROSTER


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact summary statistics for the usage feed's measures."""
    usage = USAGE.read(spark, sf_dir)
    return statistics.describe_numeric(
        usage, numeric_columns(usage, exclude=["row_no", "appid"])
    )


def profile_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the data type, non-null count and distinct count of each catalog column."""
    return statistics.profile_columns(CATALOG.read(spark, sf_dir))


def table_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the roster's row and column counts."""
    return statistics.get_table_shape(ROSTER.read(spark, sf_dir))


def column_aggregates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the min, max, mean, sum and count of the height column."""
    return aggregates.column_aggregates(ROSTER.read(spark, sf_dir), "height")


def distinct_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct schools, including null, in order of first appearance."""
    return aggregates.distinct_values(ROSTER.read(spark, sf_dir), "school", ORDER)


def count_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the distinct schools in the roster."""
    return aggregates.count_distinct(ROSTER.read(spark, sf_dir), "school")


def group_mean_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean of every numeric column per grade."""
    return aggregates.group_mean(ROSTER.read(spark, sf_dir).drop(ORDER), "grade")


def group_mean_selected(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute mean points, rebounds and blocks per school."""
    return aggregates.group_mean(
        ROSTER.read(spark, sf_dir), "school", ["points", "rebounds", "blocks"]
    )


def group_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum every numeric column per school and grade."""
    return aggregates.group_sum(
        ROSTER.read(spark, sf_dir).drop(ORDER), ["school", "grade"]
    )


def group_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count applicants per school."""
    return aggregates.group_size(
        ROSTER.read(spark, sf_dir), "school", name="applicants"
    )


def group_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count non-null `applicant_name` and `blocks` values per school."""
    return aggregates.group_count(
        ROSTER.read(spark, sf_dir), "school", ["applicant_name", "blocks"]
    )


def group_value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each court position per school."""
    return aggregates.group_value_counts(
        ROSTER.read(spark, sf_dir), "school", "court_position"
    )


def share_within_group(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each post type's share of a site's posts, excluding posts with a null type."""
    return aggregates.group_value_counts(
        POSTS.read(spark, sf_dir), "source_label", "type_label"
    ).drop("rank_no")


def dedupe_keep_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the catalog by appid, keeping the first row."""
    return aggregates.keep_first(CATALOG.read(spark, sf_dir), "appid", "row_no")


def pivot_strict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot applicant counts to one row per school and one column per grade."""
    counts = aggregates.group_size(ROSTER.read(spark, sf_dir), ["school", "grade"])
    headers = pivots.infer_pivot_headers(counts, "school", "grade", prefix="grade_")
    return pivots.pivot_strict(counts, "school", "grade", "row_count", headers)


def pivot_mean_multi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot mean height to one row per school and one column per observed combination of position and grade."""
    roster = ROSTER.read(spark, sf_dir)
    pivot_columns = ["court_position", "grade"]
    headers = pivots.disambiguate_headers(
        pivots.infer_pivot_headers(roster, "school", pivot_columns)
    )
    return pivots.pivot_mean(roster, "school", pivot_columns, "height", headers)


def share_of_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each site's percentage of all posts with a non-null site."""
    post_counts = aggregates.group_size(
        POSTS.read(spark, sf_dir), "source_label", name="posts"
    )
    return charts.share_of_total(post_counts, "posts")


def share_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the labels for a pie chart of posts by site."""
    return charts.add_share_labels(share_of_total(spark, sf_dir))


def min_max_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Min-max scale applicant heights to the range [0, 1]."""
    return charts.min_max_scale(
        ROSTER.read(spark, sf_dir).select(ORDER, "height"), "height", "scaled_height"
    )
