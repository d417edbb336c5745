"""Recipes for sorting, numbering and ranking rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators import aggregates, numbering, ordering
from tallyloom.operators.ordering import descending
from tallyloom.plans.catalog.feeds import USAGE
from tallyloom.plans.feedback.posts import POSTS
from tallyloom.plans.roster.corrections import with_total
from tallyloom.plans.roster.tables import KEY, LABEL, ORDER, ROSTER


def row_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign consecutive IDs to the posts in source row order, starting at 1."""
    posts = POSTS.read(spark, sf_dir).select("row_no", "post_url")
    return numbering.number_rows(posts, "row_no", "feedback_id", start=1)


def rank_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the top 20 applicants by total score, breaking ties by height descending and then row order."""
    totals = with_total(ROSTER.read(spark, sf_dir)).select(*KEY, "height", "total")
    return ordering.rank_top_n(
        totals, [descending("total"), descending("height"), ORDER], 20
    )


def ordered_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each post's period as an integer category, numbered in order of first appearance."""
    periods = POSTS.read(spark, sf_dir).select("row_no", "period_label")
    return aggregates.encode_categories(periods, "period_label", "row_no")


def sort_single(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the roster by height descending."""
    return ordering.sort_rows(ROSTER.read(spark, sf_dir), [descending("height"), ORDER])


def sort_multi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the roster by rebounds ascending, then points descending."""
    return ordering.sort_rows(
        ROSTER.read(spark, sf_dir), ["rebounds", descending("points"), ORDER]
    )


def sort_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort the roster lexicographically by applicant label."""
    return ordering.sort_rows(ROSTER.read(spark, sf_dir), [LABEL, ORDER])


def sort_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count posts per period and sort the periods in calendar order."""
    period_counts = aggregates.group_size(
        POSTS.read(spark, sf_dir), "period_label", name="posts"
    )
    return ordering.sort_by_period(period_counts, "period_label")


def head_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five rows of the roster."""
    return ordering.head_rows(ROSTER.read(spark, sf_dir), ORDER)


def tail_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last five rows of the roster."""
    return ordering.tail_rows(ROSTER.read(spark, sf_dir), ORDER)


def top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 usage rows with the highest mean playtime."""
    return ordering.top_k(
        USAGE.read(spark, sf_dir), "average_forever", 15, ties="row_no"
    )


def bottom_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 applicants with the fewest points."""
    return ordering.bottom_k(ROSTER.read(spark, sf_dir), "points", 15, ties=ORDER)
