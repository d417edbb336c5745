"""Recipes for deriving columns with the library's expressions or user-defined Python functions."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.functions import arithmetic, formats, periods, predicates, text
from tallyloom.operators import apply
from tallyloom.operators.dimensions import explode_tokens
from tallyloom.plans.catalog.feeds import CATALOG, USAGE
from tallyloom.plans.feedback.posts import POSTS
from tallyloom.plans.reviews.collection import fetch_latest_review_pages
from tallyloom.plans.reviews.documents import PAYLOADS
from tallyloom.plans.roster.corrections import SCHOOL_SUFFIX
from tallyloom.plans.roster.tables import KEY, ORDER, ROSTER, SCORE_COLUMNS
from tallyloom.runtime import spread


def _select_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    return df.select(
        "row_no", *[column.alias(name) for name, column in columns.items()]
    )


def str_starts_with(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return applicants whose name starts with the family name 송."""
    return ROSTER.read(spark, sf_dir).filter(
        predicates.starts_with("applicant_name", "송")
    )


def str_contains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return applicants whose `court_position` contains a forward position (`SF` or `PF`)."""
    return ROSTER.read(spark, sf_dir).filter(
        predicates.contains("court_position", "[SP]F")
    )


def str_change_case(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert each court position to lowercase and uppercase."""
    lower = text.change_case("court_position", "lower")
    upper = text.change_case("court_position", "upper")
    return _select_computed_columns(
        ROSTER.read(spark, sf_dir), lower_position=lower, upper_position=upper
    )


def str_capitalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Capitalise the first letter of each court position and lowercase the rest."""
    return _select_computed_columns(
        ROSTER.read(spark, sf_dir), position_text=text.capitalize("court_position")
    )


def str_concat(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append `SCHOOL_SUFFIX` to each school to form its full name."""
    return _select_computed_columns(
        ROSTER.read(spark, sf_dir),
        school_name=text.concat(col("school"), SCHOOL_SUFFIX),
    )


def number_with_unit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each height with a `cm` suffix."""
    return _select_computed_columns(
        ROSTER.read(spark, sf_dir), height_text=formats.format_with_unit("height", "cm")
    )


def format_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each usage row's hours played and positive vote percentage as strings with no decimal places."""
    hours_text = formats.format_fixed(col("average_forever") / 60)
    positive_text = formats.format_percent(
        arithmetic.percent("positive", arithmetic.row_sum("positive", "negative"))
    )
    return _select_computed_columns(
        USAGE.read(spark, sf_dir), hours_text=hours_text, positive_text=positive_text
    )


def split_explode_trim(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each catalog row's genre list into one row per genre."""
    return explode_tokens(
        CATALOG.read(spark, sf_dir).select("row_no", "appid", "genres"),
        "genres",
        "genre_name",
    )


def extract_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the month from each post's period label."""
    return _select_computed_columns(
        POSTS.read(spark, sf_dir), month_only=periods.extract_month("period_label")
    )


def extract_month_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the start month and day from each post's period label."""
    month, day = periods.extract_month_day("period_label")
    return _select_computed_columns(
        POSTS.read(spark, sf_dir), start_month=month, start_day=day
    )


def row_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the score columns for each applicant."""
    return _select_computed_columns(
        ROSTER.read(spark, sf_dir), total=arithmetic.row_sum(*SCORE_COLUMNS)
    )


def scalar_arithmetic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each applicant's grade next year and a marker size proportional to the current grade."""
    next_grade = arithmetic.linear_transform("grade", plus=1)
    marker_size = arithmetic.linear_transform("grade", times=500)
    return _select_computed_columns(
        ROSTER.read(spark, sf_dir), next_grade=next_grade, marker_size=marker_size
    )


def safe_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of positive votes for each usage row."""
    return _select_computed_columns(
        USAGE.read(spark, sf_dir),
        positive_rate=arithmetic.safe_rate("positive", "negative"),
    )


def smoothed_ratio(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a smoothed ratio of minutes played per dollar for each usage row."""
    return _select_computed_columns(
        USAGE.read(spark, sf_dir),
        value_score=arithmetic.smoothed_ratio("average_forever", "price"),
    )


def random_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a random marker size below 1000 for each applicant."""
    return _select_computed_columns(
        ROSTER.read(spark, sf_dir),
        random_size=arithmetic.uniform_by_key(ORDER, scale=1000),
    )


def in_centimetres(height: int | None) -> str | None:
    """Format a height with a `cm` suffix."""
    return None if height is None else f"{height}cm"


def sentence_case(position: str | None) -> str | None:
    """Capitalise the first character of a court position and lowercase the rest."""
    return position and position[0].upper() + position[1:].lower()


def period_parts(label: str | None) -> tuple[int, int, int]:
    """Parse a period label into the month and day of its first full date, and the first month it mentions.

    A value is 0 if it is missing or overflows a signed 64-bit integer.
    """

    def extract_int(pattern: str, group: int) -> int:
        match = re.search(pattern, label or "")
        digits = match[group].lstrip("0") if match else ""
        return int(digits) if 0 < len(digits) < 20 and int(digits) < 2**63 else 0

    return (
        extract_int(periods.MONTH_DAY_PATTERN, 1),
        extract_int(periods.MONTH_DAY_PATTERN, 2),
        extract_int(periods.MONTH_PATTERN, 1),
    )


def owner_bounds(owners: str | None) -> tuple[int | None, int | None]:
    """Parse the lower and upper bounds of a range such as `10,000 .. 30,000`."""
    match = re.fullmatch(
        r"([0-9]{1,18}) \.\. ([0-9]{1,18})", (owners or "").replace(",", "")
    )
    return (int(match[1]), int(match[2])) if match else (None, None)


def site_of(url: str | None) -> str:
    """Extract the hostname from a URL, or return `unknown` if there is no match."""
    match = re.match("https?://([^/]+)", url or "")
    return match[1] if match else "unknown"


def roster_apply_function(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format heights with their unit and capitalise court positions using Python UDFs."""
    return ROSTER.read(spark, sf_dir).select(
        *KEY,
        apply.apply_scalar("height", in_centimetres, "string").alias("height_text"),
        apply.apply_scalar("court_position", sentence_case, "string").alias(
            "position_text"
        ),
    )


def post_period_parts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the date parts of each post's period label using a Python UDF that returns three values."""
    period_labels = POSTS.read(spark, sf_dir).select("row_no", "period_label")
    output_schema = "start_month bigint, start_day bigint, month_only bigint"
    return apply.apply_multi_output(
        period_labels, "period_label", period_parts, output_schema
    )


def apply_scalar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the hostname from each post's URL using a Python UDF that also handles nulls."""
    return _select_computed_columns(
        POSTS.read(spark, sf_dir),
        site=apply.apply_scalar("post_url", site_of, "string"),
    )


def apply_multi_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each usage row's `owners` range into lower and upper bound columns."""
    owner_ranges = USAGE.read(spark, sf_dir).select("row_no", "owners")
    return apply.apply_multi_output(
        owner_ranges, "owners", owner_bounds, "fewest_owners bigint, most_owners bigint"
    )


def expand_by_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetch one page of reviews for each game in the usage feed."""
    return fetch_latest_review_pages(
        USAGE.read(spark, sf_dir), spread(PAYLOADS.read(spark, sf_dir))
    )
