"""Roster aggregations by school and grade, and null column handling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyloom.operators.aggregates import (
    non_null_count_exprs,
    group_aggregate,
    group_size,
    group_value_counts,
    avg_exprs,
    sum_exprs,
)
from tallyloom.operators.charts import share_of_total
from tallyloom.operators.columns import drop_columns, rename_columns, reorder_columns
from tallyloom.operators.joins import attach_by_position
from tallyloom.operators.missing import count_nulls
from tallyloom.operators.numbering import number_summary
from tallyloom.operators.ordering import descending
from tallyloom.plans.roster.tables import KEY, MEASURE_COLUMNS, ORDER
from tallyloom.sources.tables import table_from_values


def summarize_by_school(roster: DataFrame) -> DataFrame:
    """Return applicant counts, non-null counts and key averages per school, numbered by first appearance."""
    school_stats = group_aggregate(
        rename_columns(roster, {"applicant_name": "name"}),
        "school",
        F.min(ORDER).alias("first_row"),
        count("*").alias("applicants"),
        *non_null_count_exprs(["name", "blocks"]),
        *avg_exprs(["height", "points", "rebounds", "blocks"]),
    )
    return reorder_columns(
        number_summary(school_stats, "first_row", "first_seen_no"), "school"
    ).drop("first_row")


def summarize_by_school_and_grade(roster: DataFrame) -> DataFrame:
    """Return the average and sum of each measure per school and grade."""
    return group_aggregate(
        roster,
        ["school", "grade"],
        *avg_exprs(MEASURE_COLUMNS),
        *sum_exprs(MEASURE_COLUMNS),
    )


def compute_grade_shares(roster: DataFrame) -> DataFrame:
    """Return each grade's applicant count and share within its school, most frequent grade first."""
    counts = group_value_counts(roster, "school", "grade")
    return rename_columns(counts, {"row_count": "applicants", "share": "grade_share"})


def compute_school_shares(roster: DataFrame) -> DataFrame:
    """Return each school's applicant count and its percentage of all applicants with a non-null school."""
    return share_of_total(group_size(roster, "school", name="applicants"), "applicants")


def with_new_grades(
    roster: DataFrame, grade_list: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Join `grade_list` to the roster by row position, adding the `pos` and `new_grade` columns."""
    return attach_by_position(
        roster, ORDER, grade_list, ORDER, "new_grade", strict=strict
    )


def rank_new_grades(graded_roster: DataFrame) -> DataFrame:
    """Return the average of each measure per new grade, ranked by average height in descending order."""
    grade_stats = group_aggregate(
        graded_roster,
        "new_grade",
        count("*").alias("applicants"),
        *avg_exprs(MEASURE_COLUMNS),
    )
    return reorder_columns(
        number_summary(grade_stats, [descending("avg_height"), "new_grade"], "rank_no"),
        "new_grade",
    )


@dataclass(frozen=True)
class NullColumnResult:
    """The roster without columns containing any null, the roster without all-null columns, and a per-column report."""

    complete_columns: DataFrame
    used_columns: DataFrame
    report: DataFrame


def drop_null_columns(roster: DataFrame) -> NullColumnResult:
    """Drop null columns under both the "any" and "all" rules, counting nulls once. Key columns are always kept."""
    null_counts = count_nulls(roster, key=KEY)
    any_null_columns = null_counts.dropped("any")
    all_null_columns = null_counts.dropped("all")
    report_rows = [
        (
            name,
            index,
            null_count,
            name not in any_null_columns,
            name not in all_null_columns,
        )
        for index, (name, null_count) in enumerate(null_counts.missing.items())
    ]
    schema = "column_name string, column_no int, missing_rows bigint, kept_if_any boolean, kept_if_all boolean"
    report = table_from_values(roster.sparkSession, report_rows, schema)
    return NullColumnResult(
        drop_columns(roster, any_null_columns),
        drop_columns(roster, all_null_columns),
        report,
    )
