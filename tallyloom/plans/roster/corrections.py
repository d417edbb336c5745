"""Apply the season's roster corrections in a single batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyloom.functions.arithmetic import row_sum
from tallyloom.functions.text import change_case, concat
from tallyloom.operators.columns import (
    with_constant_column,
    drop_columns,
    rename_columns,
    reorder_columns,
)
from tallyloom.operators.edits import replace_from_table, update_where
from tallyloom.operators.missing import nan_to_null
from tallyloom.plans.roster.tables import MEASURE_COLUMNS, SCORE_COLUMNS

# The suffix that expands a school's short name to "... high school", and the total score to exceed in order to pass.
SCHOOL_SUFFIX = "등학교"
PASS_THRESHOLD = 100


def with_total(roster: DataFrame) -> DataFrame:
    """Add `total`, the sum of the five score columns, or null if any score is null or NaN."""
    return nan_to_null(roster).withColumn("total", row_sum(*SCORE_COLUMNS))


def with_outcome(
    totals_df: DataFrame, pass_threshold: float = PASS_THRESHOLD
) -> DataFrame:
    """Add `outcome`: `Pass` if `total` exceeds the threshold, and `Fail` otherwise, including for a null total."""
    default_outcome_df = with_constant_column(totals_df, "outcome", "Fail")
    return update_where(
        default_outcome_df, col("total") > pass_threshold, {"outcome": "Pass"}
    )


def correct_roster(
    roster: DataFrame,
    school_renames: DataFrame,
    *,
    pass_threshold: float = PASS_THRESHOLD,
) -> DataFrame:
    """Return the tryout results, with `outcome` as the first column.

    School names are remapped once (not transitively) and expanded to their full form. Positions are uppercased.
    """
    normalized_df = replace_from_table(roster, "school", school_renames).withColumns(
        {
            "school": concat(col("school"), SCHOOL_SUFFIX),
            "court_position": change_case("court_position", "upper"),
        }
    )
    results_df = drop_columns(
        with_outcome(with_total(normalized_df), pass_threshold),
        [*MEASURE_COLUMNS, "grade", "remark"],
    )
    return rename_columns(
        reorder_columns(results_df, "outcome"), {"applicant_name": "name"}
    )
