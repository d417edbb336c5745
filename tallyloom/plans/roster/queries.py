"""Roster jobs that run on a folder of input tables. Jobs that persist tables write them to the shared folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyloom.functions.arithmetic import uniform_by_key
from tallyloom.functions.predicates import contains, is_not_true, is_in, starts_with
from tallyloom.operators import (
    aggregates,
    charts,
    columns,
    filters,
    joins,
    missing,
    slicing,
    statistics,
)
from tallyloom.operators.chains import replace_transitively
from tallyloom.operators.numbering import number_rows, reset_key
from tallyloom.operators.ordering import descending, top_k
from tallyloom.plans.roster import corrections, edit_log, files, summaries
from tallyloom.plans.roster.tables import (
    DATA_COLUMNS,
    EDITS,
    GRADE_LIST,
    KEY,
    LABEL,
    MEASURE_COLUMNS,
    ORDER,
    ROSTER,
    SCHOOL_RENAMES,
    UPLOADED_FILES,
)
from tallyloom.runtime import checkpoint, map_concurrently, new_scratch_path, spread
from tallyloom.sources import lines
from tallyloom.sources.files import land_uploads, with_file_id
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.roster import start_edits

TALL_CM = 185
LOW_POINTS = 50
HOST_SCHOOL = "별골앞고"
GUEST_SCHOOL = "물터늬고"

# Placeholders for missing values: "none" by default, and "being checked" for `blocks`.
NO_VALUE, BEING_CHECKED = "없음", "확인 중"


def unpack_uploaded_files(spark: SparkSession, sf_dir: str) -> str:
    """Unpack the uploaded roster files into a new scratch folder, and return its path."""
    folder = new_scratch_path(spark, "roster-files")
    land_uploads(UPLOADED_FILES.read(spark, sf_dir), "file_text", folder)
    return folder


def roster_files_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest all uploaded roster files, and return the valid, typed records with their file ID and line number."""
    ingested_df = files.ingest_files(
        unpack_uploaded_files(spark, sf_dir), Warehouse.scratch(spark, "roster")
    )
    return ingested_df.drop("file_name", "file_path")


def delimited_partial_read(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all uploaded roster files with four combinations of skip and limit options, and union the typed results."""
    folder = unpack_uploaded_files(spark, sf_dir)
    read_options = {
        "skip_1": {"skip": 1},
        "skip_listed": {"skip": [1, 3, 5]},
        "first_4": {"records": 4},
        "skip_2_first_4": {"skip": 2, "records": 4},
    }

    def read_with_options(read_name: str) -> DataFrame:
        return files.read_partial_files(
            spark, folder, **read_options[read_name]
        ).select(lit(read_name).alias("read_name"), "*")

    return reduce(
        DataFrame.union,
        map_concurrently(spark, read_with_options, read_options).values(),
    )


def roster_csv_skip_leading(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview each uploaded CSV file: skip two lines, use the next as the header, then read four records."""
    records = lines.read_first_records(
        spark, unpack_uploaded_files(spark, sf_dir), "*.csv", 4, skip=2
    )
    return with_file_id(lines.cells(records)).drop("file_path", "line_no")


def roster_csv_skip_listed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all uploaded CSV files as string columns, skipping lines 1, 3 and 5 of each."""
    records = files.read_records(
        spark, unpack_uploaded_files(spark, sf_dir), pattern="*.csv", skip=[1, 3, 5]
    )
    return records.filter(files.has_roster_header()).select(
        "file_id", "line_no", *files.FILE_COLUMNS
    )


def roster_text_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the roster in all three text formats, and read each export back."""
    roster = spread(ROSTER.read(spark, sf_dir))
    location = new_scratch_path(spark, "roster-text")

    def round_trip(file_format: str) -> DataFrame:
        files.export_text(roster, location, file_format)
        return files.read_text_export(spark, location, file_format).select(
            lit(file_format).alias("file_format"), "*"
        )

    export_dfs = map_concurrently(spark, round_trip, files.TEXT_FORMATS).values()
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), export_dfs
    )


def roster_school_workbooks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export one workbook per school, and compute each school's control totals from the written files."""
    folder = new_scratch_path(spark, "school-workbooks")
    return files.validate_school_workbooks(
        files.export_school_workbooks(ROSTER.read(spark, sf_dir), folder), folder
    )


def roster_correction_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the corrected roster with each applicant's total and outcome."""
    return corrections.correct_roster(
        ROSTER.read(spark, sf_dir), SCHOOL_RENAMES.read(spark, sf_dir)
    )


def school_rename_chains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each applicant's school to its final name by applying renames transitively."""
    schools = ROSTER.read(spark, sf_dir).select(ORDER, "school")
    return replace_transitively(
        schools, "school", SCHOOL_RENAMES.read(spark, sf_dir), "final_school"
    )


def roster_edit_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize the roster table, merge the edit log into it, and read it back with recomputed totals."""
    warehouse = Warehouse.scratch(spark, "roster")
    edit_log.initialize_roster(ROSTER.read(spark, sf_dir), warehouse)
    edit_log.merge_edits(EDITS.read(spark, sf_dir), warehouse)
    return corrections.with_total(edit_log.read_current_roster(warehouse))


def roster_stream_edits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Initialize the roster table, apply the edit log as a stream, and read the table back."""
    warehouse = Warehouse.scratch(spark, "roster")
    edit_log.initialize_roster(ROSTER.read(spark, sf_dir), warehouse)
    start_edits(EDITS.stream(spark, sf_dir), warehouse).awaitTermination()
    return edit_log.read_current_roster(warehouse)


def roster_fill_missing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast the roster's non-key columns to strings, and fill missing values with placeholders."""
    roster = ROSTER.read(spark, sf_dir)
    fill_values = dict.fromkeys(columns.other_columns(roster, KEY), NO_VALUE) | {
        "blocks": BEING_CHECKED
    }
    return missing.fill_missing(roster, fill_values)


def roster_drop_missing_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop applicants with a missing value in any of the ten data columns."""
    return missing.drop_missing_rows(ROSTER.read(spark, sf_dir), DATA_COLUMNS).select(
        *KEY, *DATA_COLUMNS
    )


def roster_drop_missing_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each column's missing count and whether it is kept. Register both pruned rosters as temp views."""
    result = summaries.drop_null_columns(ROSTER.read(spark, sf_dir))
    result.complete_columns.createOrReplaceTempView("roster_complete_columns")
    result.used_columns.createOrReplaceTempView("roster_used_columns")
    return result.report


def roster_keep_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the roster by label, keeping the entire first row for each."""
    return aggregates.keep_first(ROSTER.read(spark, sf_dir), LABEL, ORDER).select(
        *KEY, *DATA_COLUMNS
    )


def roster_drop_low_scorers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop all rows for any label that has a row with points below `LOW_POINTS`."""
    roster = ROSTER.read(spark, sf_dir).select(
        *KEY, "applicant_name", "school", "points"
    )
    return joins.drop_keys(
        roster, filters.filter_rows(roster, col("points") < LOW_POINTS), LABEL
    )


def roster_lookup_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up the roster rows for each edit's label, in edit order, and flag unmatched labels."""
    edits = checkpoint(
        EDITS.read(spark, sf_dir)
        .select("edit_id", LABEL)
        .dropna(subset=LABEL)
        .distinct()
    )
    lookup_keys_df = number_rows(edits, "edit_id", "request_no").drop("edit_id")
    return joins.reindex_by_keys(
        ROSTER.read(spark, sf_dir).select(*KEY, "rebounds", "steals"),
        lookup_keys_df,
        LABEL,
    )


def roster_slice_by_label(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the rows from applicant 1 through applicant 5, and the columns from `rebounds` through `blocks`."""
    sliced_df = slicing.slice_by_key(
        ROSTER.read(spark, sf_dir), LABEL, "1번", "5번", order=ORDER
    )
    return columns.select_column_range(sliced_df, "rebounds", "blocks", key=KEY)


def roster_slice_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return five positional row selections, projected to the fourth through eighth data columns."""
    selections = {
        "head": slice(7),
        "tail": slice(-3, None),
        "listed": [0, 4],
        "range": slice(5),
        "rest": slice(3, None),
    }
    projected_df = columns.select_column_positions(
        ROSTER.read(spark, sf_dir), slice(3, 8), key=KEY
    )
    return slicing.tag_positions(projected_df, ORDER, selections, "selection").drop(
        ORDER
    )


def roster_height_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split the roster into tall applicants and all others, then union the two with an `is_tall` flag."""
    tall_df, others_df = filters.split_rows(
        ROSTER.read(spark, sf_dir), col("height") >= TALL_CM
    )
    flagged_df = columns.with_constant_column(tall_df, "is_tall", True).union(
        columns.with_constant_column(others_df, "is_tall", False)
    )
    return flagged_df.select(*KEY, "is_tall", "applicant_name", "points", "assists")


def roster_condition_filters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate eight filters in a single scan, and return the matching applicants for each."""
    conditions = {
        "tall_at_school": (col("height") >= TALL_CM) & (col("school") == HOST_SCHOOL),
        "tall_or_passer": (col("height") > TALL_CM) | (col("assists") >= 7),
        "name_starts": starts_with("applicant_name", "송"),
        "name_has": contains("applicant_name", "태", regex=False),
        "name_lacks": is_not_true(contains("applicant_name", "태", regex=False)),
        "school_in": is_in("school", [HOST_SCHOOL, GUEST_SCHOOL]),
        "position_in": is_in("court_position", ["pf", "c"], ignore_case=True),
        "position_has": contains("court_position", "P"),
    }
    matched_df = filters.tag_matches(
        ROSTER.read(spark, sf_dir), conditions, "filter_name"
    )
    return matched_df.select("filter_name", *KEY, "applicant_name")


def roster_rekey_sorted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-key the roster by applicant name, and renumber the rows in name order."""
    roster = ROSTER.read(spark, sf_dir).select(*KEY, "applicant_name", "school")
    return reset_key(
        columns.set_key(roster, "applicant_name", name="row_label"),
        ["row_label", ORDER],
    )


def roster_sort_multi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign row numbers ordered by rebounds ascending, then points descending."""
    roster = ROSTER.read(spark, sf_dir).select(*KEY, "rebounds", "points")
    return number_rows(roster, ["rebounds", descending("points"), ORDER], "pos")


def roster_tallest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three tallest applicants."""
    known_height_df = missing.drop_missing_rows(ROSTER.read(spark, sf_dir), "height")
    return top_k(
        known_height_df.select(*KEY, "applicant_name", "height"),
        "height",
        3,
        ties=ORDER,
    )


def roster_describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact summary statistics for each numeric data column."""
    return statistics.describe_numeric(
        ROSTER.read(spark, sf_dir), [*MEASURE_COLUMNS, "grade"]
    )


def roster_quartiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quartiles for each numeric data column in a single scan, without shuffling the values."""
    roster = ROSTER.read(spark, sf_dir)
    return statistics.approximate_quantiles(
        roster, [*MEASURE_COLUMNS, "grade"], statistics.QUARTILES, rank_error=0.001
    )


def roster_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each column's data type, non-missing count and distinct count."""
    return statistics.profile_columns(ROSTER.read(spark, sf_dir))


def school_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute counts and means per school, numbering the schools in order of first appearance."""
    return summaries.summarize_by_school(ROSTER.read(spark, sf_dir))


def school_grade_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute means and totals per school and grade."""
    return summaries.summarize_by_school_and_grade(ROSTER.read(spark, sf_dir))


def school_grade_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each grade's share of its school's applicants."""
    return summaries.compute_grade_shares(ROSTER.read(spark, sf_dir))


def school_share_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each school's share of all applicants, with pie chart labels."""
    return charts.add_share_labels(
        summaries.compute_school_shares(ROSTER.read(spark, sf_dir))
    )


def roster_attach_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add each applicant's grade for next season, joined by row position from an unkeyed list."""
    return summaries.with_new_grades(
        ROSTER.read(spark, sf_dir).select(*KEY), GRADE_LIST.read(spark, sf_dir)
    )


def grade_means_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute means for each of next season's grades, ranked by mean height descending."""
    graded_df = summaries.with_new_grades(
        ROSTER.read(spark, sf_dir), GRADE_LIST.read(spark, sf_dir)
    )
    return summaries.rank_new_grades(graded_df)


def stacked_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build stacked bar chart segments for each applicant's points, rebounds and blocks."""
    roster = ROSTER.read(spark, sf_dir)
    return charts.stacked_series(
        roster, [ORDER, "applicant_name"], ["points", "rebounds", "blocks"]
    )


def grouped_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build grouped bar chart series for each applicant's points, rebounds and steals."""
    return charts.grouped_series(
        ROSTER.read(spark, sf_dir),
        ORDER,
        "applicant_name",
        ["points", "rebounds", "steals"],
    )


def long_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unpivot five measures into ordered, labelled series in long format."""
    measures = ["height", "points", "rebounds", "steals", "blocks"]
    return charts.long_series(ROSTER.read(spark, sf_dir), ORDER, LABEL, measures)


def scatter_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build scatter plot data for points vs. rebounds, sized and coloured by grade, with an alternative random size."""
    scatter_df = charts.scatter_points(
        ROSTER.read(spark, sf_dir), ORDER, "points", "rebounds", "grade"
    )
    return scatter_df.withColumn("random_size", uniform_by_key(ORDER, scale=1000))
