import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from tallyloom.plans.recipes import cleaning, expressions
from tallyloom.plans.roster import edit_log, files, summaries
from tallyloom.plans.roster.sql import ROSTER_DROP_MISSING_COLUMNS
from tallyloom.plans.roster.tables import EDITS, KEY, ROSTER
from tests import replay
from tests.samples import make_applicant
from tests.support import data_folder, rows, run_sql


def test_merge_matches_sequential_log_replay(table, warehouse, stop_before_append):
    edits = replay.generate_random_edits(seed=5)
    edit_log.initialize_roster(table(ROSTER.schema, *replay.ROSTER_ROWS), warehouse)
    assert warehouse.read(edit_log.REJECTED_ROWS).count() == 6

    stop_before_append("roster")
    with pytest.raises(InterruptedError):
        edit_log.merge_edits(table(EDITS.schema, *edits), warehouse)
    assert rows(
        edit_log.read_current_roster(warehouse), *replay.COLUMNS
    ) == replay.replay_edits([])

    for _ in range(2):
        edit_log.merge_edits(table(EDITS.schema, *edits), warehouse)
        assert rows(
            edit_log.read_current_roster(warehouse), *replay.COLUMNS
        ) == replay.replay_edits(edits)
        edit_log.get_roster_table(warehouse).compact()
    assert rows(
        edit_log.rejected_edits(warehouse).read(), "edit_id"
    ) == replay.find_invalid_edits(edits)


def test_malformed_lines_are_rejected_with_reason(warehouse, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    # The malformed lines are synthetic test data.
    heights = ["-180", "", "tall", " 180", "1.0", str(2**63), '"1,80"', "180,extra"]
    lines = [
        ",".join("h" * 10),
        *[f'1번," a, ""b""",,{height},C,1,2,3,4,5' for height in heights],
        "",
    ]
    (folder / "1_a.csv").write_bytes(("\ufeff" + "\r\n".join(lines)).encode())
    (folder / "2_b.txt").write_text(
        "\t".join("h" * 9) + "\n\nx,y\ts\t170\t\t1\t2\t3\t4\t"
    )
    (folder / "3_c.csv").write_text("too,narrow\n1,2\n")
    (folder / "4_d.bak").write_text("\n".join(lines))

    assert rows(
        files.ingest_files(str(folder), warehouse).drop("file_name", "file_path")
    ) == [
        (1, 1, "1번", ' a, "b"', None, -180, "C", 1, 2, 3, 4, 5),
        (1, 2, "1번", ' a, "b"', None, None, "C", 1, 2, 3, 4, 5),
        (2, 2, None, "x,y", "s", 170, None, 1, 2, 3, 4, None),
    ]
    assert rows(
        warehouse.read(files.REJECTED_LINES), "file_id", "line_no", "reason"
    ) == [
        *[(1, line_no, "height is not a whole number") for line_no in range(3, 8)],
        (1, 8, "wrong number of fields"),
        (3, 1, "unknown header"),
    ]


def test_school_export_splits_workbooks_and_validates_manifest(table, tmp_path):
    applicants = [
        make_applicant(row_no, None, school="a/b", points=row_no)
        for row_no in (9, 2, 5)
    ]
    roster_df = table(
        ROSTER.schema,
        *applicants,
        make_applicant(1, None, school="", blocks=0.0),
        make_applicant(3, None),
    )
    folder = str(tmp_path / "schools")
    manifest_df = files.export_school_workbooks(roster_df, folder, rows_per_sheet=2)
    totals_df = files.validate_school_workbooks(manifest_df, folder)
    assert rows(totals_df.drop("first_path")) == [
        ("", 1, 1, 0, 1, 1, 1),
        ("a/b", 2, 3, 16, 0, 2, 9),
    ]
    for invalid_manifest_df in (
        manifest_df.withColumn("row_count", lit(2)),
        manifest_df.filter("workbook_no = 1"),
    ):
        with pytest.raises(PySparkException, match="differs from the manifest"):
            files.validate_school_workbooks(invalid_manifest_df, folder).collect()


def test_columns_retained_after_null_drop_match_sql_report(spark):
    folder = data_folder("sf0.001")
    report_rows = sorted(
        run_sql(ROSTER_DROP_MISSING_COLUMNS, folder)[1], key=lambda row: row[1]
    )
    expected_complete, expected_used = (
        [*KEY, *[row[0] for row in report_rows if row[flag_index]]]
        for flag_index in (3, 4)
    )
    result = summaries.drop_null_columns(ROSTER.read(spark, folder))
    assert (
        result.complete_columns.columns
        == cleaning.drop_columns_any_missing(spark, folder).columns
        == expected_complete
    )
    assert (
        result.used_columns.columns
        == cleaning.drop_columns_all_missing(spark, folder).columns
        == expected_used
    )


@pytest.mark.parametrize(
    ("label", "parts"),
    [
        ("9월 18일", (0, 0, 9)),
        ("0" * 5_000 + "7월1일", (7, 1, 7)),
        (f"{2**63}월2일", (0, 2, 0)),
        ("９월", (0, 0, 0)),
    ],
    ids=["space", "zeros", "too large", "wide digit"],
)
def test_period_parts(label, parts):
    assert expressions.period_parts(label) == parts
