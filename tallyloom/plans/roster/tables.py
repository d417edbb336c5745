"""Input table definitions for the roster and its related tables."""

from tallyloom.sources.tables import InputTable

ORDER, LABEL = "row_no", "applicant_no"
KEY = (ORDER, LABEL)

DATA_COLUMN_TYPES = {
    "applicant_name": "string",
    "school": "string",
    "height": "bigint",
    "court_position": "string",
    "points": "bigint",
    "rebounds": "bigint",
    "assists": "bigint",
    "steals": "bigint",
    "blocks": "double",
    "grade": "bigint",
}
DATA_COLUMNS = tuple(DATA_COLUMN_TYPES)
SCORE_COLUMNS = ("points", "rebounds", "assists", "steals", "blocks")
MEASURE_COLUMNS = ("height", *SCORE_COLUMNS)

_APPLICANT_SCHEMA = "applicant_no string, " + ", ".join(
    f"{name} {data_type}" for name, data_type in DATA_COLUMN_TYPES.items()
)

ROSTER = InputTable("roster", f"row_no bigint, {_APPLICANT_SCHEMA}, remark string")
EDITS = InputTable(
    "roster_edits",
    f"edit_id bigint, edited_at timestamp_ntz, edit_kind string, {_APPLICANT_SCHEMA}",
)
GRADE_LIST = InputTable("grade_list", "row_no bigint, new_grade bigint")
UPLOADED_FILES = InputTable(
    "roster_files", "file_id bigint, file_name string, file_text string"
)
SCHOOL_RENAMES = InputTable("school_renames", "old_name string, new_name string")
