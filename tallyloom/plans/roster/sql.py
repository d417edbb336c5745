"""DuckDB reference SQL defining the expected results of the roster queries over the input tables."""

from tallyloom.plans.roster.files import FILE_COLUMNS
from tallyloom.plans.roster.tables import DATA_COLUMNS, MEASURE_COLUMNS, ROSTER
from tallyloom.plans.sql_parts import (
    describe_sql,
    nan_to_null,
    profile_sql,
    format_integer,
)

_CELLS = ", ".join(DATA_COLUMNS)
_MEANS = ", ".join(f"avg({name}) AS avg_{name}" for name in MEASURE_COLUMNS)

TOTAL = "points + rebounds + assists + steals + blocks"
SUMS = ", ".join(
    f"coalesce(sum({name}), 0)::{'DOUBLE' if name == 'blocks' else 'BIGINT'} AS sum_{name}"
    for name in MEASURE_COLUMNS
)

WITH_ROSTER = f"""
WITH applicants AS (SELECT * REPLACE ({nan_to_null("blocks")} AS blocks) FROM roster),
placed AS (SELECT row_number() OVER (ORDER BY row_no) - 1 AS pos, * FROM applicants),
graded AS (
    SELECT * FROM placed
    LEFT JOIN (SELECT row_number() OVER (ORDER BY row_no) - 1 AS pos, new_grade FROM grade_list) USING (pos))
"""

WITH_LINES = f"""
WITH raw_lines AS (
    SELECT file_id, mark, generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS line
    FROM (SELECT file_id, if(ends_with(file_name, '.csv'), ',', chr(9)) AS mark,
              regexp_split_to_array(regexp_replace(file_text, '^' || chr(65279), ''), '\\r?\\n') AS parts
          FROM roster_files WHERE ends_with(file_name, '.csv') OR ends_with(file_name, '.txt'))),
file_lines AS (
    SELECT file_id, mark, line_no, [
        nullif(if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || mark, '("(?:[^"]|"")*"|[^' || mark || ']*)' || mark, 1)] AS fields
    FROM raw_lines WHERE line <> ''),
csv_lines AS (SELECT * FROM file_lines WHERE mark = ','),
records AS (
    SELECT l.file_id, l.line_no, l.mark, len(l.fields) = len(h.fields) AS full_width,
        if(len(h.fields) = 9, list_prepend(NULL, l.fields), l.fields) AS cell
    FROM file_lines l JOIN file_lines h ON h.file_id = l.file_id AND h.line_no = 0
    WHERE l.line_no > 0 AND len(h.fields) IN (9, 10)),
named AS (SELECT *, {", ".join(f"cell[{i}] AS {name}" for i, name in enumerate(FILE_COLUMNS, 1))} FROM records)
"""

CELLS_OF_RECORD = """
generate_subscripts(h.fields, 1)::INT - 1 AS field_no, unnest(h.fields) AS header_text,
unnest(list_resize(l.fields, len(h.fields))) AS cell_text
"""


def build_preview_sql(skip: int, records: int) -> str:
    """Build a query with one row per field of each CSV file's first records, using the first unskipped line as header."""
    return f"""{WITH_LINES},
    ranked AS (
        SELECT *, (row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 2)::INT AS record_no
        FROM csv_lines WHERE line_no >= {skip})
    SELECT l.file_id, l.record_no, {CELLS_OF_RECORD}
    FROM ranked l JOIN ranked h ON h.file_id = l.file_id AND h.record_no = -1
    WHERE l.record_no BETWEEN 0 AND {records - 1}
    """


ROSTER_FILES_INGEST = f"""{WITH_LINES}
SELECT file_id, line_no,
    {", ".join(f"try_cast({name} AS BIGINT) AS {name}" if name in MEASURE_COLUMNS else name for name in FILE_COLUMNS)}
FROM named
WHERE full_width AND list_bool_and([
    number IS NULL OR (regexp_full_match(number, '[+-]?[0-9]+') AND try_cast(number AS BIGINT) IS NOT NULL)
    FOR number IN [{", ".join(MEASURE_COLUMNS)}]])
"""

ROSTER_CSV_SKIP_LEADING = build_preview_sql(skip=2, records=4)

ROSTER_CSV_SKIP_LISTED = f"""{WITH_LINES}
SELECT file_id, line_no, {", ".join(FILE_COLUMNS)} FROM named WHERE mark = ',' AND line_no NOT IN (1, 3, 5)
"""

ROSTER_TEXT_EXPORT = f"""{WITH_ROSTER}
SELECT file_format, row_no, nullif(if(file_format = 'csv_no_label', '', applicant_no), '') AS applicant_no,
    nullif(applicant_name, '') AS applicant_name, nullif(school, '') AS school, height,
    nullif(court_position, '') AS court_position, points, rebounds, assists, steals, blocks, grade
FROM (SELECT unnest(['csv', 'csv_no_label', 'tsv']) AS file_format, * FROM applicants)
"""

SCHOOL_CONTROL_TOTALS = f"""{WITH_ROSTER}
SELECT school, ceil(count(*) / 1048575)::BIGINT AS workbooks, count(*) AS applicants,
    coalesce(sum(points), 0)::BIGINT AS points_sum, count(blocks) AS with_blocks,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM applicants WHERE school IS NOT NULL GROUP BY 1
"""

ROSTER_CORRECTION_RUN = f"""{WITH_ROSTER}
SELECT if({TOTAL} > 100, 'Pass', 'Fail') AS outcome, row_no, applicant_no, applicant_name AS name,
    coalesce(new_name, school) || '등학교' AS school, upper(court_position) AS court_position, {TOTAL} AS total
FROM applicants LEFT JOIN school_renames ON school = old_name
"""

SCHOOL_RENAME_CHAINS = """
WITH RECURSIVE walks(school, reached, hops) AS (
    SELECT old_name, old_name, 0::BIGINT FROM school_renames
    UNION ALL
    SELECT school, new_name, hops + 1 FROM walks JOIN school_renames ON reached = old_name AND old_name <> new_name
    WHERE hops <= (SELECT count(*) FROM school_renames)),
ends AS (
    SELECT school, arg_max(reached, hops) AS reached, max(hops) AS steps,
        max(hops) > (SELECT count(*) FROM school_renames) AS endless
    FROM walks GROUP BY 1)
SELECT row_no, school, if(endless, NULL, coalesce(reached, school)) AS final_school,
    if(endless, NULL, coalesce(steps, 0)) AS hops, coalesce(endless, false) AS circular
FROM roster LEFT JOIN ends USING (school)
"""

ROSTER_STREAM_EDITS = f"""{WITH_ROSTER},
steps AS (
    SELECT applicant_no, 0 AS step, 'put' AS edit_kind, {_CELLS} FROM applicants WHERE applicant_no IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY applicant_no)
    UNION ALL
    SELECT applicant_no, dense_rank() OVER (ORDER BY edited_at, edit_id), edit_kind, {_CELLS}
    FROM (SELECT * REPLACE ({nan_to_null("blocks")} AS blocks) FROM roster_edits)
    WHERE applicant_no IS NOT NULL AND edit_kind IN ('put', 'set', 'drop')),
since_last_reset AS (
    SELECT * FROM steps QUALIFY step >= max(if(edit_kind = 'set', -1, step)) OVER (PARTITION BY applicant_no))
SELECT applicant_no, {", ".join(f"arg_max({name}, step) FILTER ({name} IS NOT NULL) AS {name}" for name in DATA_COLUMNS)}
FROM since_last_reset WHERE edit_kind <> 'drop' GROUP BY 1
"""

ROSTER_EDIT_MERGE = f"SELECT *, {TOTAL} AS total FROM ({ROSTER_STREAM_EDITS})"

ROSTER_FILL_MISSING = f"""{WITH_ROSTER}
SELECT row_no, applicant_no, coalesce(COLUMNS(* EXCLUDE (row_no, applicant_no))::VARCHAR, '없음')
FROM (SELECT * REPLACE (coalesce(blocks::VARCHAR, '확인 중') AS blocks) FROM applicants)
"""

ROSTER_DROP_MISSING_ROWS = f"""{WITH_ROSTER}
SELECT * EXCLUDE (remark) FROM applicants WHERE {" AND ".join(f"{name} IS NOT NULL" for name in DATA_COLUMNS)}
"""

ROSTER_PROFILE = profile_sql("roster", ROSTER.schema)
ROSTER_DESCRIBE = describe_sql("roster", [*MEASURE_COLUMNS, "grade"])

ROSTER_DROP_MISSING_COLUMNS = f"""
SELECT column_name, column_no - 2 AS column_no, table_rows - value_count AS missing_rows,
    value_count = table_rows AS kept_if_any, value_count > 0 AS kept_if_all
FROM ({ROSTER_PROFILE}) WHERE column_name NOT IN ('row_no', 'applicant_no')
"""

ROSTER_KEEP_FIRST = f"""{WITH_ROSTER}
SELECT * EXCLUDE (remark) FROM applicants QUALIFY row_no = min(row_no) OVER (PARTITION BY applicant_no)
"""

ROSTER_DROP_LOW_SCORERS = """
SELECT row_no, applicant_no, applicant_name, school, points FROM roster
QUALIFY count(*) FILTER (points < 50) OVER (PARTITION BY applicant_no) = 0
"""

ROSTER_LOOKUP_BY_LABEL = """
WITH requests AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY edit_id) - 1 AS request_no, applicant_no
    FROM roster_edits WHERE applicant_no IS NOT NULL)
SELECT request_no, applicant_no, row_no IS NOT NULL AS found, row_no, rebounds, steals
FROM requests LEFT JOIN roster USING (applicant_no)
"""


def build_label_range_filter(start_label: str, end_label: str) -> str:
    """Build a SQL predicate matching the rows between the first occurrences of two labels, inclusive."""
    start, stop = (
        f"(SELECT min(row_no) FROM roster WHERE applicant_no = '{label}')"
        for label in (start_label, end_label)
    )
    return f"row_no BETWEEN {start} AND {stop}"


ROSTER_SLICE_BY_LABEL = f"""{WITH_ROSTER}
SELECT row_no, applicant_no, rebounds, assists, steals, blocks FROM applicants WHERE {build_label_range_filter("1번", "5번")}
"""

ROSTER_SLICE_POSITIONS = f"""{WITH_ROSTER},
shown AS (SELECT pos, applicant_no, court_position, points, rebounds, assists, steals FROM placed)
SELECT 'head' AS selection, * FROM shown WHERE pos < 7
UNION ALL SELECT 'tail', * FROM shown WHERE pos >= (SELECT count(*) - 3 FROM roster)
UNION ALL SELECT 'listed', * FROM shown WHERE pos IN (0, 4)
UNION ALL SELECT 'range', * FROM shown WHERE pos < 5
UNION ALL SELECT 'rest', * FROM shown WHERE pos >= 3
"""

ROSTER_HEIGHT_SPLIT = """
SELECT row_no, applicant_no, coalesce(height >= 185, false) AS is_tall, applicant_name, points, assists FROM roster
"""

ROSTER_CONDITION_FILTERS = " UNION ALL ".join(
    f"SELECT '{name}' AS filter_name, row_no, applicant_no, applicant_name FROM roster WHERE {condition}"
    for name, condition in {
        "tall_at_school": "height >= 185 AND school = '별골앞고'",
        "tall_or_passer": "height > 185 OR assists >= 7",
        "name_starts": "starts_with(applicant_name, '송')",
        "name_has": "contains(applicant_name, '태')",
        "name_lacks": "applicant_name IS NULL OR NOT contains(applicant_name, '태')",
        "school_in": "school IN ('별골앞고', '물터늬고')",
        "position_in": "lower(court_position) IN ('pf', 'c')",
        "position_has": "contains(court_position, 'P')",
    }.items()
)

ROSTER_REKEY_SORTED = """
SELECT row_number() OVER (ORDER BY applicant_name NULLS LAST, row_no) - 1 AS pos, applicant_name AS row_label,
    row_no, applicant_no, school
FROM roster
"""

ROSTER_SORT_MULTI = """
SELECT row_number() OVER (ORDER BY rebounds NULLS LAST, points DESC NULLS LAST, row_no) - 1 AS pos,
    row_no, applicant_no, rebounds, points
FROM roster
"""

ROSTER_TALLEST = """
SELECT row_number() OVER (ORDER BY height DESC, row_no) AS rank_no, row_no, applicant_no, applicant_name, height
FROM roster WHERE height IS NOT NULL QUALIFY rank_no <= 3
"""

SCHOOL_SUMMARY = f"""{WITH_ROSTER}
SELECT school, row_number() OVER (ORDER BY min(row_no)) AS first_seen_no, count(*) AS applicants,
    count(applicant_name) AS with_name, count(blocks) AS with_blocks, avg(height) AS avg_height,
    avg(points) AS avg_points, avg(rebounds) AS avg_rebounds, avg(blocks) AS avg_blocks
FROM applicants WHERE school IS NOT NULL GROUP BY school
"""

SCHOOL_GRADE_SUMMARY = f"""{WITH_ROSTER}
SELECT school, grade, {_MEANS}, {SUMS} FROM applicants WHERE school IS NOT NULL AND grade IS NOT NULL GROUP BY 1, 2
"""

SCHOOL_GRADE_SHARES = """
SELECT school, grade, count(*) AS applicants, count(*) / sum(count(*)) OVER (PARTITION BY school) AS grade_share,
    row_number() OVER (PARTITION BY school ORDER BY count(*) DESC, grade) AS rank_no
FROM roster WHERE school IS NOT NULL AND grade IS NOT NULL GROUP BY school, grade
"""

SCHOOL_SHARE_LABELS = f"""
SELECT *, {format_integer("share_pct")} || '%' AS share_text, if(share_pct >= 10, ' ' || share_text, '') AS wedge_text
FROM (SELECT school, count(*) AS applicants, 100 * count(*) / sum(count(*)) OVER () AS share_pct
      FROM roster WHERE school IS NOT NULL GROUP BY school)
"""

ROSTER_ATTACH_GRADES = (
    f"{WITH_ROSTER} SELECT pos, row_no, applicant_no, new_grade FROM graded"
)

GRADE_MEANS_RANKED = f"""{WITH_ROSTER}
SELECT new_grade, row_number() OVER (ORDER BY avg(height) DESC NULLS LAST, new_grade) AS rank_no,
    count(*) AS applicants, {_MEANS}
FROM graded WHERE new_grade IS NOT NULL GROUP BY new_grade
"""

STACKED_SERIES = f"""{WITH_ROSTER}
SELECT *, bar_bottom + amount AS bar_top FROM (
    SELECT row_no, applicant_name, unnest([0, 1, 2]) AS series_no,
        unnest(['points', 'rebounds', 'blocks']) AS series_name, unnest([points, rebounds, blocks]) AS amount,
        unnest([0, points, points + rebounds])::DOUBLE AS bar_bottom
    FROM applicants)
"""

GROUPED_SERIES = f"""{WITH_ROSTER}
SELECT pos, applicant_name, unnest([0, 1, 2]) AS series_no, unnest(['points', 'rebounds', 'steals']) AS series_name,
    unnest([points, rebounds, steals]) AS amount, pos + unnest([-0.25, 0, 0.25])::DOUBLE AS bar_x
FROM placed
"""

LONG_SERIES = f"""{WITH_ROSTER}
SELECT *, {format_integer("amount")} AS amount_text FROM (
    SELECT pos, applicant_no AS x_label, unnest(['height', 'points', 'rebounds', 'steals', 'blocks']) AS series_name,
        unnest([height, points, rebounds, steals, blocks]) AS amount
    FROM placed)
"""

SIZED_POINTS = """
SELECT row_no, points AS x, rebounds AS y, grade * 500 AS marker_size,
    (grade - min(grade) OVER ()) / nullif(max(grade) OVER () - min(grade) OVER (), 0) AS colour_value
FROM roster QUALIFY points IS NOT NULL AND rebounds IS NOT NULL
"""

_TYPED_CELLS = ", ".join(
    (
        f"try_cast(regexp_extract(cell[{i}], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS {name}"
        if name in MEASURE_COLUMNS
        else f"cell[{i}] AS {name}"
    )
    for i, name in enumerate(FILE_COLUMNS, 1)
)
DELIMITED_PARTIAL_READ = f"""{WITH_LINES},
ways(read_name, skipped, most) AS (VALUES
    ('skip_1', [0], NULL), ('skip_listed', [1, 3, 5], NULL), ('first_4', [], 4), ('skip_2_first_4', [0, 1], 4)),
remaining AS (
    SELECT *, row_number() OVER file - 1 AS record_no, first(len(fields)) OVER file AS width
    FROM file_lines JOIN ways ON NOT list_contains(skipped, line_no)
    WINDOW file AS (PARTITION BY read_name, file_id ORDER BY line_no))
SELECT read_name, file_id, line_no, {_TYPED_CELLS}
FROM (SELECT *, if(width = 9, list_prepend(NULL, fields), fields) AS cell FROM remaining)
WHERE width IN (9, 10) AND record_no BETWEEN 1 AND coalesce(most, record_no)
"""
