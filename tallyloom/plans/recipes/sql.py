"""Expected output of each recipe, written as DuckDB SQL over the input tables."""

from tallyloom.plans.catalog import sql as catalog
from tallyloom.plans.catalog.feeds import CATALOG
from tallyloom.plans.feedback.sql import WITH_POSTS
from tallyloom.plans.reviews.sql import WITH_REVIEWS
from tallyloom.plans.roster import sql as roster
from tallyloom.plans.sql_parts import (
    MONTH,
    POSITIVE_RATE,
    START_DAY,
    START_MONTH,
    describe_sql,
    profile_sql,
    format_integer,
)

_ROSTER = roster.WITH_ROSTER
_FEEDS = f"WITH {catalog.FEEDS}"

# Storage

TABLE_FROM_VALUES = """
SELECT row_no, court_position, CASE WHEN court_position IN ('PG', 'SG') THEN 'guard' WHEN court_position = 'SF'
    THEN 'wing' WHEN court_position IN ('PF', 'C') THEN 'big' END AS role
FROM roster
"""
RANGE_SOURCE = """
SELECT from_cm, count(height) AS applicants
FROM range(0, 250, 5) bins(from_cm) LEFT JOIN roster ON from_cm = least(greatest(height // 5 * 5, 0), 245) GROUP BY 1
"""
CSV_SKIP_LEADING = f"""{roster.WITH_LINES},
headers AS (SELECT * FROM csv_lines WHERE line_no >= 1 QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id))
SELECT l.file_id, l.line_no, {roster.CELLS_OF_RECORD}
FROM csv_lines l JOIN headers h ON h.file_id = l.file_id AND l.line_no > h.line_no
"""
CSV_SKIP_LISTED = f"""{roster.WITH_LINES}
SELECT l.file_id, l.line_no, {roster.CELLS_OF_RECORD}
FROM csv_lines l JOIN csv_lines h ON h.file_id = l.file_id AND h.line_no = 0 WHERE l.line_no NOT IN (0, 1, 3, 5)
"""
CSV_SCAN_LIMIT = roster.build_preview_sql(skip=0, records=4)
SQL_SCAN = "SELECT owners, count(*) AS row_count, sum(positive)::BIGINT AS positive FROM game_usage GROUP BY 1"
CSV_SINK = DELIMITED_SINK = f"""{_FEEDS}
SELECT row_no, appid, nullif(game_name, '') AS game_name, nullif(release_date, '') AS release_date, price,
    nullif(genres, '') AS genres
FROM catalog_rows
"""
WORKBOOK_EXPORT = f"{_FEEDS} SELECT * FROM usage_rows"
TABLE_OVERWRITE = f"{_FEEDS} SELECT * FROM added_rows"
TABLE_APPEND = f"{_FEEDS} SELECT * FROM catalog_rows UNION ALL SELECT * FROM added_rows"

# Selection

SELECT_COLUMNS = "SELECT row_no, applicant_no, applicant_name, height FROM roster"
SELECT_COLUMN_POSITIONS = (
    "SELECT row_no, applicant_no, applicant_name, height, grade FROM roster"
)
SELECT_COLUMN_RANGE = f"{_ROSTER} SELECT row_no, applicant_no, rebounds, assists, steals, blocks FROM applicants"
SELECT_BY_KEYWORD = (
    "SELECT row_no, post_title AS title, post_url AS url FROM feedback_posts"
)
DROP_COLUMNS = f"{_ROSTER} SELECT * EXCLUDE (points, rebounds, steals) FROM applicants"
REORDER_COLUMNS = f"{_ROSTER} SELECT grade, * EXCLUDE (grade) FROM applicants"
RENAME_COLUMNS = f"{_ROSTER} SELECT * RENAME (applicant_name AS name, court_position AS role) FROM applicants"
CONSTANT_COLUMN = f"{_ROSTER} SELECT * REPLACE (NULL::VARCHAR AS school), 'Fail' AS outcome FROM applicants"
SET_KEY = f"{_ROSTER} SELECT applicant_name AS row_label, * EXCLUDE (applicant_name) FROM applicants"
RESET_KEY = f"{_ROSTER} SELECT * EXCLUDE (applicant_no) FROM placed"
LOOKUP_BY_KEY = """
SELECT request_no, row_no, applicant_no, rebounds, steals
FROM (VALUES (0, '5번'), (1, '1번'), (2, '2번')) requests(request_no, applicant_no) JOIN roster USING (applicant_no)
"""
SLICE_BY_KEY = f"{_ROSTER} SELECT * FROM applicants WHERE {roster.build_label_range_filter('2번', '10번')}"
TAKE_POSITIONS = (
    f"{_ROSTER} SELECT * FROM placed QUALIFY pos IN (0, 4, max(pos) OVER ())"
)
SLICE_POSITIONS = f"{_ROSTER} SELECT * FROM placed WHERE pos >= 3"
PREDICATE_COLUMN = "SELECT row_no, applicant_no, height, coalesce(height >= 185, false) AS is_tall FROM roster"
FILTER_ROWS = "SELECT row_no, applicant_no, applicant_name, points, assists FROM roster WHERE height >= 185"
FILTER_NOT = f"{_ROSTER} SELECT * FROM applicants WHERE height < 185 OR height IS NULL"
FILTER_AND_OR = f"{_ROSTER} SELECT * FROM applicants WHERE school = '별골앞고' AND (height >= 185 OR assists >= 7)"
FILTER_IN = (
    f"{_ROSTER} SELECT * FROM applicants WHERE lower(court_position) IN ('pf', 'c')"
)
SELECT_GROUP = f"{_ROSTER} SELECT * FROM applicants WHERE school = '별골앞고'"

# Cleaning

FILL_MISSING_ALL = (
    "SELECT row_no, coalesce(COLUMNS(* EXCLUDE (row_no)), '없음') FROM feedback_posts"
)
FILL_MISSING_COLUMN = f"{_ROSTER} SELECT * REPLACE (coalesce(blocks::VARCHAR, '확인 중') AS blocks) FROM applicants"
FILL_FROM_COLUMN = """
SELECT row_no, appid, median_forever, average_forever, coalesce(median_forever, average_forever) AS typical_playtime
FROM game_usage
"""
DROP_MISSING_ROWS = f"{_FEEDS} SELECT * FROM catalog_rows WHERE COLUMNS(*) IS NOT NULL"
REPLACE_VALUES = f"""{_ROSTER}
SELECT * REPLACE (if(court_position IN ('PG', 'SG'), 'G', court_position) AS court_position) FROM applicants
"""
RECODE_VALUES = f"""{WITH_POSTS}
SELECT row_no, negative_flag, (sentiment_name = '부정')::INT AS sentiment_id FROM labelled_posts
"""
UPDATE_WHERE = (
    f"{_FEEDS} SELECT * REPLACE (if(price < 0, NULL, price) AS price) FROM catalog_rows"
)
UPDATE_BY_KEY = f"""{_FEEDS}
SELECT c.* REPLACE (coalesce(u.game_name, c.game_name) AS game_name, coalesce(u.price, c.price) AS price)
FROM catalog_rows c LEFT JOIN played u ON u.appid = c.appid
"""
UPSERT_ROWS = f"""{_FEEDS}
SELECT * FROM catalog_rows c WHERE NOT EXISTS (SELECT 1 FROM added_rows a WHERE a.appid IS NOT DISTINCT FROM c.appid)
UNION ALL SELECT * FROM added_rows
"""

# Joins and data modelling

INNER_JOIN_SUFFIXED = f"""{_FEEDS}
SELECT {catalog.SUFFIXED_COLUMNS} FROM added_rows c JOIN usage_rows u ON c.appid = u.appid
"""
LEFT_JOIN_COMPOSITE = f"""
SELECT appid, genre_id, genre_name, p.name AS name_x, price, avg_playtime, median_playtime,
    r.name AS name_y, positive_cnt, negative_cnt, positive_rate
FROM ({catalog.PLAYTIME_STATS}) p LEFT JOIN ({catalog.REVIEW_STATS}) r USING (appid, genre_id, genre_name)
"""
LEFT_JOIN_ENRICH = f"""{_FEEDS}
SELECT appid, fetch_id, game_name, price FROM review_payloads LEFT JOIN catalog_rows USING (appid)
"""
ANTI_JOIN_KEYS = f"""{_FEEDS}
SELECT * FROM added_rows a WHERE NOT EXISTS (SELECT 1 FROM catalog_rows c WHERE a.appid IS NOT DISTINCT FROM c.appid)
"""
ATTACH_BY_POSITION = f"{_ROSTER} SELECT * FROM graded"
REINDEX_BY_KEYS = """
SELECT row_no, appid, fetches IS NOT NULL AS found, fetches
FROM game_catalog LEFT JOIN (SELECT appid, count(*) AS fetches FROM review_payloads GROUP BY 1) USING (appid)
"""
BUILD_DIMENSION = """
SELECT row_number() OVER (ORDER BY school) AS school_id, school AS school_name
FROM roster WHERE school IS NOT NULL GROUP BY school
"""
DIMENSION_LOOKUP = f"SELECT row_no, school_id FROM roster LEFT JOIN ({BUILD_DIMENSION}) ON school = school_name"
BUILD_TOKEN_DIMENSION = f"""{_FEEDS}
SELECT row_number() OVER (ORDER BY genre_name) AS genre_id, genre_name FROM tokens GROUP BY genre_name
"""
BUILD_BRIDGE = f"{_FEEDS} SELECT row_no, appid, dense_rank() OVER (ORDER BY genre_name) AS genre_id FROM tokens"
CHECK_UNIQUE_KEY = """
SELECT if(applicant_no IS NULL, 'null_key', 'repeated_key') AS problem, applicant_no, count(*) AS row_count,
    min(row_no) AS first_row_no
FROM roster GROUP BY applicant_no HAVING applicant_no IS NULL OR count(*) > 1
"""
CHECK_FOREIGN_KEY = """
SELECT appid, count(*) AS row_count FROM game_catalog c
WHERE appid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM game_usage u WHERE u.appid = c.appid) GROUP BY 1
"""
SPLIT_TEXT_TABLE = (
    f"{WITH_POSTS} SELECT post_id, title AS post_title, url AS post_url FROM star"
)

# Aggregation

DESCRIBE_NUMERIC = describe_sql(
    "game_usage", ["price", "average_forever", "median_forever", "positive", "negative"]
)
PROFILE_COLUMNS = profile_sql(CATALOG.name, CATALOG.schema)
TABLE_SHAPE = "SELECT count(*) AS table_rows, 13 AS table_columns FROM roster"
COLUMN_AGGREGATES = """
SELECT min(height) AS min_height, max(height) AS max_height, avg(height) AS avg_height,
    coalesce(sum(height), 0)::BIGINT AS sum_height, count(height) AS with_height
FROM roster
"""
DISTINCT_VALUES = "SELECT row_number() OVER (ORDER BY min(row_no)) AS first_seen_no, school FROM roster GROUP BY school"
COUNT_DISTINCT = "SELECT count(DISTINCT school) AS distinct_school FROM roster"
GROUP_MEAN_NUMERIC = f"""{_ROSTER}
SELECT grade, avg(height) AS avg_height, avg(points) AS avg_points, avg(rebounds) AS avg_rebounds,
    avg(assists) AS avg_assists, avg(steals) AS avg_steals, avg(blocks) AS avg_blocks
FROM applicants WHERE grade IS NOT NULL GROUP BY 1
"""
GROUP_MEAN_SELECTED = f"SELECT school, avg_points, avg_rebounds, avg_blocks FROM ({roster.SCHOOL_SUMMARY})"
GROUP_SUM = f"""{_ROSTER}
SELECT school, grade, {roster.SUMS} FROM applicants WHERE school IS NOT NULL AND grade IS NOT NULL GROUP BY 1, 2
"""
GROUP_SIZE = "SELECT school, count(*) AS applicants FROM roster WHERE school IS NOT NULL GROUP BY 1"
GROUP_COUNT = f"SELECT school, with_name AS with_applicant_name, with_blocks FROM ({roster.SCHOOL_SUMMARY})"
GROUP_VALUE_COUNTS = """
SELECT school, court_position, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY school) AS share,
    row_number() OVER (PARTITION BY school ORDER BY count(*) DESC, court_position) AS rank_no
FROM roster WHERE school IS NOT NULL AND court_position IS NOT NULL GROUP BY school, court_position
"""
SHARE_WITHIN_GROUP = """
SELECT source_label, type_label, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source_label) AS share
FROM feedback_posts WHERE source_label IS NOT NULL AND type_label IS NOT NULL GROUP BY source_label, type_label
"""
DEDUPE_KEEP_FIRST = f"{_FEEDS} SELECT * FROM catalog_rows QUALIFY row_no = min(row_no) OVER (PARTITION BY appid)"
SHARE_OF_TOTAL = """
SELECT source_label, count(*) AS posts, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM feedback_posts WHERE source_label IS NOT NULL GROUP BY source_label
"""
SHARE_LABELS = f"""
SELECT *, {format_integer("share_pct")} || '%' AS share_text, if(share_pct >= 10, ' ' || share_text, '') AS wedge_text
FROM ({SHARE_OF_TOTAL})
"""
MIN_MAX_SCALE = """
SELECT row_no, height,
    (height - min(height) OVER ()) / nullif(max(height) OVER () - min(height) OVER (), 0) AS scaled_height
FROM roster
"""

# Sorting

ROW_IDS = "SELECT row_number() OVER (ORDER BY row_no) AS feedback_id, row_no, post_url FROM feedback_posts"
RANK_TOP_K = f"""{_ROSTER}
SELECT row_number() OVER (ORDER BY {roster.TOTAL} DESC NULLS LAST, height DESC NULLS LAST, row_no) AS rank_no,
    row_no, applicant_no, height, {roster.TOTAL} AS total
FROM applicants QUALIFY rank_no <= 20
"""
ORDERED_CATEGORIES = """
SELECT row_no, period_label, category_no FROM feedback_posts LEFT JOIN (
    SELECT period_label, row_number() OVER (ORDER BY min(row_no)) AS category_no
    FROM feedback_posts WHERE period_label IS NOT NULL GROUP BY period_label) USING (period_label)
"""
SORT_SINGLE = (
    f"{_ROSTER} SELECT * FROM applicants ORDER BY height DESC NULLS LAST, row_no"
)
SORT_MULTI = f"{_ROSTER} SELECT * FROM applicants ORDER BY rebounds NULLS LAST, points DESC NULLS LAST, row_no"
SORT_BY_KEY = (
    f"{_ROSTER} SELECT * FROM applicants ORDER BY applicant_no NULLS LAST, row_no"
)
SORT_BY_PERIOD = (
    f"{WITH_POSTS} SELECT * FROM periods ORDER BY {MONTH}, {START_DAY}, period_label"
)
HEAD_ROWS = f"{_ROSTER} SELECT * FROM applicants ORDER BY row_no LIMIT 5"
TAIL_ROWS = f"{_ROSTER} SELECT * FROM (SELECT * FROM applicants ORDER BY row_no DESC LIMIT 5) ORDER BY row_no"
TOP_K = f"""{_FEEDS}
SELECT row_number() OVER (ORDER BY average_forever DESC NULLS LAST, row_no) AS rank_no, *
FROM usage_rows QUALIFY rank_no <= 15
"""
BOTTOM_K = f"""{_ROSTER}
SELECT row_number() OVER (ORDER BY points NULLS LAST, row_no) AS rank_no, * FROM applicants QUALIFY rank_no <= 15
"""

# Expressions

_CAPITALISED = (
    "upper(court_position[1:1]) || lower(court_position[2:]) AS position_text"
)

STR_STARTS_WITH = (
    f"{_ROSTER} SELECT * FROM applicants WHERE starts_with(applicant_name, '송')"
)
STR_CONTAINS = (
    f"{_ROSTER} SELECT * FROM applicants WHERE regexp_matches(court_position, '[SP]F')"
)
STR_CHANGE_CASE = """
SELECT row_no, lower(court_position) AS lower_position, upper(court_position) AS upper_position FROM roster
"""
STR_CAPITALIZE = f"SELECT row_no, {_CAPITALISED} FROM roster"
STR_CONCAT = "SELECT row_no, school || '등학교' AS school_name FROM roster"
NUMBER_WITH_UNIT = "SELECT row_no, height || 'cm' AS height_text FROM roster"
FORMAT_NUMBERS = f"""
SELECT row_no, {format_integer("average_forever / 60")} AS hours_text,
    {format_integer("100 * positive / nullif(positive + negative, 0)")} || '%' AS positive_text
FROM game_usage
"""
SPLIT_EXPLODE_TRIM = f"{_FEEDS} SELECT * FROM tokens"
EXTRACT_MONTH = f"SELECT row_no, {MONTH} AS month_only FROM feedback_posts"
EXTRACT_MONTH_DAY = f"SELECT row_no, {START_MONTH} AS start_month, {START_DAY} AS start_day FROM feedback_posts"
ROW_SUM = f"{_ROSTER} SELECT row_no, {roster.TOTAL} AS total FROM applicants"
SCALAR_ARITHMETIC = (
    "SELECT row_no, grade + 1 AS next_grade, grade * 500 AS marker_size FROM roster"
)
SAFE_RATE = f"SELECT row_no, {POSITIVE_RATE} AS positive_rate FROM game_usage"
SMOOTHED_RATIO = f"{_FEEDS} SELECT row_no, average_forever / nullif(price + 1, 0) AS value_score FROM usage_rows"
ROSTER_APPLY_FUNCTION = f"SELECT row_no, applicant_no, height || 'cm' AS height_text, {_CAPITALISED} FROM roster"
POST_PERIOD_PARTS = f"""
SELECT row_no, period_label, {START_MONTH} AS start_month, {START_DAY} AS start_day, {MONTH} AS month_only
FROM feedback_posts
"""
APPLY_SCALAR = """
SELECT row_no, coalesce(nullif(regexp_extract(post_url, '^https?://([^/]+)', 1), ''), 'unknown') AS site
FROM feedback_posts
"""
APPLY_MULTI_OUTPUT = r"""
SELECT row_no, owners, try_cast(ends.low AS BIGINT) AS fewest_owners, try_cast(ends.high AS BIGINT) AS most_owners
FROM (SELECT *, regexp_extract(replace(owners, ',', ''), '^(\d{1,18}) \.\. (\d{1,18})$', ['low', 'high']) AS ends
      FROM game_usage)
"""
EXPAND_BY_KEY = f"{WITH_REVIEWS} SELECT * FROM newest_pages WHERE appid IN (SELECT appid FROM game_usage)"
