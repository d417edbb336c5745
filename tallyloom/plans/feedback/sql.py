"""DuckDB reference SQL that computes the expected results of the feedback queries from the input tables."""

from tallyloom.plans.feedback.posts import FIELDS
from tallyloom.plans.sql_parts import (
    MONTH,
    START_DAY,
    START_MONTH,
    strip_whitespace_sql,
)

_PERIOD_NO = (
    f"row_number() OVER (ORDER BY {MONTH}, {START_DAY}, period_label) AS period_no"
)


def _id(role: str) -> str:
    label_col = f"{role}_label"
    return f"CASE WHEN {label_col} IS NOT NULL THEN dense_rank() OVER (ORDER BY {label_col} NULLS LAST) END AS {role}_id"


def _build_shares_sql(
    partition_cols: str, item_col: str, condition: str = "true"
) -> str:
    not_null_filter = " AND ".join(
        f"{label_col} IS NOT NULL"
        for label_col in [*partition_cols.split(","), item_col]
    )
    return f"""
    SELECT {partition_cols}, {item_col}, count(*) AS posts, 100 * count(*) / sum(count(*)) OVER (PARTITION BY {partition_cols}) AS share_pct
    FROM labelled_posts WHERE {not_null_filter} AND {condition} GROUP BY {partition_cols}, {item_col}"""


WITH_POSTS = f"""
WITH labelled_posts AS (
    SELECT *, CASE WHEN negative_flag IN ('0', 'false', '긍정') THEN '긍정'
                   WHEN negative_flag IN ('1', 'true', '부정') THEN '부정' END AS sentiment_name
    FROM feedback_posts),
star AS (
    SELECT row_number() OVER (ORDER BY row_no) AS feedback_id, 2999 + row_number() OVER (ORDER BY row_no) AS post_id,
        {_id("period")}, period_label AS period_name, {_id("region")}, region_label AS region_name,
        {_id("source")}, source_label AS source_name, (sentiment_name = '부정')::BIGINT AS sentiment_id, sentiment_name,
        {_id("type")}, type_label AS type_name, coalesce(post_title, '') AS title, coalesce(post_url, '') AS url
    FROM labelled_posts),
periods AS (SELECT period_label, count(*) AS posts FROM labelled_posts WHERE period_label IS NOT NULL GROUP BY 1),
regions AS ({_build_shares_sql("period_label", "region_label")}),
sentiments AS ({_build_shares_sql("period_label", "sentiment_name")}),
sources AS ({_build_shares_sql("period_label", "source_label")}),
markets AS ({_build_shares_sql("period_label, region_label", "sentiment_name", "source_label = '공식포럼'")}),
complaints AS ({_build_shares_sql("period_label", "type_label", "sentiment_name = '부정'")}),
focus AS (SELECT * FROM complaints WHERE period_label = '9월18일~10월2일')
"""

FEEDBACK_CLEANING = f"""
WITH tidy AS (
    SELECT row_no, {", ".join(f"nullif({strip_whitespace_sql(f'nfc_normalize({name})')}, '') AS {name}" for name in FIELDS)}
    FROM feedback_posts)
SELECT *, count(*) OVER (PARTITION BY post_url) AS copies FROM tidy WHERE post_url IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY post_url)
UNION ALL SELECT *, 1 FROM tidy WHERE post_url IS NULL
"""

FEEDBACK_STAR_LOAD = f"{WITH_POSTS} SELECT * FROM star"

FEEDBACK_STAR = f"""{WITH_POSTS}
SELECT feedback_id, post_id, period_id, region_id, source_id, sentiment_id, type_id FROM star
"""

NEGATIVE_POSTS_SQL = f"""{WITH_POSTS}
SELECT post_id, region_name, source_name, type_name, title, url FROM star
WHERE period_name = '9월18일~10월2일' AND sentiment_id = 1
"""

PERIOD_SUMMARY = f"{WITH_POSTS} SELECT * FROM periods"
REGION_SUMMARY = f"{WITH_POSTS} SELECT * FROM regions"
SENTIMENT_SUMMARY = f"{WITH_POSTS} SELECT * FROM sentiments"
SOURCE_SUMMARY = f"{WITH_POSTS} SELECT * FROM sources"
MARKET_SENTIMENT = f"{WITH_POSTS} SELECT * FROM markets"
NEGATIVE_TYPE = f"{WITH_POSTS} SELECT * FROM focus"

FEEDBACK_REPORT_RUN = f"""{WITH_POSTS}
SELECT 'vw_period_summary' AS view_name, period_label, '' AS market, '' AS item, posts, 100::DOUBLE AS share_pct
FROM periods
UNION ALL SELECT 'vw_region_summary', period_label, '', region_label, posts, share_pct FROM regions
UNION ALL SELECT 'vw_sentiment_summary', period_label, '', sentiment_name, posts, share_pct FROM sentiments
UNION ALL SELECT 'vw_source_summary', period_label, '', source_label, posts, share_pct FROM sources
UNION ALL SELECT 'vw_market_sentiment', * FROM markets
UNION ALL SELECT 'vw_negative_type', period_label, '', type_label, posts, share_pct FROM focus
"""

POST_VOLUME_TREND = (
    f"{WITH_POSTS} SELECT period_label, {_PERIOD_NO}, posts FROM periods"
)

REGION_MIX_BY_PERIOD = f"""{WITH_POSTS}
SELECT period_label, {_PERIOD_NO},
    100 * avg((region_label = '국내')::INT) AS domestic_pct,
    100 * avg((region_label = '해외')::INT) AS overseas_pct,
    100 * avg((region_label NOT IN ('국내', '해외'))::INT) AS other_pct
FROM labelled_posts WHERE period_label IS NOT NULL AND region_label IS NOT NULL GROUP BY period_label
"""

SENTIMENT_MIX_BY_PERIOD = f"""{WITH_POSTS}
SELECT period_label, {_PERIOD_NO},
    100 * avg((sentiment_name = '긍정')::INT) AS positive_pct,
    100 * avg((sentiment_name = '부정')::INT) AS negative_pct
FROM labelled_posts WHERE period_label IS NOT NULL AND sentiment_name IS NOT NULL GROUP BY period_label
"""

SOURCE_AVERAGE_SHARE = f"""{WITH_POSTS}
SELECT source_label, count(*) AS periods, avg(share_pct) AS avg_share_pct,
    row_number() OVER (ORDER BY round(avg(share_pct), 10) DESC, source_label) AS rank_no
FROM sources GROUP BY source_label
"""

NEGATIVE_RATE_TREND = f"""{WITH_POSTS}
SELECT period_label, {_PERIOD_NO}, posts AS negative_posts, share_pct AS negative_pct
FROM sentiments WHERE sentiment_name = '부정'
"""

MARKET_SENTIMENT_MATRIX = f"""{WITH_POSTS}
SELECT period_label, row_number() OVER (ORDER BY {START_MONTH}, {START_DAY}, period_label) AS period_no,
    sum(if(region_label = '국내' AND sentiment_name = '긍정', share_pct, 0)) AS domestic_positive_pct,
    sum(if(region_label = '국내' AND sentiment_name = '부정', share_pct, 0)) AS domestic_negative_pct,
    sum(if(region_label = '해외' AND sentiment_name = '긍정', share_pct, 0)) AS overseas_positive_pct,
    sum(if(region_label = '해외' AND sentiment_name = '부정', share_pct, 0)) AS overseas_negative_pct
FROM markets GROUP BY period_label
"""

NEGATIVE_TYPE_BREAKDOWN = f"""{WITH_POSTS}
SELECT type_label, posts, share_pct, (tenths // 10) || '.' || (tenths % 10) || '%' AS share_text,
    row_number() OVER (ORDER BY posts DESC, type_label) AS rank_no
FROM (SELECT *, printf('%.0f', 1000 * posts / sum(posts) OVER ())::BIGINT AS tenths FROM focus)
"""

REGION_NEGATIVE_GAP = f"""{WITH_POSTS}
SELECT period_label, {_PERIOD_NO},
    count(*) FILTER (region_label = '국내') AS domestic_posts,
    count(*) FILTER (region_label = '해외') AS overseas_posts,
    100 * avg((sentiment_name = '부정')::INT) FILTER (region_label = '국내') AS domestic_negative_pct,
    100 * avg((sentiment_name = '부정')::INT) FILTER (region_label = '해외') AS overseas_negative_pct,
    domestic_negative_pct - overseas_negative_pct AS gap_points
FROM labelled_posts
WHERE period_label IS NOT NULL AND sentiment_name IS NOT NULL AND region_label IN ('국내', '해외')
GROUP BY period_label
"""

COMPLAINT_TYPE_LEADERS = f"""{WITH_POSTS},
ranked AS (
    SELECT period_label, dense_rank() OVER (ORDER BY {MONTH}, {START_DAY}, period_label) AS period_no,
        row_number() OVER (PARTITION BY period_label ORDER BY posts DESC, type_label) AS rank_no,
        type_label, posts, share_pct
    FROM complaints)
SELECT r.*, CASE WHEN r.period_no > 1 THEN coalesce(earlier.share_pct, 0) END AS previous_share_pct
FROM ranked r LEFT JOIN ranked earlier ON earlier.period_no = r.period_no - 1 AND earlier.type_label = r.type_label
WHERE r.rank_no <= 3
"""

FEEDBACK_SUBTOTALS = f"""{WITH_POSTS}
SELECT ['prs', 'pr', 'ps', 'p', 'rs', 'r', 's', 'all'][1 + grouping(period_label, region_label, source_label)]
        AS grouped_by,
    period_label, region_label, source_label, count(*) AS posts, count(sentiment_name) AS labelled_posts,
    count(*) FILTER (sentiment_name = '부정') AS negative_posts,
    100 * avg((sentiment_name = '부정')::INT) AS negative_pct,
    100 * negative_posts / (SELECT nullif(count(*), 0) FROM labelled_posts WHERE sentiment_name = '부정')
        AS negative_weight_pct
FROM labelled_posts GROUP BY CUBE (period_label, region_label, source_label) HAVING count(*) > 0
"""

FEEDBACK_STREAM_NEGATIVE_RATE = f"""{WITH_POSTS}
SELECT period_label, region_label, count(*) AS posts, count(sentiment_name) AS labelled_posts,
    count(*) FILTER (sentiment_name = '부정') AS negative_posts,
    100 * avg((sentiment_name = '부정')::INT) AS negative_pct
FROM labelled_posts WHERE period_label IS NOT NULL AND region_label IS NOT NULL GROUP BY 1, 2
"""

FEEDBACK_STORED_VIEWS = f"""
WITH cleaned_posts AS ({FEEDBACK_CLEANING})
SELECT 1 AS load_no, * FROM ({FEEDBACK_REPORT_RUN})
UNION ALL SELECT 2, * FROM ({FEEDBACK_REPORT_RUN.replace("feedback_posts", "cleaned_posts")})
"""

FEEDBACK_REPORT_BARS = f"""{WITH_POSTS},
cells AS (
    SELECT 'region_mix' AS chart_name, period_label, {MONTH} AS month, [region_label] AS series, share_pct FROM regions
    UNION ALL
    SELECT 'market_sentiment', period_label, {START_MONTH}, [region_label, sentiment_name], share_pct FROM markets),
grid AS (
    SELECT chart_name, period_label,
        dense_rank() OVER (PARTITION BY chart_name ORDER BY month, {START_DAY}, period_label) - 1 AS pos,
        (dense_rank() OVER (PARTITION BY chart_name ORDER BY series) - 1)::INT AS series_no,
        array_to_string(series, '-') AS series_name, coalesce(share_pct, 0) AS share_pct
    FROM (SELECT DISTINCT chart_name, period_label, month FROM cells)
    JOIN (SELECT DISTINCT chart_name, series FROM cells) USING (chart_name)
    LEFT JOIN cells USING (chart_name, period_label, month, series))
SELECT *, pos + if(chart_name = 'region_mix', 0, (series_no - 1.5::DOUBLE) * 0.18) AS bar_x,
    coalesce(sum(share_pct) FILTER (chart_name = 'region_mix') OVER below, 0) AS bar_bottom,
    bar_bottom + share_pct AS bar_top
FROM grid
WINDOW below AS (PARTITION BY chart_name, pos ORDER BY series_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
