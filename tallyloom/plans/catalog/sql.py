"""DuckDB reference SQL that computes the catalog queries' expected results from the input tables."""

from tallyloom.plans.sql_parts import (
    POSITIVE_RATE,
    nan_to_null,
    strip_whitespace_sql,
    format_integer,
)

_FIRST_ROW = (
    "WHERE appid IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY appid)"
)

FEEDS = f"""
catalog_rows AS (SELECT * REPLACE ({nan_to_null("price")} AS price) FROM game_catalog),
added_rows AS (SELECT * REPLACE ({nan_to_null("price")} AS price) FROM catalog_additions),
usage_rows AS (SELECT * REPLACE ({nan_to_null("price")} AS price) FROM game_usage),
listed AS (SELECT * FROM catalog_rows {_FIRST_ROW}),
played AS (SELECT *, {POSITIVE_RATE} AS positive_rate FROM usage_rows {_FIRST_ROW}),
tokens AS (
    SELECT row_no, appid, {strip_whitespace_sql("token")} AS genre_name
    FROM (SELECT row_no, appid, unnest(string_split(genres, ';')) AS token FROM catalog_rows)),
listed_tokens AS (SELECT appid, genre_name FROM tokens WHERE row_no IN (SELECT row_no FROM listed)),
listed_genres AS (SELECT DISTINCT * FROM listed_tokens)
"""

WITH_GAMES = f"""
WITH {FEEDS},
games AS (
    SELECT appid, l.game_name AS name, release_date, l.price, genres, average_forever AS avg_playtime,
        median_forever AS median_playtime, owners AS owners_text, positive AS positive_cnt,
        negative AS negative_cnt, positive_rate, average_forever / nullif(l.price + 1, 0) AS value_score
    FROM listed l JOIN played USING (appid)),
links AS (SELECT *, dense_rank() OVER (ORDER BY genre_name) AS genre_id FROM games JOIN listed_tokens USING (appid)),
genre_means AS (
    SELECT genre_name, count(*) AS links, avg(avg_playtime) AS avg_playtime, avg(price) AS avg_price,
        avg(positive_rate) AS avg_positive_rate
    FROM links GROUP BY 1)
"""

MATCHED_GAMES = f"{WITH_GAMES} SELECT * EXCLUDE (value_score) FROM games"

CATALOG_STAR_LOAD = f"""{WITH_GAMES}
SELECT * EXCLUDE (genres, value_score) FROM games LEFT JOIN (
    SELECT appid, string_agg(genre_id::VARCHAR, ';' ORDER BY genre_id) AS genre_ids,
        string_agg(genre_name, ';' ORDER BY genre_id) AS genre_names
    FROM links GROUP BY 1) USING (appid)
"""

_WITH_LOADS = f"""{WITH_GAMES},
loaded AS (
    SELECT appid, 1 AS load_no, name, price, avg_playtime, positive_rate, genres FROM games
    UNION ALL
    SELECT appid, 2, a.game_name, a.price, average_forever, positive_rate, genres
    FROM (SELECT * FROM added_rows {_FIRST_ROW}) a JOIN played USING (appid)
    WHERE appid NOT IN (SELECT appid FROM games)),
loaded_tokens AS (
    SELECT appid, load_no, {strip_whitespace_sql("token")} AS genre_name
    FROM (SELECT appid, load_no, unnest(string_split(genres, ';')) AS token FROM loaded))
"""

CATALOG_STORED_VIEWS = f"""{_WITH_LOADS},
seen AS (SELECT * EXCLUDE (load_no), unnest(range(load_no, 3))::INT AS load_no FROM loaded),
seen_links AS (SELECT seen.*, genre_name FROM seen JOIN loaded_tokens USING (appid))
SELECT load_no, 'view_genre_summary' AS view_name, genre_name, 1::BIGINT AS view_rows, avg(price) AS avg_price,
    avg(avg_playtime) AS avg_playtime, avg(positive_rate) AS avg_positive_rate
FROM seen_links GROUP BY load_no, genre_name
UNION ALL SELECT load_no, 'view_playtime_stats', genre_name, count(*), avg(price), avg(avg_playtime), NULL
FROM seen_links GROUP BY load_no, genre_name
UNION ALL SELECT load_no, 'view_review_stats', genre_name, count(*), NULL, NULL, avg(positive_rate)
FROM seen_links GROUP BY load_no, genre_name
UNION ALL SELECT load_no, 'view_market_opportunity', '', count(*), avg(price), avg(avg_playtime), avg(positive_rate)
FROM seen GROUP BY load_no
"""

CATALOG_APPEND_LOAD = f"""{_WITH_LOADS},
ids AS (
    SELECT genre_name, row_number() OVER (ORDER BY min(load_no), genre_name) AS genre_id FROM loaded_tokens GROUP BY 1)
SELECT * EXCLUDE (positive_rate, genres) FROM loaded LEFT JOIN (
    SELECT appid, string_agg(genre_id::VARCHAR, ';' ORDER BY genre_id) AS genre_ids
    FROM loaded_tokens JOIN ids USING (genre_name) GROUP BY 1) USING (appid)
"""

CATALOG_REPORT_RUN = f"""{WITH_GAMES}
SELECT unnest(['view_playtime_stats', 'view_review_stats']) AS output_name, count(*) AS row_count FROM links
UNION ALL SELECT 'view_market_opportunity', count(*) FROM games
UNION ALL SELECT unnest(['view_genre_summary', 'genre_price_vs_playtime', 'genre_playtime_vs_rating']), count(*)
    FROM genre_means
UNION ALL SELECT unnest(['genre_playtime_top15', 'genre_rating_bottom15']), least(count(*), 15) FROM genre_means
UNION ALL SELECT 'genre_value_top20', least(count(*), 20) FROM genre_means
UNION ALL SELECT 'game_value_top20', least(count(genres), 20) FROM games
"""

GENRE_SUMMARY = f"{WITH_GAMES} SELECT * FROM genre_means"
GENRE_PRICE_VS_PLAYTIME = (
    f"{WITH_GAMES} SELECT genre_name, avg_price, avg_playtime FROM genre_means"
)
GENRE_PLAYTIME_VS_RATING = (
    f"{WITH_GAMES} SELECT genre_name, avg_playtime, avg_positive_rate FROM genre_means"
)

PLAYTIME_STATS = f"""{WITH_GAMES}
SELECT appid, genre_id, genre_name, name, price, avg_playtime, median_playtime FROM links
"""

REVIEW_STATS = f"""{WITH_GAMES}
SELECT appid, genre_id, genre_name, name, positive_cnt, negative_cnt, positive_rate FROM links
"""

GAME_GENRE_STATS = f"""
SELECT p.*, positive_cnt, negative_cnt, positive_rate
FROM ({PLAYTIME_STATS}) p LEFT JOIN ({REVIEW_STATS}) r USING (appid, genre_id, genre_name)
"""

MARKET_OPPORTUNITY = f"""{WITH_GAMES}
SELECT appid, price, avg_playtime, positive_rate, value_score * positive_rate AS market_opportunity_index FROM games
"""

GENRE_PLAYTIME_TOP15 = f"""{WITH_GAMES}
SELECT row_number() OVER (ORDER BY avg_playtime DESC NULLS LAST, genre_name) AS rank_no, genre_name, avg_playtime
FROM genre_means QUALIFY rank_no <= 15
"""

GENRE_VALUE_TOP20 = f"""{WITH_GAMES}
SELECT row_number() OVER (ORDER BY round(price_time_gap, 12) NULLS LAST, genre_name) AS rank_no, *
FROM (
    SELECT genre_name, avg_price, avg_playtime, avg_price / nullif(avg_playtime + 1, 0) AS price_time_gap
    FROM genre_means)
QUALIFY rank_no <= 20
"""

GENRE_RATING_BOTTOM15 = f"""{WITH_GAMES}
SELECT row_number() OVER (ORDER BY round(avg_positive_rate, 12) NULLS LAST, genre_name) AS rank_no,
    genre_name, avg_positive_rate
FROM genre_means QUALIFY rank_no <= 15
"""

GAME_VALUE_TOP20 = f"""{WITH_GAMES},
best AS (
    SELECT row_number() OVER (ORDER BY value_score DESC NULLS LAST, appid) AS rank_no, *
    FROM games WHERE genres IS NOT NULL QUALIFY rank_no <= 20)
SELECT rank_no, appid, name, rank_no || '위 | ' || name AS rank_label, value_score,
    (value_score - min(value_score) OVER ()) / nullif(max(value_score) OVER () - min(value_score) OVER (), 0)
        AS scaled_score,
    {format_integer("value_score")} AS score_text
FROM best
"""

GENRE_BEST_VALUE_GAMES = f"""{WITH_GAMES}
SELECT genre_name, row_number() OVER (PARTITION BY genre_name ORDER BY value_score DESC, appid) AS rank_no,
    appid, name, value_score
FROM games JOIN listed_genres USING (appid) WHERE value_score IS NOT NULL QUALIFY rank_no <= 20
"""

GENRE_CORRELATIONS = f"""{WITH_GAMES}
SELECT genre_name, count(*) AS games, {nan_to_null("corr(price, avg_playtime)")} AS price_playtime_corr,
    {nan_to_null("corr(avg_playtime, positive_rate)")} AS playtime_rating_corr
FROM games JOIN listed_genres USING (appid) GROUP BY 1
"""

SUFFIXED_COLUMNS = """
c.appid, c.row_no AS row_no_kg, c.game_name AS game_name_kg, release_date, c.price AS price_kg, genres,
u.row_no AS row_no_spy, u.game_name AS game_name_spy, u.price AS price_spy, average_forever, median_forever,
owners, positive, negative
"""

FEED_JOIN_SUFFIXED = f"""
WITH {FEEDS} SELECT {SUFFIXED_COLUMNS} FROM catalog_rows c JOIN usage_rows u ON c.appid IS NOT DISTINCT FROM u.appid
"""

FEED_RECONCILIATION = f"""
WITH {FEEDS}
SELECT coalesce(c.appid, u.appid) AS appid,
    CASE WHEN u.appid IS NULL THEN 'catalog_only' WHEN c.appid IS NULL THEN 'usage_only' ELSE 'both' END AS presence,
    coalesce(c.game_name, u.game_name) AS name, coalesce(c.price, u.price) AS price,
    coalesce(c.game_name <> u.game_name, false) AS name_differs, coalesce(c.price <> u.price, false) AS price_differs
FROM listed c FULL JOIN played u ON c.appid = u.appid
"""

FEED_KEY_VIOLATIONS = """
WITH counts AS (
    SELECT table_name, appid, count(*) AS row_count, min(row_no) AS first_row_no
    FROM (SELECT 'game_catalog' AS table_name, appid, row_no FROM game_catalog
          UNION ALL SELECT 'catalog_additions', appid, row_no FROM catalog_additions
          UNION ALL SELECT 'game_usage', appid, row_no FROM game_usage)
    GROUP BY 1, 2)
SELECT table_name, if(appid IS NULL, 'null_key', 'repeated_key') AS problem, appid, row_count, first_row_no
FROM counts WHERE appid IS NULL OR row_count > 1
UNION ALL
SELECT table_name, 'already_listed', appid, row_count, first_row_no
FROM counts WHERE table_name = 'catalog_additions' AND appid IN (SELECT appid FROM game_catalog)
"""

GAME_ORPHANS = """
SELECT child_table, appid, count(*) AS row_count
FROM (SELECT 'game_usage' AS child_table, appid FROM game_usage
      UNION ALL SELECT 'review_payloads', appid FROM review_payloads) child
WHERE appid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM game_catalog c WHERE c.appid = child.appid)
GROUP BY 1, 2
"""
