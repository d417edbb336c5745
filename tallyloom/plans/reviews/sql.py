"""DuckDB reference SQL defining the expected results of the review queries over the input tables."""

from tallyloom.plans.catalog.sql import FEEDS

WITH_REVIEWS = f"""
WITH {FEEDS},
documents AS (
    SELECT fetch_id, appid, fetched_at, coalesce(json_type(document) = 'OBJECT', false) AS valid,
        json_extract(document, '$.reviews[*]') AS elements
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM review_payloads)),
fetched_reviews AS (
    SELECT fetch_id, review_no, appid, fetched_at,
        (element ->> 'review_id')::BIGINT AS review_id,
        (element ->> '$.author.author_id')::BIGINT AS author_id,
        element ->> 'review' AS review_text,
        (element ->> 'voted_up')::BOOLEAN AS voted_up,
        if(json_exists(element, '$.author.playtime_forever'), (element ->> '$.author.playtime_forever')::BIGINT, 0)
            AS playtime,
        (element ->> 'timestamp_created')::BIGINT AS timestamp_created
    FROM (SELECT * EXCLUDE (elements), generate_subscripts(elements, 1)::INT - 1 AS review_no,
              unnest(elements) AS element
          FROM documents WHERE valid)),
current_reviews AS (
    SELECT *, make_timestamp(timestamp_created * 1000000)::DATE AS review_day
    FROM fetched_reviews WHERE review_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY appid, review_id ORDER BY fetched_at DESC, fetch_id DESC, review_no DESC)),
newest_pages AS (
    SELECT appid, review_no, review_text, voted_up, playtime, timestamp_created FROM fetched_reviews
    WHERE review_no < 200 AND fetch_id IN (
        SELECT fetch_id FROM documents WHERE valid
        QUALIFY 1 = row_number() OVER (PARTITION BY appid ORDER BY fetched_at DESC, fetch_id DESC)))
"""

PAYLOAD_SCAN = "SELECT * FROM review_payloads"

REVIEW_FLATTEN = f"""{WITH_REVIEWS}
SELECT fetch_id, review_no, appid, review_text, voted_up, playtime, timestamp_created FROM fetched_reviews
"""

FLATTEN_REVIEWS = (
    f"SELECT r.* FROM ({REVIEW_FLATTEN}) r JOIN review_payloads USING (fetch_id)"
)

REVIEW_EXPAND_BY_GAME = f"{WITH_REVIEWS} SELECT * FROM newest_pages WHERE appid IN (SELECT appid FROM game_catalog)"

REVIEW_WORKBOOK_EXPORT = f"""{WITH_REVIEWS}
SELECT appid, count(*) AS reviews, count(*) FILTER (voted_up) AS up_votes,
    coalesce(sum(playtime), 0)::BIGINT AS playtime_sum, coalesce(sum(length(review_text)), 0)::BIGINT AS text_chars,
    max(timestamp_created) AS last_created, count(DISTINCT (place - 1) // sheet_rows) AS workbooks
FROM (SELECT *, row_number() OVER (ORDER BY appid, fetch_id, review_no) AS place,
          least(greatest(ceil(count(*) OVER () / 64), 1000), 100000)::BIGINT AS sheet_rows
      FROM fetched_reviews)
GROUP BY 1
"""

REVIEW_VS_FEED_RATING = f"""{WITH_REVIEWS}
SELECT appid, count(*) AS voted_reviews, avg(voted_up::INT) AS review_rate, positive_rate,
    review_rate - positive_rate AS rate_gap
FROM current_reviews JOIN played USING (appid) WHERE voted_up IS NOT NULL GROUP BY appid, positive_rate
"""

GENRE_REVIEW_TREND = f"""{WITH_REVIEWS},
months AS (
    SELECT genre_name, date_trunc('month', review_day) AS first_day, count(*) AS reviews, avg(voted_up::INT) AS up_rate
    FROM current_reviews JOIN listed_genres USING (appid) WHERE review_day IS NOT NULL GROUP BY 1, 2)
SELECT m.genre_name, strftime(m.first_day, '%Y-%m') AS review_month, m.reviews, m.up_rate,
    earlier.up_rate AS previous_up_rate
FROM months m
LEFT JOIN months earlier ON earlier.genre_name = m.genre_name AND earlier.first_day + INTERVAL 1 MONTH = m.first_day
"""

REVIEW_STREAM_INGEST = f"""{WITH_REVIEWS}
SELECT d.fetch_id, d.appid,
    CASE WHEN NOT valid THEN 'invalid' WHEN count(review_no) = 0 THEN 'empty' ELSE 'ok' END AS status,
    count(review_no) AS stored_reviews, count(*) FILTER (voted_up) AS up_votes
FROM documents d LEFT JOIN fetched_reviews r ON r.fetch_id = d.fetch_id GROUP BY d.fetch_id, d.appid, valid
"""

REVIEW_STREAM_DAILY_VOTES = f"""{WITH_REVIEWS}
SELECT appid, review_day, count(*) AS reviews, count(*) FILTER (voted_up) AS up_votes,
    count(*) FILTER (NOT voted_up) AS down_votes
FROM current_reviews WHERE review_day IS NOT NULL GROUP BY 1, 2
"""

EXACT_GENRE_AUDIENCES = f"""{WITH_REVIEWS}
SELECT genre_name, count(DISTINCT appid) AS games, count(DISTINCT author_id) AS authors
FROM fetched_reviews JOIN listed_genres USING (appid) WHERE author_id IS NOT NULL GROUP BY 1
"""

GENRE_VOTE_BY_PLAYTIME = f"""{WITH_REVIEWS}
SELECT genre_name, decile::INT AS decile, count(*) AS reviews, min(playtime) AS min_playtime,
    max(playtime) AS max_playtime, count(*) FILTER (voted_up) AS up_votes, avg(voted_up::INT) AS up_rate
FROM (SELECT *, 1 + 10 * (rank() OVER (genre ORDER BY playtime) - 1) // count(*) OVER genre AS decile
      FROM current_reviews JOIN listed_genres USING (appid) WHERE playtime IS NOT NULL AND voted_up IS NOT NULL
      WINDOW genre AS (PARTITION BY genre_name))
GROUP BY 1, 2
"""
