"""DuckDB reference queries over a snapshot's tables, used in tests to verify the final streaming results.

The two reports and the revenue queue match their batch equivalents, whose SQL is defined in the catalogue package.
"""

from reelworks.catalogue.sql import (
    CORRECTIONS_CTES,
    PAGES_CTES,
    PREVIEW_COLUMNS,
    RECORDED_LANDING_CTES,
    WAIT_SECONDS,
)

INGESTED_FILMS = f"""
WITH {RECORDED_LANDING_CTES},
standing AS (
    SELECT partition_month, max(landed_at) AS landed_at FROM deliveries WHERE unsound_chunks = 0 GROUP BY ALL)
SELECT 'movies_' || partition_month || '_' || last_day(partition_month) || '.json' AS file_name,
       partition_month, id, title, release_date, genre_ids, popularity, vote_count
FROM delivered_rows SEMI JOIN standing USING (partition_month, landed_at)
"""

CURRENT_REVENUES = f"""
WITH {CORRECTIONS_CTES},
named AS (SELECT partition_month, movie_id, count(DISTINCT batch_id) AS batches FROM pairs GROUP BY ALL)
SELECT partition_month, movie_id, revenue, sent_at, batch_id, batches
FROM winners JOIN named USING (partition_month, movie_id)
"""

LISTING_PROGRESS = f"WITH {PAGES_CTES} FROM listings"

REQUEST_HEALTH = """
SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, count(*) AS requests,
       count(*) FILTER (status = 200) AS succeeded, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status >= 400 AND status <> 429) AS errors, count(*) - count(status) AS timeouts,
       count(DISTINCT movie_id) AS nb_films
FROM detail_responses GROUP BY ALL
"""

THROTTLE_EPISODES = f"""
WITH gaps AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (ORDER BY fetched_at) AS gap
    FROM detail_responses WHERE status = 429),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECONDS) OVER (ORDER BY fetched_at) AS episode FROM gaps)
SELECT min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS responses,
       count(DISTINCT movie_id) AS nb_films, sum({WAIT_SECONDS})::BIGINT AS wait_seconds
FROM numbered GROUP BY episode
"""

ENRICHMENT_LAG = f"""
WITH {PAGES_CTES},
listed AS (
    SELECT response_id, fetched_at, {PREVIEW_COLUMNS}
    FROM (SELECT response_id, fetched_at, unnest(results) AS record FROM read_pages))
SELECT l.response_id, l.id AS movie_id, l.fetched_at AS listed_at, min(d.fetched_at) AS answered_at
FROM listed l
LEFT JOIN (FROM detail_responses WHERE status = 200) d
       ON d.movie_id = l.id AND d.fetched_at BETWEEN l.fetched_at AND l.fetched_at + INTERVAL 24 HOURS
WHERE l.id IS NOT NULL GROUP BY ALL
"""
