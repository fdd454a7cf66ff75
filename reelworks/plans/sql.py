"""DuckDB reference queries over a snapshot's tables. Tests compare their results with each job's output."""

from reelworks.catalogue.sql import (
    CORRECTIONS_CTES,
    GRAINS_CTES,
    LANDING_CTES,
    OUTCOMES_CTES,
    PAGES_CTES,
    PEARSON,
    PREVIEW_COLUMNS,
    RECORDED_LANDING_CTES,
    STORED_GRAINS_CTES,
)

_REVENUE_COLUMNS = "id, title, partition_month, popularity, revenue"
_RELOAD_COLUMNS = (
    "id, title, release_date, genre_ids, popularity, partition_month, revenue"
)
_FILM_COLUMNS = "id, title, release_date, genre_ids, popularity, vote_count, partition_month, revenue"
_DECEMBER_FILE = "'movies_2025-12-01_2025-12-31.json'"

# Requires a ``chunks`` CTE; defines ``films``, the film table after loading and enriching those chunks.
_REFETCH_PART = f"""
{LANDING_CTES},
asked AS (SELECT DISTINCT id AS movie_id FROM landed_rows), {OUTCOMES_CTES},
films AS (
    FROM movie ANTI JOIN loadable USING (partition_month)
    UNION ALL BY NAME
    SELECT r.* REPLACE (o.revenue AS revenue) FROM landed_rows r LEFT JOIN outcomes o ON o.movie_id = r.id)
"""

REFRESHED_GENRES = """
WITH answers AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END::JSON AS doc,
           json_extract(doc, '$.genres[*]') AS entries
    FROM genre_responses),
latest AS (
    FROM answers
    WHERE json_type(doc) = 'OBJECT'
      AND len([entry FOR entry IN entries IF list_has_all(json_keys(entry), ['id', 'name'])]) = len(entries)
    ORDER BY fetched_at DESC, response_id DESC LIMIT 1)
SELECT (entry ->> 'id')::INT AS genre_id, entry ->> 'name' AS genre_name
FROM (SELECT unnest(entries) AS entry FROM latest)
UNION ALL
FROM genres WHERE NOT EXISTS (FROM latest)
"""

_MONTHLY_RUN_PART = f"""
{PAGES_CTES}, chunks AS (FROM extracted WHERE file_name = {_DECEMBER_FILE}), {_REFETCH_PART},
dimension AS ({REFRESHED_GENRES}), {GRAINS_CTES}
"""

GENRE_YEARS_AFTER_RUN = (
    f"WITH {_MONTHLY_RUN_PART} FROM genre_years WHERE EXISTS (FROM loadable)"
)

TITLES_AFTER_RUN = f"WITH {_MONTHLY_RUN_PART} SELECT * EXCLUDE (names) FROM titles WHERE EXISTS (FROM loadable)"

BACKFILLED_FILMS = f"""
WITH {PAGES_CTES}, chunks AS (FROM extracted WHERE file_name BETWEEN 'movies_2017' AND {_DECEMBER_FILE}),
{_REFETCH_PART}
SELECT {_RELOAD_COLUMNS} FROM films
"""

EXTRACTED_RECORDS = f"""
WITH {PAGES_CTES}
SELECT file_name, {PREVIEW_COLUMNS}
FROM (SELECT file_name, unnest(json_extract(content, '$[*]')) AS record FROM extracted)
"""

FILMS_AFTER_LOAD = f"""
WITH chunks AS (FROM landing_chunks WHERE file_name = {_DECEMBER_FILE}), {LANDING_CTES} FROM reloaded
"""

RELOADED_FILMS = f"WITH {RECORDED_LANDING_CTES} SELECT {_RELOAD_COLUMNS} FROM reloaded"

_POLL_PART = """
chosen AS (
    SELECT max(file_name) AS name, try_cast(split_part(max(file_name), '_', 2) AS DATE) AS month
    FROM landing_chunks WHERE starts_with(file_name, 'movies_') AND ends_with(file_name, '.json')),
chunks AS (
    SELECT c.* REPLACE ('movies_' || month || '_' || last_day(month) || '.json' AS file_name)
    FROM landing_chunks c JOIN chosen ON c.file_name = name WHERE name <> 'movies_2025-11-01_2025-11-30.json')
"""

POLLED_ROWS = f"""
WITH {_POLL_PART}, {LANDING_CTES}
SELECT (SELECT name FROM chosen) AS file_name, partition_month, id, title, release_date, popularity
FROM landed_rows
"""

TITLES_AFTER_POLL = f"""
WITH {_POLL_PART}, {_REFETCH_PART}, dimension AS ({REFRESHED_GENRES}), {GRAINS_CTES}
SELECT * EXCLUDE (names) FROM titles WHERE EXISTS (FROM loadable)
"""

EXTRACTED_AND_ENRICHED_FILMS = f"""
WITH {PAGES_CTES}, chunks AS (FROM extracted), {_REFETCH_PART}
SELECT 'movies_' || partition_month || '_' || last_day(partition_month) || '.json' AS file_name, {_FILM_COLUMNS}
FROM films SEMI JOIN loadable USING (partition_month)
"""

LOADED_ENRICHED_AND_CORRECTED_FILMS = f"""
WITH chunks AS (FROM landing_chunks WHERE file_name = {_DECEMBER_FILE}), {LANDING_CTES},
asked AS (SELECT DISTINCT id AS movie_id FROM reloaded WHERE revenue IS NULL AND partition_month = '2025-12-01'),
{OUTCOMES_CTES}, {CORRECTIONS_CTES}
SELECT {_FILM_COLUMNS} FROM (
    SELECT r.* REPLACE (
        CASE WHEN w.movie_id IS NOT NULL THEN w.revenue
             WHEN outcome = 'fetched' AND r.partition_month = '2025-12-01' THEN o.revenue
             ELSE r.revenue END AS revenue)
    FROM reloaded r LEFT JOIN outcomes o ON o.movie_id = r.id
    LEFT JOIN winners w ON w.movie_id = r.id AND w.partition_month = r.partition_month)
"""

GENRE_YEARS_AS_OF = f"""
WITH {CORRECTIONS_CTES},
times AS (SELECT unnest(['2022-07-01', '2025-12-10 12:00:00', '2026-01-15 01:00:00']::TIMESTAMP[]) AS known_at),
figures AS (
    FROM pairs JOIN times ON sent_at <= known_at QUALIFY row_number() OVER (
        PARTITION BY known_at, partition_month, movie_id ORDER BY sent_at DESC, batch_id DESC, position DESC) = 1),
known AS (
    SELECT t.known_at, id, year(release_date)::INT AS release_year, popularity, unnest(genre_ids) AS genre_id,
           if(f.movie_id IS NULL, m.revenue, f.revenue) AS revenue
    FROM movie m JOIN times t ON m.partition_month < date_trunc('month', t.known_at)
    LEFT JOIN figures f ON (f.known_at, f.partition_month) = (t.known_at, m.partition_month) AND f.movie_id = m.id)
SELECT known_at, genre_name, release_year, avg(popularity) AS avg_popularity, avg(revenue) AS avg_revenue,
       count(DISTINCT id) AS nb_films, {PEARSON} AS popularity_revenue_correlation
FROM known JOIN genres USING (genre_id)
WHERE popularity IS NOT NULL AND revenue > 0 AND release_year >= year(known_at) - 8
GROUP BY known_at, genre_name, release_year
"""

MERGED_FILMS = f"""
WITH {RECORDED_LANDING_CTES},
sides AS (
    SELECT * REPLACE (max(revenue) OVER keyed AS revenue)
    FROM (SELECT *, 'stored' AS side FROM movie UNION ALL BY NAME SELECT *, 'landed' AS side FROM landed_rows)
    WHERE id IS NOT NULL
    WINDOW keyed AS (PARTITION BY side, partition_month, id)
    QUALIFY row_number() OVER (keyed ORDER BY vote_count DESC, popularity DESC, title DESC) = 1)
SELECT partition_month, id,
       if(l.side IS NULL, s.title, l.title) AS title,
       if(l.side IS NULL, s.popularity, l.popularity) AS popularity,
       if(l.side IS NULL, s.vote_count, l.vote_count) AS vote_count, s.revenue,
       CASE WHEN l.side IS NULL THEN 'kept' WHEN s.side IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM (FROM sides WHERE side = 'stored') s
FULL JOIN (FROM sides WHERE side = 'landed') l USING (partition_month, id)
"""

ENRICHED_FILMS = f"""
WITH asked AS (
    SELECT DISTINCT id AS movie_id FROM movie WHERE revenue IS NULL AND partition_month = '2025-12-01'),
{OUTCOMES_CTES}
SELECT id, title, partition_month, popularity,
       if(outcome = 'fetched' AND partition_month = '2025-12-01', o.revenue, m.revenue) AS revenue
FROM movie m LEFT JOIN outcomes o ON o.movie_id = m.id
"""

FETCH_OUTCOMES = f"""
WITH asked AS (SELECT DISTINCT id AS movie_id FROM movie WHERE revenue IS NULL AND id IS NOT NULL),
{OUTCOMES_CTES}
FROM outcomes
"""

CORRECTED_FILMS = f"WITH {CORRECTIONS_CTES} SELECT {_REVENUE_COLUMNS} FROM corrected"

CORRECTED_GENRE_YEARS = f"""
WITH {CORRECTIONS_CTES}, films AS (FROM corrected), dimension AS (FROM genres), {GRAINS_CTES} FROM genre_years
"""

REVENUE_PERIODS = f"""
WITH {CORRECTIONS_CTES},
figures AS (
    FROM pairs QUALIFY row_number() OVER (
        PARTITION BY partition_month, movie_id, sent_at ORDER BY batch_id DESC, position DESC) = 1),
changes AS (
    FROM figures WINDOW film AS (PARTITION BY partition_month, movie_id ORDER BY sent_at)
    QUALIFY row_number() OVER film = 1 OR revenue IS DISTINCT FROM lag(revenue) OVER film)
SELECT partition_month, movie_id, (row_number() OVER film)::INT AS version, revenue,
       sent_at AS valid_from, lead(sent_at) OVER film AS valid_to
FROM changes WINDOW film AS (PARTITION BY partition_month, movie_id ORDER BY sent_at)
"""

CURRENT_FILMS = """
SELECT id, title, release_date, popularity, vote_count,
       (SELECT r.revenue FROM movie r WHERE r.id = m.id AND r.revenue > 0
        ORDER BY r.partition_month DESC, r.revenue DESC LIMIT 1) AS revenue,
       min(partition_month) OVER film AS first_month, partition_month AS last_month
FROM movie m WHERE id IS NOT NULL WINDOW film AS (PARTITION BY id)
QUALIFY row_number() OVER (
    film ORDER BY partition_month DESC, vote_count DESC, popularity DESC, title DESC, release_date DESC) = 1
"""

CLEANED_ROWS = """
SELECT id, title, year(release_date)::INT AS release_year, popularity, revenue, vote_average, vote_count,
       unnest(genre_ids) AS genre_id
FROM movie WHERE release_date IS NOT NULL AND popularity IS NOT NULL AND revenue > 0
"""

ANALYSIS_ROWS = (
    f"WITH {STORED_GRAINS_CTES} SELECT * EXCLUDE (release_date) FROM genre_rows"
)

TITLES_FROM_CSV = f"""
WITH {STORED_GRAINS_CTES}
SELECT * EXCLUDE (names) REPLACE (nullif(title, '') AS title, nullif(genres, '') AS genres) FROM titles
"""
