"""The audits restated in DuckDB SQL over a snapshot's tables; tests compare the two."""

from reelworks.catalogue.sql import (
    CORRECTIONS_CTES,
    OUTCOMES_CTES,
    PAGES_CTES,
    PEARSON,
    PREVIEW_COLUMNS,
    RECORDED_LANDING_CTES,
    STORED_GRAINS_CTES,
    build_outcomes_ctes,
)
from reelworks.plans.sql import REFRESHED_GENRES
from reelworks.schemas import MOVIE_SCHEMA

_KNOWN_GENRE_IDS = (
    "(SELECT coalesce(list(genre_id) FILTER (genre_id IS NOT NULL), []) FROM genres)"
)

PAGING_AUDIT = f"""
WITH {PAGES_CTES},
shifts AS (
    SELECT partition_month, listing_id FROM read_pages GROUP BY ALL HAVING count(DISTINCT total_pages) > 1),
listed AS (
    SELECT partition_month, {PREVIEW_COLUMNS}
    FROM (SELECT partition_month, unnest(results) AS record FROM read_pages))
SELECT partition_month, count(DISTINCT listing_id) AS listings, count(*) AS pages,
       count(*) FILTER (NOT good) AS bad_pages,
       (SELECT count(*) FROM shifts WHERE partition_month = p.partition_month) AS shifting_listings,
       sum(len(results))::BIGINT AS records,
       (SELECT count(DISTINCT id) FROM listed WHERE partition_month = p.partition_month) AS films,
       (SELECT count(id) - count(DISTINCT id) FROM listed WHERE partition_month = p.partition_month)
           AS repeated_records
FROM read_pages p GROUP BY partition_month
"""

LANDING_INVENTORY = f"""
WITH {RECORDED_LANDING_CTES},
landed AS (
    SELECT file_name, landed_at, partition_month, count(*) AS chunks,
           count(*) FILTER (NOT is_array) AS broken_chunks,
           coalesce(sum(json_array_length(doc)), 0)::BIGINT AS records
    FROM named_chunks GROUP BY ALL)
SELECT *, NOT EXISTS (FROM landed WHERE file_name = d.file_name AND landed_at > d.landed_at) AS is_current,
       EXISTS (FROM landed WHERE partition_month > d.partition_month AND landed_at < d.landed_at) AS is_late
FROM landed d
"""

LANDING_QUARANTINE = f"WITH {RECORDED_LANDING_CTES} FROM faults"

MONTH_CALENDAR = """
WITH calendar AS (
    SELECT day::DATE AS partition_month, last_day(day) AS month_end,
           'movies_' || partition_month || '_' || month_end || '.json' AS file_name
    FROM generate_series(DATE '2015-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) AS days(day)),
counted AS (
    SELECT *, (SELECT max(landed_at) FROM landing_chunks WHERE file_name = c.file_name) AS last_landed_at,
           (SELECT count(*) FROM movie WHERE partition_month = c.partition_month) AS stored_rows,
           (SELECT count(*) FROM movie WHERE partition_month = c.partition_month AND revenue IS NULL)
               AS pending_rows
    FROM calendar c)
SELECT *, CASE WHEN stored_rows > 0 THEN 'loaded' WHEN last_landed_at IS NULL THEN 'missing' ELSE 'landed' END
              AS state
FROM counted
"""

RELOAD_DIFF = f"""
WITH {RECORDED_LANDING_CTES},
sides AS (
    SELECT side, partition_month, id, count(*) AS row_count,
           list_sort(list(DISTINCT json_array(
               title, release_date, coalesce(genre_ids, []), popularity, vote_average, vote_count))) AS content
    FROM (SELECT *, 'stored' AS side FROM movie SEMI JOIN loadable USING (partition_month)
          UNION ALL BY NAME SELECT *, 'landed' AS side FROM landed_rows)
    WHERE id IS NOT NULL GROUP BY ALL)
SELECT partition_month, id,
       CASE WHEN s.side IS NULL THEN 'added' WHEN l.side IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(s.row_count, 0) AS stored_rows, coalesce(l.row_count, 0) AS landed_rows
FROM (FROM sides WHERE side = 'stored') s
FULL JOIN (FROM sides WHERE side = 'landed') l USING (partition_month, id)
WHERE s.content IS DISTINCT FROM l.content
"""

MONTHLY_LOAD_COUNTS = f"""
WITH asked AS (SELECT DISTINCT id AS movie_id FROM movie WHERE revenue IS NULL), {OUTCOMES_CTES}
SELECT partition_month, count(*) AS retrieved, count(DISTINCT id) FILTER (m.revenue IS NULL) AS pending,
       count(DISTINCT id) FILTER (m.revenue IS NULL AND outcome = 'fetched') AS fetched
FROM movie m LEFT JOIN outcomes ON movie_id = id GROUP BY ALL
"""

CLEANING_FUNNEL = f"""
SELECT partition_month,
       CASE WHEN release_date IS NULL THEN 'no_date' WHEN revenue IS NULL THEN 'revenue_pending'
            WHEN revenue <= 0 THEN 'no_revenue' WHEN popularity IS NULL THEN 'no_popularity'
            WHEN coalesce(len(genre_ids), 0) = 0 THEN 'no_genre'
            WHEN NOT list_has_any(genre_ids, known) THEN 'unknown_genre'
            WHEN year(release_date) < 2018 THEN 'too_old' ELSE 'kept' END AS fate,
       count(*) AS row_count, count(DISTINCT id) AS nb_films,
       count(*) / sum(count(*)) OVER (PARTITION BY partition_month) AS share
FROM (SELECT *, {_KNOWN_GENRE_IDS} AS known FROM movie) GROUP BY partition_month, fate
"""

MONTHLY_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT partition_month, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER ({f"len({name}) = 0" if kind in ("string", "array<int>") else "false"}) AS empty_count,
           count(DISTINCT {name}) AS distinct_count
    FROM movie GROUP BY partition_month
    """ for name, kind in MOVIE_SCHEMA.items() if name != "partition_month")

REPEATED_FILM_CONFLICTS = """
SELECT id, count(*) AS row_count, count(*) - count(DISTINCT m) AS exact_copies,
       count(DISTINCT partition_month) AS months, count(DISTINCT title) AS titles,
       count(DISTINCT year(release_date)) AS release_years, count(DISTINCT revenue) AS revenues,
       titles > 1 OR release_years > 1 OR revenues > 1 AS conflicting
FROM movie m WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

UNKNOWN_GENRE_IDS = f"""
SELECT genre_id, count(*) AS row_count, count(DISTINCT id) AS nb_films,
       count(*) FILTER (NOT list_has_any(genre_ids, known)) AS lost_rows,
       min(partition_month) AS first_month, max(partition_month) AS last_month
FROM (SELECT *, unnest(list_distinct(genre_ids)) AS genre_id, {_KNOWN_GENRE_IDS} AS known FROM movie)
WHERE NOT list_contains(known, genre_id) GROUP BY genre_id
"""

FILM_IDENTITY_GROUPS = """
WITH RECURSIVE entries AS (
    SELECT DISTINCT id, nullif(poster_path, '') AS poster, nullif(original_title, '') AS name, release_date
    FROM movie WHERE id IS NOT NULL),
links AS (
    SELECT a.id AS here, b.id AS there FROM entries a JOIN entries b USING (poster)
    UNION SELECT a.id, b.id FROM entries a JOIN entries b USING (name, release_date)),
reach AS (
    SELECT id, id AS reached FROM entries UNION SELECT id, there FROM reach JOIN links ON here = reached)
SELECT id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY id
"""

POPULARITY_DRIFT = """
WITH monthly AS (
    SELECT id, partition_month, max(popularity) AS popularity, max(vote_count)::BIGINT AS votes
    FROM movie WHERE id IS NOT NULL GROUP BY ALL)
SELECT m.id, m.partition_month, p.partition_month AS previous_month, m.popularity,
       p.popularity AS previous_popularity,
       CASE WHEN p.popularity > 0 THEN m.popularity / p.popularity END AS popularity_ratio,
       m.votes - p.votes AS new_votes
FROM monthly m ASOF JOIN monthly p ON m.id = p.id AND m.partition_month > p.partition_month
"""

DEDUPLICATED_GENRE_YEARS = f"""
WITH {STORED_GRAINS_CTES},
merged AS (
    SELECT genre_name, release_year, group_id, max(popularity) AS popularity, max(revenue) AS revenue
    FROM genre_rows JOIN ({FILM_IDENTITY_GROUPS}) USING (id) GROUP BY ALL)
SELECT genre_name, release_year, avg(popularity) AS avg_popularity, avg(revenue) AS avg_revenue,
       count(*) AS nb_films, {PEARSON} AS popularity_revenue_correlation
FROM merged GROUP BY genre_name, release_year
"""

DELIVERY_RECONCILIATION = f"""
WITH {PAGES_CTES}, {RECORDED_LANDING_CTES},
listed AS (
    SELECT DISTINCT partition_month, id, true AS is_listed
    FROM (SELECT *, {PREVIEW_COLUMNS} FROM (SELECT partition_month, unnest(results) AS record FROM read_pages))),
landed AS (
    SELECT DISTINCT partition_month, id, true AS is_landed
    FROM (SELECT *, {PREVIEW_COLUMNS} FROM elements)
    SEMI JOIN (FROM deliveries WHERE is_latest) USING (partition_month, landed_at)),
kept AS (SELECT DISTINCT partition_month, id, true AS is_stored FROM movie)
SELECT partition_month, count(is_listed) AS listed, count(is_landed) AS landed, count(is_stored) AS stored,
       count(is_listed) FILTER (is_landed IS NULL) AS listed_not_landed,
       count(is_landed) FILTER (is_stored IS NULL) AS landed_not_stored
FROM listed FULL JOIN landed USING (partition_month, id) FULL JOIN kept USING (partition_month, id)
WHERE id IS NOT NULL GROUP BY partition_month HAVING count(is_listed) + count(is_landed) > 0
"""

GENRE_REFRESH_IMPACT = f"""
WITH entries AS (SELECT *, true AS old FROM genres UNION ALL SELECT *, false FROM ({REFRESHED_GENRES})),
compared AS (
    SELECT genre_id, count(*) FILTER (old) AS stored_entries,
           [name FOR name IN list(genre_name ORDER BY genre_name) FILTER (old) IF name IS NOT NULL] AS stored_names,
           count(*) FILTER (NOT old) AS listed_entries,
           [name FOR name IN list(genre_name ORDER BY genre_name) FILTER (NOT old) IF name IS NOT NULL]
               AS listed_names
    FROM entries WHERE genre_id IS NOT NULL GROUP BY genre_id)
SELECT *, CASE WHEN stored_entries = 0 THEN 'added' WHEN listed_entries = 0 THEN 'removed' ELSE 'changed' END
              AS change,
       (SELECT count(*) FROM movie WHERE list_contains(genre_ids, genre_id)) AS row_count,
       (SELECT count(DISTINCT id) FROM movie WHERE list_contains(genre_ids, genre_id)) AS nb_films
FROM compared WHERE stored_entries <> listed_entries OR stored_names <> listed_names
"""

RETRY_POLICY_SWEEP = " UNION ALL ".join(f"""
    (WITH asked AS (SELECT DISTINCT id AS movie_id FROM movie WHERE revenue IS NULL AND id IS NOT NULL),
     {build_outcomes_ctes(limit)}
     SELECT {limit} AS max_attempts, count(*) AS films, sum(attempts)::BIGINT AS requests,
            sum(waited_seconds)::BIGINT AS waited_seconds, count(*) FILTER (outcome = 'fetched') AS fetched,
            count(*) FILTER (revenue > 0) AS with_revenue
     FROM outcomes HAVING count(*) > 0)
    """ for limit in range(1, 6))

CORRECTION_AUDIT = f"""
WITH {CORRECTIONS_CTES},
sent AS (
    SELECT partition_month, count(DISTINCT batch_id) AS batches, count(*) - batches AS repeated_batches,
           count(DISTINCT batch_id) FILTER (coalesce(len(movie_ids), 0) <> coalesce(len(revenues), 0))
               AS ragged_batches
    FROM revenue_batches GROUP BY partition_month),
figures AS (
    SELECT partition_month, movie_id, greatest(revenue, 0) AS new,
           (SELECT max(greatest(m.revenue, 0)) FROM movie m
            WHERE m.id = w.movie_id AND m.partition_month = w.partition_month) AS old
    FROM winners w)
SELECT sent.*, count(movie_id) AS films, count(movie_id) - count(old) AS unmatched_films,
       count(*) FILTER (old > 0 AND new = 0) AS erased_films, coalesce(sum(new - old), 0)::BIGINT AS revenue_change
FROM sent LEFT JOIN figures USING (partition_month) GROUP BY ALL
"""

REVENUE_COVERAGE = """
WITH named AS (
    SELECT genre_name, year(release_date)::INT AS release_year, id, max(revenue) AS revenue,
           max(popularity) AS popularity
    FROM movie JOIN genres ON list_contains(genre_ids, genre_id)
    WHERE id IS NOT NULL AND year(release_date) >= 2018 GROUP BY ALL)
SELECT genre_name, release_year, count(*) AS nb_films, count(*) FILTER (revenue > 0) AS reporting_films,
       count(*) - count(revenue) AS pending_films, avg(popularity) FILTER (revenue > 0) AS reporting_popularity,
       avg(popularity) FILTER (coalesce(revenue, 0) <= 0) AS other_popularity
FROM named GROUP BY ALL
"""
