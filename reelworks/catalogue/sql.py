"""The catalogue's rules restated in DuckDB SQL over a snapshot's tables; tests compare the two.

Names that end in ``_PART`` are common table expressions from which statements are put together.
"""

from reelworks.catalogue.records import STRING_FIELDS
from reelworks.schemas import RECORD_SCHEMA

_INTEGER_TYPES = "('BIGINT', 'UBIGINT')"

# DuckDB's ``corr`` loses digits on values that lie close together, so these are moved near 0 first.
_SHIFTED_XS = "[x - min(popularity) FOR x IN list(popularity)]"
_CENTRED_YS = "[(y * count(*)::HUGEINT - sum(revenue))::DOUBLE FOR y IN list(revenue)]"
PEARSON = f"""
    CASE WHEN count(DISTINCT popularity) > 1 AND count(DISTINCT revenue) > 1
         THEN list_dot_product({_SHIFTED_XS}, {_CENTRED_YS})
              / (count(*) * list_stddev_pop({_SHIFTED_XS}) * list_stddev_pop({_CENTRED_YS})) END"""

# Needs ``films`` and ``dimension``.
GRAINS_CTES = f"""
genre_rows AS (
    SELECT id, title, year(release_date)::INT AS release_year, genre_name, popularity, revenue,
           vote_average, vote_count, release_date
    FROM (SELECT *, unnest(genre_ids) AS genre_id FROM films) JOIN dimension USING (genre_id)
    WHERE popularity IS NOT NULL AND revenue > 0 AND year(release_date) >= 2018),
titles AS (
    SELECT id, title, release_year, string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS genres,
           max(popularity) AS popularity, max(revenue) AS revenue, max(vote_average) AS vote_average,
           max(vote_count) AS vote_count,
           CASE WHEN max(popularity) > 0 THEN max(revenue) / max(popularity) END
               AS revenue_per_popularity_point,
           list_sort(list_distinct(list(genre_name))) AS names
    FROM genre_rows GROUP BY id, title, release_year),
genre_titles AS (SELECT *, unnest(names) AS genre_name FROM titles),
genre_years AS (
    SELECT genre_name, release_year, avg(popularity) AS avg_popularity, avg(revenue) AS avg_revenue,
           count(DISTINCT id) AS nb_films, {PEARSON} AS popularity_revenue_correlation
    FROM genre_rows GROUP BY genre_name, release_year)
"""
STORED_GRAINS_CTES = f"films AS (FROM movie), dimension AS (FROM genres), {GRAINS_CTES}"

PAGES_CTES = """
bodies AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END::JSON AS doc FROM discover_pages),
read_pages AS (
    SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS good,
           CASE WHEN good THEN coalesce(try_cast(doc ->> 'total_pages' AS BIGINT), 1) END AS total_pages,
           coalesce(json_extract(doc, '$.results[*]'), []) AS results
    FROM bodies),
walked_pages AS (
    SELECT *, row_number() OVER walk = page
              AND coalesce(bool_and(good AND page < total_pages)
                           OVER (walk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS reached
    FROM read_pages WINDOW walk AS (PARTITION BY partition_month, listing_id, page >= 1 ORDER BY page)),
listings AS (
    SELECT partition_month, listing_id,
           CASE WHEN bool_or(reached AND NOT good) THEN 'failed'
                WHEN bool_or(reached AND page >= total_pages) THEN 'complete' ELSE 'waiting' END AS state,
           (count(*) FILTER (reached AND good))::INT AS pages_read,
           coalesce(sum(len(results)) FILTER (reached), 0)::BIGINT AS records
    FROM walked_pages GROUP BY ALL),
extracted_months AS (SELECT partition_month FROM listings GROUP BY ALL HAVING bool_and(state = 'complete')),
extracted AS (
    SELECT response_id AS chunk_id, TIMESTAMP '2026-01-01' AS landed_at, to_json(results)::VARCHAR AS content,
           'movies_' || partition_month || '_' || last_day(partition_month) || '.json' AS file_name
    FROM walked_pages SEMI JOIN extracted_months USING (partition_month) WHERE reached)
"""

# The fields of the JSON value ``record`` that a preview shows.
PREVIEW_COLUMNS = f"""
    CASE WHEN json_type(record, '$.id') IN {_INTEGER_TYPES} THEN try_cast(record ->> 'id' AS BIGINT) END AS id,
    CASE WHEN json_type(record, '$.title') = 'VARCHAR' THEN record ->> 'title' END AS title,
    CASE WHEN json_type(record, '$.release_date') = 'VARCHAR' THEN record ->> 'release_date' END
        AS release_date,
    CASE WHEN json_type(record, '$.popularity') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(record ->> 'popularity' AS DOUBLE) END AS popularity
"""


def _build_type_check(name: str, kind: str) -> str:
    value = f"(record -> '{name}')"
    tests = {
        "boolean": f"json_type({value}) = 'BOOLEAN'",
        "double": f"json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
        "int": f"json_type({value}) IN {_INTEGER_TYPES} AND try_cast({value} AS INT) IS NOT NULL",
        "bigint": f"json_type({value}) IN {_INTEGER_TYPES} AND try_cast({value} AS BIGINT) IS NOT NULL",
        "array<int>": f"""json_type({value}) = 'ARRAY' AND len([
            item FOR item IN json_extract({value}, '$[*]') IF json_type(item) <> 'NULL'
            AND (json_type(item) NOT IN {_INTEGER_TYPES} OR try_cast(item AS INT) IS NULL)]) = 0""",
    }
    test = f"json_type({value}) = 'VARCHAR'" if name in STRING_FIELDS else tests[kind]
    return f"(coalesce(json_type({value}), 'NULL') = 'NULL' OR ({test}))"


_TYPE_CHECKS = " AND ".join(
    _build_type_check(name, kind) for name, kind in RECORD_SCHEMA.items()
)
_FIELDS = ", ".join(
    (
        f"coalesce(try_cast(record -> '{name}' AS INT[]), []) AS {name}"
        if kind == "array<int>"
        else f"try_cast(record ->> '{name}' AS {kind}) AS {name}"
    )
    for name, kind in RECORD_SCHEMA.items()
)

# Needs ``chunks``.
LANDING_CTES = f"""
named_chunks AS (
    SELECT *, try_cast(substr(file_name, 8, 7) || '-01' AS DATE) AS first_day,
           CASE WHEN file_name = 'movies_' || first_day || '_' || last_day(first_day) || '.json'
                THEN first_day END AS partition_month,
           CASE WHEN json_valid(content) THEN content END::JSON AS doc,
           coalesce(json_type(doc) = 'ARRAY', false) AS is_array
    FROM chunks),
elements AS (
    SELECT chunk_id, file_name, partition_month, landed_at, unnest(items) AS record,
           generate_subscripts(items, 1)::INT AS position
    FROM (SELECT *, json_extract(doc, '$[*]') AS items FROM named_chunks WHERE is_array)),
faults AS (
    SELECT chunk_id, 0 AS position, file_name, 'bad_json' AS reason FROM named_chunks WHERE NOT is_array
    UNION ALL
    SELECT chunk_id, position, file_name,
           CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' OR NOT ({_TYPE_CHECKS}) THEN 'bad_type'
                WHEN day <> '' AND (day LIKE '0000%' OR try_cast(day AS DATE)::VARCHAR IS DISTINCT FROM day)
                THEN 'bad_date' END AS reason
    FROM (SELECT *, record ->> 'release_date' AS day FROM elements) WHERE reason IS NOT NULL),
deliveries AS (
    SELECT partition_month, landed_at,
           count(*) FILTER (chunk_id IN (SELECT chunk_id FROM faults)) AS unsound_chunks,
           landed_at = max(landed_at) OVER (PARTITION BY partition_month) AS is_latest
    FROM named_chunks WHERE partition_month IS NOT NULL GROUP BY partition_month, landed_at),
delivered_rows AS (
    SELECT {_FIELDS}, partition_month, NULL::BIGINT AS revenue, landed_at
    FROM elements ANTI JOIN faults USING (chunk_id)),
loadable AS (FROM deliveries WHERE is_latest AND unsound_chunks = 0),
landed_rows AS (
    SELECT * EXCLUDE (landed_at) FROM delivered_rows SEMI JOIN loadable USING (partition_month, landed_at)),
reloaded AS (FROM movie ANTI JOIN loadable USING (partition_month) UNION ALL BY NAME FROM landed_rows)
"""
RECORDED_LANDING_CTES = f"chunks AS (FROM landing_chunks), {LANDING_CTES}"

WAIT_SECONDS = "CASE WHEN regexp_full_match(retry_after, '[0-9]+') THEN retry_after::BIGINT ELSE 1 END"


def build_outcomes_ctes(max_attempts: int) -> str:
    """Needs ``asked``, with distinct values of ``movie_id``."""
    return f"""
    tries AS (
        SELECT movie_id, attempt, status, {WAIT_SECONDS} AS wait,
               CASE WHEN status = 200 AND json_valid(body) THEN body END::JSON AS doc,
               attempt < {max_attempts} AND coalesce(status = 429 OR (status < 400 AND status <> 200), false)
                   AS moves_on
        FROM (SELECT movie_id, unnest({list(range(1, max_attempts + 1))}) AS attempt FROM asked)
        LEFT JOIN detail_responses USING (movie_id, attempt)),
    outcomes AS (
        SELECT movie_id,
               CASE WHEN json_type(doc) = 'OBJECT' OR (status < 400 AND status <> 200)
                    THEN 'fetched' ELSE 'failed' END AS outcome,
               CASE WHEN json_type(doc, '$.revenue') IN {_INTEGER_TYPES} THEN try_cast(doc ->> 'revenue' AS BIGINT) END
                   AS revenue,
               attempt AS attempts, status AS last_status,
               (sum(if(moves_on AND status = 429, wait, 0)) OVER (PARTITION BY movie_id ORDER BY attempt))::BIGINT
                   AS waited_seconds
        FROM tries QUALIFY attempt = min(attempt) FILTER (NOT moves_on) OVER (PARTITION BY movie_id))
    """


OUTCOMES_CTES = build_outcomes_ctes(max_attempts=3)

CORRECTIONS_CTES = """
pairs AS (
    FROM (SELECT partition_month, sent_at, batch_id, unnest(movie_ids) AS movie_id, unnest(revenues) AS revenue,
                 (generate_subscripts(movie_ids, 1) - 1)::INT AS position
          FROM revenue_batches)
    WHERE movie_id IS NOT NULL),
winners AS (
    FROM pairs QUALIFY row_number() OVER (
        PARTITION BY partition_month, movie_id ORDER BY sent_at DESC, batch_id DESC, position DESC) = 1),
corrected AS (
    SELECT m.* REPLACE (if(w.movie_id IS NULL, m.revenue, w.revenue) AS revenue)
    FROM movie m LEFT JOIN winners w ON w.movie_id = m.id AND w.partition_month = m.partition_month)
"""

CORRELATION_BAND = """CASE WHEN correlation IS NULL THEN 'not computable' WHEN correlation > 0.7 THEN 'strong'
               WHEN correlation > 0.4 THEN 'moderate' WHEN correlation > 0.1 THEN 'weak' ELSE 'very weak' END"""

LISTED_RECORDS = f"""
WITH {PAGES_CTES}
SELECT partition_month, listing_id, page, {PREVIEW_COLUMNS}
FROM (SELECT partition_month, listing_id, page, unnest(results) AS record
      FROM walked_pages JOIN listings USING (partition_month, listing_id) WHERE reached AND state = 'complete')
"""

PAGE_SIZES = f"WITH {PAGES_CTES} SELECT response_id, total_pages, len(results)::INT AS records FROM read_pages"

LANDED_NAMES = f"""
WITH {RECORDED_LANDING_CTES}
SELECT file_name, count(*) AS chunks,
       try_cast(regexp_extract(file_name, '^movies_([0-9]{{4}}-[0-9]{{2}}-01)_.*[.]json$', 1) AS DATE)
           AS polled_month,
       partition_month
FROM named_chunks GROUP BY ALL
"""

CHECKED_DELIVERIES = f"""
WITH {RECORDED_LANDING_CTES}
SELECT partition_month, unsound_chunks, count(r.landed_at) AS record_count
FROM deliveries LEFT JOIN delivered_rows r USING (partition_month, landed_at) WHERE is_latest GROUP BY ALL
"""

LANDED_FILM_ROWS = f"""
WITH {RECORDED_LANDING_CTES}
SELECT * EXCLUDE (revenue, landed_at)
FROM delivered_rows SEMI JOIN (FROM deliveries WHERE is_latest) USING (partition_month, landed_at)
"""

ROWS_WITHOUT_REVENUE = (
    "SELECT partition_month, id, title FROM movie WHERE revenue IS NULL"
)

FILMS_TO_FETCH = "SELECT DISTINCT partition_month, id FROM movie WHERE revenue IS NULL AND id IS NOT NULL"

CORRECTED_FIGURES = f"""
WITH {CORRECTIONS_CTES} SELECT partition_month, movie_id, sent_at, batch_id, position, revenue FROM pairs
"""

REPORTABLE_ROWS = """
SELECT id, title, year(release_date)::INT AS release_year, popularity, revenue, vote_average, vote_count
FROM movie WHERE release_date IS NOT NULL AND popularity IS NOT NULL AND revenue > 0
"""

RECENT_ROWS = (
    "SELECT id, title, release_date FROM movie WHERE year(release_date) >= 2018"
)

FILM_GENRE_IDS = "SELECT partition_month, id, unnest(genre_ids) AS genre_id FROM movie"

FILM_GENRE_NAMES = f"""
SELECT genre_id, partition_month, id, genre_name FROM ({FILM_GENRE_IDS}) JOIN genres USING (genre_id)
"""

TITLE_GENRES = (
    f"WITH {STORED_GRAINS_CTES} SELECT id, title, release_year, genres FROM titles"
)

TITLE_MEASURES = (
    f"WITH {STORED_GRAINS_CTES} SELECT * EXCLUDE (genres, names) FROM titles"
)

TITLE_REPORT = f"WITH {STORED_GRAINS_CTES} SELECT * EXCLUDE (names) FROM titles"

GENRE_YEAR_REPORT = f"WITH {STORED_GRAINS_CTES} FROM genre_years"

GENRE_YEAR_MEANS = (
    f"SELECT * EXCLUDE (popularity_revenue_correlation) FROM ({GENRE_YEAR_REPORT})"
)

GENRE_YEAR_VERDICTS = f"""
SELECT genre_name, release_year, popularity_revenue_correlation, {CORRELATION_BAND} AS band
FROM (SELECT *, popularity_revenue_correlation AS correlation FROM ({GENRE_YEAR_REPORT}))
"""
