"""The dashboard's panels restated in DuckDB SQL over a snapshot's tables; tests compare the two."""

from reelworks.catalogue.sql import CORRELATION_BAND, PEARSON, STORED_GRAINS_CTES

_DEFAULT_VIEW_CTES = f"""
{STORED_GRAINS_CTES},
period AS (SELECT max(release_year) - 7 FROM genre_rows),
shown_rows AS (FROM genre_rows WHERE genre_name IS NOT NULL AND release_year >= (FROM period)),
shown_titles AS (FROM titles WHERE len(names) > 0 AND release_year >= (FROM period))
"""
_VIEW_PREDICATE = """
    release_year BETWEEN coalesce(v.year_from, release_year) AND coalesce(v.year_to, release_year)
    AND (coalesce(len(v.titles), 0) = 0 OR (title IS NOT NULL AND list_contains(v.titles, title)))
    AND (coalesce(len(v.genre_names), 0) = 0 OR list_has_any(v.genre_names, names))
"""
_VIEWS_CTES = f"""
{STORED_GRAINS_CTES},
view_titles AS (SELECT view_id, t.* FROM dashboard_views v JOIN titles t ON {_VIEW_PREDICATE}),
view_rows AS (
    SELECT view_id, r.*
    FROM dashboard_views v
    JOIN (SELECT *, [genre_name] AS names FROM genre_rows WHERE genre_name IS NOT NULL) r ON {_VIEW_PREDICATE})
"""
_MEANS = "avg(revenue) AS avg_revenue, avg(popularity) AS avg_popularity"
_KPI_COLUMNS = f"count(DISTINCT id) AS nb_films, {_MEANS}, avg(vote_average) AS avg_vote, {PEARSON} AS correlation"

YEAR_BOUNDS = f"""
WITH {STORED_GRAINS_CTES}
SELECT min(release_year) AS min_year, max(release_year) AS max_year,
       greatest(min(release_year), max(release_year) - 7) AS default_from
FROM genre_rows
"""

FILTER_OPTIONS = f"""
WITH {STORED_GRAINS_CTES},
choices AS (
    SELECT 'genre' AS kind, genre_name AS option FROM genre_rows UNION SELECT 'title', title FROM genre_rows)
SELECT *, row_number() OVER (PARTITION BY kind ORDER BY option) AS position
FROM choices WHERE option IS NOT NULL
"""

KPIS = f"""
WITH {_DEFAULT_VIEW_CTES}
SELECT *, {CORRELATION_BAND} AS band FROM (SELECT {_KPI_COLUMNS} FROM shown_titles HAVING count(*) > 0)
"""

GENRE_SUMMARY = f"""
WITH {_DEFAULT_VIEW_CTES}
SELECT genre_name, {_MEANS}, count(DISTINCT id) AS nb_films,
       (row_number() OVER (ORDER BY avg(revenue) DESC, genre_name))::INT AS revenue_rank,
       (row_number() OVER (ORDER BY avg(popularity) DESC, genre_name))::INT AS popularity_rank
FROM shown_rows GROUP BY genre_name
"""

YEARLY_TREND = f"""
WITH {_DEFAULT_VIEW_CTES}
SELECT release_year, genre_name, {_MEANS}, count(DISTINCT id) AS nb_films FROM shown_rows GROUP BY ALL
"""

GENRE_CORRELATION = f"""
WITH {_DEFAULT_VIEW_CTES}
SELECT *, (row_number() OVER (ORDER BY round(correlation, 6) DESC, genre_name))::INT AS position
FROM (SELECT genre_name, {PEARSON} AS correlation FROM shown_rows GROUP BY genre_name)
WHERE correlation IS NOT NULL
"""

TOP_TITLES = f"""
WITH {_DEFAULT_VIEW_CTES}
SELECT ranking,
       (row_number() OVER (
           PARTITION BY ranking
           ORDER BY if(ranking = 'revenue', revenue, popularity) DESC, id, title, release_year))::INT AS position,
       title, release_year, genres, popularity, revenue, vote_average
FROM (SELECT *, unnest(['revenue', 'popularity']) AS ranking FROM shown_titles) QUALIFY position <= 10
"""

TITLE_LISTING = f"""
WITH {_DEFAULT_VIEW_CTES}
SELECT row_number() OVER (ORDER BY revenue DESC, id, title, release_year) AS position, title, release_year,
       genres, revenue, popularity, revenue_per_popularity_point, vote_average, vote_count
FROM shown_titles
"""

VIEW_TITLE_SLICES = f"""
WITH {_VIEWS_CTES} SELECT view_id, id, title, release_year, genres, popularity, revenue FROM view_titles
"""

VIEW_KPIS = f"WITH {_VIEWS_CTES} SELECT view_id, {_KPI_COLUMNS} FROM view_titles GROUP BY view_id"

VIEW_GENRE_PANELS = f"""
WITH {_VIEWS_CTES}
SELECT view_id, genre_name, {_MEANS}, count(DISTINCT id) AS nb_films, {PEARSON} AS correlation
FROM view_rows GROUP BY view_id, genre_name
"""

OPENING_TITLES = f"WITH {_DEFAULT_VIEW_CTES} SELECT * EXCLUDE (names) FROM shown_titles"

TITLES_OF_YEARS = f"""
WITH {STORED_GRAINS_CTES} SELECT * EXCLUDE (names) FROM titles WHERE release_year BETWEEN 2020 AND 2024
"""

TITLES_OF_SAVED_GENRES = f"""
WITH {STORED_GRAINS_CTES},
picked AS (SELECT unnest(genre_names) AS name FROM dashboard_views)
SELECT * EXCLUDE (names) FROM titles WHERE list_has_any(names, (SELECT list(name) FROM picked))
"""

ROWS_OF_SAVED_TITLES = f"""
WITH {STORED_GRAINS_CTES}
SELECT * EXCLUDE (release_date) FROM genre_rows WHERE title IN (SELECT unnest(v.titles) FROM dashboard_views v)
"""
