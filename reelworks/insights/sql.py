"""The exact analyses restated in DuckDB SQL over a snapshot's tables; tests compare the two."""

from itertools import combinations

from reelworks.catalogue.sql import PEARSON, STORED_GRAINS_CTES
from reelworks.schemas import MEASURES

RANK_CORRELATION_BY_GENRE = f"""
WITH {STORED_GRAINS_CTES},
ranks AS (
    SELECT genre_name, (rank() OVER p + count(*) OVER p) / 2 AS popularity,
           (rank() OVER r + count(*) OVER r) / 2 AS revenue
    FROM genre_titles
    WINDOW p AS (PARTITION BY genre_name ORDER BY popularity), r AS (PARTITION BY genre_name ORDER BY revenue))
SELECT genre_name, count(*) AS nb_titles, {PEARSON} AS rank_correlation FROM ranks GROUP BY genre_name
"""

REVENUE_ELASTICITY_BY_GENRE = f"""
WITH {STORED_GRAINS_CTES},
logs AS (
    SELECT genre_name, ln(popularity) AS popularity, ln(revenue) AS revenue
    FROM genre_titles WHERE popularity > 0)
SELECT genre_name, count(*) AS nb_titles,
       CASE WHEN count(DISTINCT popularity) > 1 THEN regr_slope(revenue, popularity) END AS slope,
       CASE WHEN count(DISTINCT popularity) > 1 THEN regr_intercept(revenue, popularity) END AS intercept,
       pow({PEARSON}, 2) AS r_squared
FROM logs GROUP BY genre_name
"""

MEASURE_CORRELATION_MATRIX = f"WITH {STORED_GRAINS_CTES}" + " UNION ALL ".join(f"""
    SELECT release_year, '{a}' AS measure_a, '{b}' AS measure_b, count({a} + {b}) AS nb_titles,
           CASE WHEN count(DISTINCT {a}) FILTER ({b} IS NOT NULL) > 1
                 AND count(DISTINCT {b}) FILTER ({a} IS NOT NULL) > 1 THEN corr({a}, {b}) END AS correlation
    FROM titles GROUP BY release_year
    """ for a, b in combinations(MEASURES, 2))

POPULARITY_DECILE_REVENUE = f"""
WITH {STORED_GRAINS_CTES},
placed AS (
    SELECT *, (1 + 10 * (rank() OVER (genre ORDER BY popularity) - 1) // count(*) OVER genre)::INT AS decile
    FROM genre_titles WINDOW genre AS (PARTITION BY genre_name))
SELECT genre_name, decile, count(*) AS nb_titles, min(popularity) AS min_popularity,
       max(popularity) AS max_popularity, avg(revenue) AS avg_revenue, median(revenue) AS median_revenue
FROM placed GROUP BY ALL
"""

ROLLING_GENRE_CORRELATION = f"""
WITH {STORED_GRAINS_CTES},
months AS (SELECT DISTINCT genre_name, date_trunc('month', release_date)::DATE AS release_month FROM genre_rows)
SELECT genre_name, release_month, count(*) AS row_count, count(DISTINCT id) AS nb_films,
       avg(revenue) AS avg_revenue, {PEARSON} AS correlation
FROM months JOIN genre_rows USING (genre_name)
WHERE date_diff('month', release_date, release_month) BETWEEN 0 AND 11 GROUP BY genre_name, release_month
"""

SCATTER_DENSITY = f"""
WITH {STORED_GRAINS_CTES},
edges AS (SELECT k::INT AS popularity_bin, pow(2, k) AS edge FROM range(-1074, 1024) AS powers(k))
SELECT release_year, popularity_bin, (length(revenue::VARCHAR) - 1)::INT AS revenue_bin, count(*) AS nb_titles,
       avg(popularity) AS avg_popularity, avg(revenue) AS avg_revenue
FROM titles ASOF LEFT JOIN edges ON popularity >= edge GROUP BY ALL
"""

GENRE_YEAR_TOTALS = f"WITH {STORED_GRAINS_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level, {genre}::VARCHAR AS genre_name, {year}::INT AS release_year,
           count(*) AS nb_titles, count(DISTINCT id) AS nb_films, sum(revenue)::BIGINT AS total_revenue,
           avg(popularity) AS avg_popularity
    FROM {source} WHERE len(names) > 0 GROUP BY 1, 2, 3
    """
    for level, genre, year, source in (
        ("genre_year", "genre_name", "release_year", "genre_titles"),
        ("genre", "genre_name", "NULL", "genre_titles"),
        ("year", "NULL", "release_year", "titles"),
        ("all", "NULL", "NULL", "titles"),
    )
)

GENRE_REVENUE_SHARE = f"""
WITH {STORED_GRAINS_CTES},
yearly AS (SELECT genre_name, release_year, sum(revenue / len(names)) AS revenue FROM genre_titles GROUP BY ALL)
SELECT *, revenue / (SELECT sum(revenue) FROM yearly WHERE release_year = y.release_year) AS share,
       revenue / (SELECT revenue FROM yearly WHERE genre_name = y.genre_name AND release_year = y.release_year - 1)
           AS growth_factor,
       (SELECT sum(revenue) FROM yearly WHERE genre_name = y.genre_name AND release_year <= y.release_year)
           AS running_revenue
FROM yearly y
"""

TOP_TITLES_PER_GENRE_YEAR = f"""
WITH {STORED_GRAINS_CTES}
SELECT genre_name, release_year, id, title, revenue, popularity,
       rank() OVER (peers ORDER BY revenue DESC) AS revenue_rank,
       rank() OVER (peers ORDER BY popularity DESC) AS popularity_rank
FROM genre_titles WINDOW peers AS (PARTITION BY genre_name, release_year) QUALIFY revenue_rank <= 10
"""

GENRE_COMBINATIONS = f"""
WITH {STORED_GRAINS_CTES},
subsets AS (
    SELECT list_filter(names, lambda name, place: (mask >> (place - 1)) & 1 = 1) AS genres, popularity, revenue
    FROM (SELECT names, popularity, revenue, unnest(range(1::BIGINT << len(names))) AS mask FROM titles))
SELECT genres, count(*) AS nb_titles, avg(revenue) AS avg_revenue, avg(popularity) AS avg_popularity,
       {PEARSON} AS correlation
FROM subsets WHERE len(genres) > 1 GROUP BY genres
HAVING count(*) > 1 AND count(*) * 500 >= (SELECT count(*) FROM titles)
"""

REVENUE_CONCENTRATION = f"""
WITH {STORED_GRAINS_CTES},
ranked AS (
    SELECT genre_name, revenue, row_number() OVER richest AS place, count(*) OVER genre AS n,
           sum(revenue) OVER genre AS total,
           sum(revenue) OVER (richest ROWS UNBOUNDED PRECEDING) - revenue AS earlier
    FROM genre_titles
    WINDOW genre AS (PARTITION BY genre_name),
           richest AS (PARTITION BY genre_name ORDER BY revenue DESC, id, title, release_year))
SELECT genre_name, n AS nb_titles, total::BIGINT AS total_revenue,
       sum(earlier - (place - 1) * revenue) / (n * total) AS gini,
       sum(revenue) FILTER (place <= ceil(n / 10)) / total AS top_tenth_share,
       count(*) FILTER (2 * earlier < total) AS titles_for_half
FROM ranked GROUP BY genre_name, n, total
"""

REVENUE_OUTLIERS = f"""
WITH {STORED_GRAINS_CTES},
ratios AS (
    SELECT genre_name, id, title, release_year, revenue / popularity AS ratio
    FROM genre_titles WHERE popularity > 0),
medians AS (
    SELECT genre_name, list_sort(list(ratio))[(count(*) + 1) // 2] AS genre_median FROM ratios GROUP BY genre_name)
SELECT *, if(ratio > genre_median, 'high', 'low') AS direction
FROM ratios JOIN medians USING (genre_name) WHERE round(ratio / genre_median, 9) NOT BETWEEN 0.05 AND 20
"""
