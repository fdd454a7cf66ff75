"""Build the title report (one row per *title*) and the genre and year report.

A title is the group of genre rows that share an id, exact title string and release year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue.genres import collect_genre_names
from reelworks.functions.stats import safe_divide, pearson
from reelworks.schemas import MEASURES, Schema

TITLE_KEY = ["id", "title", "release_year"]
GENRE_YEAR_KEY = ["genre_name", "release_year"]
GENRE_SEPARATOR = ", "
MASK_BITS = 63

TITLE_REPORT_SCHEMA: Schema = {
    "id": "bigint",
    "title": "string",
    "release_year": "int",
    "genres": "string",
    "popularity": "double",
    "revenue": "bigint",
    "vote_average": "double",
    "vote_count": "int",
    "revenue_per_popularity_point": "double",
}
GENRE_YEAR_REPORT_SCHEMA: Schema = {
    "genre_name": "string",
    "release_year": "int",
    "avg_popularity": "double",
    "avg_revenue": "double",
    "nb_films": "bigint",
    "popularity_revenue_correlation": "double",
}


def aggregate_titles(
    genre_rows: DataFrame, genres: DataFrame | None = None
) -> DataFrame:
    """Aggregate genre rows into the title report columns plus a sorted ``genre_names`` array.

    Each measure's maximum is taken independently, so values may come from different rows. Passing the
    ``genres`` dimension that the rows were joined to gives the same result faster.
    """
    names = None if genres is None else collect_genre_names(genres, MASK_BITS)
    genre_agg, names_expr = (
        _build_bitmask_exprs(names)
        if names
        else (F.collect_set("genre_name"), F.sort_array("gathered"))
    )
    return (
        genre_rows.groupBy(*TITLE_KEY)
        .agg(
            genre_agg.alias("gathered"),
            *(F.max(measure).alias(measure) for measure in MEASURES),
        )
        .withColumn("genre_names", names_expr)
        .withColumn(
            "genres",
            F.when(
                F.size("genre_names") > 0, F.array_join("genre_names", GENRE_SEPARATOR)
            ),
        )
        .withColumn(
            "revenue_per_popularity_point",
            safe_divide(F.col("revenue"), F.col("popularity")),
        )
        .select(*TITLE_REPORT_SCHEMA, "genre_names")
    )


def _build_bitmask_exprs(names: Sequence[str]) -> tuple[Column, Column]:
    """Return an aggregate that encodes genre names as a bitmask, and an expression to decode it from ``gathered``.

    Unlike a set, a bitmask has a fixed-width aggregation buffer, which avoids sort-based aggregation.
    """
    # Unrolled because a lambda would disable code generation. Hex literals avoid having to escape names.
    literals = [f"CAST(X'{name.encode().hex()}' AS STRING)" for name in names]
    bitmask_sql = f"bit_or(shiftleft(1L, array_position(array({', '.join(literals)}), genre_name)))"
    decode_exprs = (
        f"if(getbit(gathered, {bit}) = 1, array({name}), array())"
        for bit, name in enumerate(literals, start=1)
    )
    return F.expr(bitmask_sql), F.expr(f"concat({', '.join(decode_exprs)})")


def split_genres(genres: Column) -> Column:
    """Split a stored title report's ``genres`` string into names, returning an empty array for null."""
    return F.coalesce(F.split(genres, GENRE_SEPARATOR), F.array().cast("array<string>"))


def explode_genre_names(titles: DataFrame) -> DataFrame:
    """Explode ``genre_names`` into one row per title and ``genre_name``."""
    return titles.withColumn("genre_name", F.explode("genre_names")).drop(
        "genre_names", "genres"
    )


def with_log_measures(titles: DataFrame) -> DataFrame:
    """Keep titles with positive popularity and add the natural logs of popularity (``x``) and revenue (``y``)."""
    return titles.where(F.col("popularity") > 0).withColumns(
        {"x": F.ln("popularity"), "y": F.ln("revenue")}
    )


def aggregate_with_film_counts(
    df: DataFrame,
    keys: Sequence[str],
    *metrics: Column,
    versions: Sequence[Column] = (),
) -> DataFrame:
    """Compute the numeric ``metrics`` for each group, followed by ``nb_films``, its distinct id count.

    A single aggregation would shuffle every metric's partial sums for each distinct id. Aggregating separately
    reduces the metrics to one row per group and task, and the distinct count shuffles only keys and ids.

    If the first key identifies versions of the same films, pass its distinct values as ``versions``; none
    may be null. The result is the same, but up to ``MASK_BITS`` versions share one shuffled row per id.
    """
    grouped = df.groupBy(*keys)
    if 1 < len(versions) <= MASK_BITS:
        counts = _count_films_by_version(df, keys, versions)
    else:
        counts = grouped.agg(F.count_distinct("id").alias("nb_films"))
    combined = grouped.agg(*metrics).unionByName(counts, True)
    return combined.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in combined.columns[len(keys) :])
    )


def _count_films_by_version(
    df: DataFrame, keys: Sequence[str], versions: Sequence[Column]
) -> DataFrame:
    """Compute ``nb_films`` per group using one version bitmask per combination of id and non-version keys.

    Unlike a column per version, a bitmask keeps task memory constant as the number of versions grows.
    """
    version_key, *other_keys = keys
    version_bits = F.map_from_arrays(
        F.array(*versions), F.lit([2**index for index in range(len(versions))])
    )
    return (
        df.groupBy(*other_keys, "id")
        .agg(F.bit_or(version_bits[F.col(version_key)]).alias("gathered"))
        .select("*", F.explode(version_bits).alias(version_key, "bit"))
        .where(F.col("gathered").bitwiseAND(F.col("bit")) != 0)
        .groupBy(*keys)
        .agg(F.count("id").alias("nb_films"))
    )


def genre_year_report(
    genre_rows: DataFrame, *extra_keys: str, versions: Sequence[Column] = ()
) -> DataFrame:
    """Compute means, distinct film counts and the popularity-revenue correlation by genre, year and ``extra_keys``.

    ``versions`` may list the values of the first extra key; see ``aggregate_with_film_counts``.
    """
    return aggregate_with_film_counts(
        genre_rows,
        [*extra_keys, *GENRE_YEAR_KEY],
        F.avg("popularity").alias("avg_popularity"),
        F.avg("revenue").alias("avg_revenue"),
        pearson("popularity", "revenue").alias("popularity_revenue_correlation"),
        versions=versions,
    ).select(*extra_keys, *GENRE_YEAR_REPORT_SCHEMA)


def sort_title_report(report: DataFrame) -> DataFrame:
    """Sort the title report for export: by descending revenue, then descending popularity, then title."""
    return report.orderBy(
        F.desc("revenue"),
        F.desc("popularity"),
        F.asc_nulls_last("title"),
        *title_key_order(),
    )


def sort_genre_year_report(report: DataFrame) -> DataFrame:
    """Sort the genre and year report for export: by release year, then genre name."""
    return report.orderBy("release_year", F.asc_nulls_last("genre_name"))


def title_key_order() -> list[Column]:
    """Return sort expressions that break ties between titles deterministically."""
    return [F.asc_nulls_last(column) for column in TITLE_KEY]


def title_hash(seed: int = 0) -> Column:
    """Return a deterministic, uniformly distributed hash of the title key."""
    return F.xxhash64(F.lit(seed), *TITLE_KEY)
