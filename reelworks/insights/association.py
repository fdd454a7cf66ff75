"""Measures of association between popularity and revenue, beyond a single Pearson coefficient."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.catalogue.reports import (
    TITLE_KEY,
    title_key_order,
    title_hash,
    with_log_measures,
)
from reelworks.functions.stats import correlation_from_sums, floor_log2, pearson, varies
from reelworks.operators.joins import Lookup, join_lookup
from reelworks.operators.moments import (
    merge_moments,
    moment_correlation,
    moment_aggregates,
)
from reelworks.operators.ordering import (
    top_n_per_group,
    is_median_row,
    add_row_numbers,
    compute_value_ranks,
)
from reelworks.schemas import MEASURES
from reelworks.scratch import materialize

MEASURE_PAIR = ["popularity", "revenue"]
WINDOW_MONTHS = 12
INFLUENTIAL_TITLE_COUNT = 5
# A sum of squares reduced to this fraction by subtraction has lost 4 of its 16 significant digits.
MIN_PRECISE_SHARE = 1e-4


def compute_rank_correlations(genre_titles: DataFrame) -> DataFrame:
    """Compute Spearman's correlation per genre, using average ranks for ties.

    Only the popularity rank is joined back to the titles. Titles with equal revenue share a revenue
    rank, so they are aggregated before that rank is computed.
    """
    titles = materialize(genre_titles.select("genre_name", *MEASURE_PAIR))
    join_keys = ["genre_name", "popularity"]
    # Centre the rank on the genre's mean rank.
    centred_rank = (F.col("below") - F.col("above")) / 2
    popularity_ranks = compute_value_ranks(titles, ["genre_name"], "popularity").select(
        *join_keys, centred_rank.alias("x")
    )
    x = F.col("x")
    ranked = join_lookup(titles, Lookup.of(popularity_ranks), join_keys)
    revenue_ranks = compute_value_ranks(
        ranked, ["genre_name"], "revenue", F.sum(x).alias("x"), F.sum(x * x).alias("xx")
    )
    correlation = correlation_from_sums(
        F.sum(x * centred_rank),
        F.sum("xx"),
        F.sum(F.col("equal") * centred_rank * centred_rank),
    )
    return revenue_ranks.groupBy("genre_name").agg(
        F.sum("equal").alias("nb_titles"), correlation.alias("rank_correlation")
    )


def find_influential_titles(
    genre_titles: DataFrame, top_n: int = INFLUENTIAL_TITLE_COUNT
) -> DataFrame:
    """Return the ``top_n`` titles per genre whose removal changes its correlation most, ranked by ``position``.

    Leave-one-out correlations are computed in one pass by subtracting each title's contribution from the
    genre's sums. This loses precision when a title accounts for nearly all of a measure's variance, such
    as a mistyped value. A genre has at most four such titles and is re-aggregated without each of them.
    Titles whose removal makes a measure constant are omitted, as the correlation is then undefined.
    """
    titles = materialize(genre_titles.select("genre_name", *TITLE_KEY, *MEASURE_PAIR))
    genre_moments = (
        titles.groupBy("genre_name")
        .agg(*moment_aggregates(*MEASURE_PAIR))
        .withColumn("correlation", moment_correlation())
    )
    with_moments = join_lookup(
        titles, Lookup.of(genre_moments.dropna(subset="correlation")), ["genre_name"]
    )
    dx = F.col("popularity") - F.col("mean_x")
    dy = F.col("revenue") - F.col("mean_y")
    sxx, syy, sxy = (
        F.col(name) - contribution * F.try_divide("n", F.col("n") - 1)
        for name, contribution in {
            "sxx": dx * dx,
            "syy": dy * dy,
            "sxy": dx * dy,
        }.items()
    )
    is_dominant = (sxx < MIN_PRECISE_SHARE * F.col("sxx")) | (
        syy < MIN_PRECISE_SHARE * F.col("syy")
    )
    output_cols = [*titles.columns, "correlation"]
    correlation_without = correlation_from_sums(sxy, sxx, syy)
    subtracted = with_moments.where(~is_dominant).select(
        *output_cols, correlation_without.alias("correlation_without")
    )

    dominant_lookup = Lookup.of(
        with_moments.where(is_dominant).select(
            "genre_name", F.struct(*output_cols).alias("left_out")
        )
    )
    is_other_title = F.struct(*TITLE_KEY) != F.struct(
        *(f"left_out.{name}" for name in TITLE_KEY)
    )
    other_titles = join_lookup(titles, dominant_lookup, ["genre_name"]).where(
        is_other_title
    )
    recomputed = other_titles.groupBy("left_out").agg(
        pearson(*MEASURE_PAIR).alias("correlation_without")
    )
    leave_one_out = subtracted.unionByName(
        recomputed.select("left_out.*", "correlation_without")
    )
    influence = F.abs(F.col("correlation") - F.col("correlation_without"))
    return top_n_per_group(
        leave_one_out.where(influence.isNotNull()),
        ["genre_name"],
        [influence.desc(), *title_key_order()],
        top_n,
    )


def compute_elasticities(genre_titles: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log revenue on log popularity for each genre."""
    return (
        with_log_measures(genre_titles)
        .groupBy("genre_name")
        .agg(
            F.count("*").alias("nb_titles"),
            F.when(varies("x"), F.regr_slope("y", "x")).alias("slope"),
            F.when(varies("x"), F.regr_intercept("y", "x")).alias("intercept"),
            F.pow(pearson("x", "y"), 2).alias("r_squared"),
        )
    )


def compute_measure_correlations(titles: DataFrame) -> DataFrame:
    """Compute the correlation of each pair of measures per year, over titles where both are non-null."""

    def build_pair_stats(measure_a: str, measure_b: str) -> Column:
        return F.struct(
            F.lit(measure_a).alias("measure_a"),
            F.lit(measure_b).alias("measure_b"),
            F.regr_count(measure_a, measure_b).alias("nb_titles"),
            pearson(measure_a, measure_b).alias("correlation"),
        )

    pair_stats = F.array(
        *(
            build_pair_stats(measure_a, measure_b)
            for measure_a, measure_b in combinations(MEASURES, 2)
        )
    )
    return (
        titles.groupBy("release_year")
        .agg(pair_stats.alias("cells"))
        .select("release_year", F.inline("cells"))
    )


def compute_decile_revenues(genre_titles: DataFrame) -> DataFrame:
    """Compute mean and exact median revenue per genre and popularity decile; ties share a decile."""
    titles = genre_titles.select(
        "genre_name", *MEASURE_PAIR, title_hash().alias("tiebreak")
    )
    by_popularity = add_row_numbers(titles, ["genre_name"], ["popularity", "tiebreak"])

    def compute_boundary(k: int) -> Column:
        """Return the popularity a title must exceed to fall above decile ``k``."""
        reaches_boundary = F.col("position") * 10 >= F.col("group_size") * k
        return F.min(F.when(reaches_boundary, F.col("popularity"))).alias(f"edge_{k}")

    boundaries = by_popularity.groupBy("genre_name").agg(
        *(compute_boundary(k) for k in range(1, 10))
    )
    decile = 1 + sum(
        (F.col("popularity") > F.col(f"edge_{k}")).cast("int") for k in range(1, 10)
    )
    with_deciles = join_lookup(
        by_popularity, Lookup.of(boundaries), ["genre_name"]
    ).select(*titles.columns, decile.alias("decile"))
    return (
        add_row_numbers(with_deciles, ["genre_name", "decile"], ["revenue", "tiebreak"])
        .groupBy("genre_name", "decile")
        .agg(
            F.count("*").alias("nb_titles"),
            F.min("popularity").alias("min_popularity"),
            F.max("popularity").alias("max_popularity"),
            F.avg("revenue").alias("avg_revenue"),
            F.avg(F.when(is_median_row(), F.col("revenue"))).alias("median_revenue"),
        )
    )


def compute_rolling_correlations(
    genre_rows: DataFrame, window_months: int = WINDOW_MONTHS
) -> DataFrame:
    """Compute statistics per genre and release month over a trailing window of ``window_months`` calendar months.

    The input must include ``release_date``. Only monthly aggregates are exploded into their windows,
    never individual rows.
    """
    group_keys = ["genre_name", "release_month"]
    rows = genre_rows.dropna(subset="genre_name").withColumn(
        "release_month", F.trunc("release_date", "month")
    )

    def explode_into_windows(aggregates: DataFrame, window_count: Column) -> DataFrame:
        lagged = aggregates.withColumn(
            "lag", F.explode(F.sequence(F.lit(0), window_count - 1))
        )
        return lagged.withColumn("release_month", F.add_months("release_month", "lag"))

    monthly_moments = rows.groupBy(*group_keys).agg(*moment_aggregates(*MEASURE_PAIR))
    window_moments = merge_moments(
        explode_into_windows(monthly_moments, F.lit(window_months)),
        group_keys,
        F.min("lag").alias("lag"),
    )

    # Carry a film forward only until the next month it appears in, so each window counts it once.
    next_month = F.lead("release_month").over(
        Window.partitionBy("genre_name", "id").orderBy("release_month")
    )
    window_count = F.least(
        F.months_between(next_month, "release_month").cast("int"), F.lit(window_months)
    )
    film_months = (
        rows.select(*group_keys, "id")
        .dropna()
        .distinct()
        .withColumn("reach", window_count)
    )
    film_counts = (
        explode_into_windows(
            film_months.groupBy(*group_keys, "reach").count(), F.col("reach")
        )
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("nb_films"))
    )
    return (
        window_moments.where(F.col("lag") == 0)
        .join(film_counts, group_keys, "left")
        .select(
            *group_keys,
            F.col("n").alias("row_count"),
            F.coalesce("nb_films", F.lit(0)).alias("nb_films"),
            F.col("mean_y").alias("avg_revenue"),
            moment_correlation().alias("correlation"),
        )
    )


def bin_scatter_points(titles: DataFrame) -> DataFrame:
    """Aggregate each year's titles into log2 popularity and log10 revenue bins."""
    return titles.groupBy(
        "release_year",
        floor_log2(F.col("popularity")).alias("popularity_bin"),
        (F.length(F.col("revenue").cast("string")) - 1).alias("revenue_bin"),
    ).agg(
        F.count("*").alias("nb_titles"),
        F.avg("popularity").alias("avg_popularity"),
        F.avg("revenue").alias("avg_revenue"),
    )
