"""Revenue distribution by genre, by year and across the titles of a genre."""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelworks.catalogue.reports import (
    GENRE_YEAR_KEY,
    TITLE_KEY,
    explode_genre_names,
    title_hash,
)
from reelworks.functions.stats import ceil_div, floor_div
from reelworks.insights.levels import grouping_level_name
from reelworks.operators.itemsets import frequent_subsets
from reelworks.operators.joins import Lookup, join_lookup
from reelworks.operators.moments import (
    merge_moments,
    moment_correlation,
    moment_aggregates,
)
from reelworks.operators.ordering import (
    top_n_per_group,
    is_lower_median,
    add_row_numbers,
    add_running_sums,
    compute_value_ranks,
)
from reelworks.scratch import materialize

TOP_TITLE_COUNT = 10
OUTLIER_FACTOR = 20
MIN_COMBINATION_SHARE = Fraction(2, 1000)


def compute_totals(titles: DataFrame) -> DataFrame:
    """Compute totals by genre, by year, by both and overall, counting each title once per group."""
    # Add a null-genre row for each title, used by the levels that aggregate across all genres.
    exploded_genre = F.explode(
        F.array_append("genre_names", F.lit(None).cast("string"))
    )
    return (
        titles.where(F.size("genre_names") > 0)
        .withColumn("genre_name", exploded_genre)
        .groupingSets([GENRE_YEAR_KEY, ["genre_name"]], *GENRE_YEAR_KEY)
        .agg(
            F.count("*").alias("nb_titles"),
            F.count_distinct("id").alias("nb_films"),
            F.sum("revenue").alias("total_revenue"),
            F.avg("popularity").alias("avg_popularity"),
        )
        .select(grouping_level_name().alias("level"), "*")
    )


def compute_revenue_shares(titles: DataFrame) -> DataFrame:
    """Split each title's revenue equally among its genres, then compute yearly share, growth and running total."""
    with_genres = titles.where(F.size("genre_names") > 0)
    allocations = explode_genre_names(
        with_genres.withColumn("portion", F.col("revenue") / F.size("genre_names"))
    )
    yearly_revenue = allocations.groupBy(*GENRE_YEAR_KEY).agg(
        F.sum("portion").alias("revenue")
    )
    revenue = F.col("revenue")
    genre_window = Window.partitionBy("genre_name").orderBy("release_year")
    return yearly_revenue.withColumns(
        {
            "share": revenue / F.sum(revenue).over(Window.partitionBy("release_year")),
            "growth_factor": revenue
            / F.sum(revenue).over(genre_window.rangeBetween(-1, -1)),
            "running_revenue": F.sum(revenue).over(genre_window),
        }
    )


def rank_top_titles(genre_titles: DataFrame, top_n: int = TOP_TITLE_COUNT) -> DataFrame:
    """Return the ``top_n`` titles by revenue per genre and year, with their popularity rank.

    Tied titles share a rank and are all included.
    """
    titles = materialize(
        genre_titles.select(*GENRE_YEAR_KEY, "id", "title", "revenue", "popularity")
    )
    revenue = F.col("revenue")
    # The top N revenue values determine every rank needed, however many titles tie on them.
    top_revenues = top_n_per_group(
        titles.select(*GENRE_YEAR_KEY, revenue), GENRE_YEAR_KEY, [revenue.desc()], top_n
    )
    revenue_ranks = top_revenues.groupBy(*GENRE_YEAR_KEY, revenue).agg(
        F.min("position").cast("bigint").alias("revenue_rank")
    )
    top_titles = materialize(
        join_lookup(titles, Lookup.of(revenue_ranks), [*GENRE_YEAR_KEY, "revenue"])
    )
    join_keys = [*GENRE_YEAR_KEY, "popularity"]
    popularity_ranks = compute_value_ranks(titles, GENRE_YEAR_KEY, "popularity").join(
        top_titles.select(*join_keys).distinct(), join_keys, "semi"
    )
    return join_lookup(top_titles, Lookup.of(popularity_ranks), join_keys).select(
        *titles.columns, "revenue_rank", (F.col("above") + 1).alias("popularity_rank")
    )


def compute_concentration(genre_titles: DataFrame) -> DataFrame:
    """Compute each genre's Gini coefficient, top-decile share and fewest titles needed for half its revenue."""
    revenue = F.col("revenue")
    title_count = F.col("titles")
    revenue_groups = genre_titles.groupBy("genre_name", revenue).agg(
        F.count("*").alias("titles"), F.sum(revenue).alias("earned")
    )
    cumulative = add_running_sums(
        revenue_groups, ["genre_name"], [revenue.desc()], ["titles", "earned"]
    )

    # Each row aggregates the titles with the same revenue, in descending revenue order.
    titles_above = F.col("titles_before")
    total_titles = F.col("titles_total")
    total_revenue = F.col("earned_total")
    titles_below = total_titles - titles_above - title_count
    gini_contribution = (
        F.col("earned") / total_revenue * ((titles_below - titles_above) / total_titles)
    )
    top_decile_count = F.greatest(
        F.lit(0), F.least(title_count, ceil_div(total_titles, 10) - titles_above)
    )
    remaining_to_half = F.greatest(
        F.lit(0), total_revenue - floor_div(total_revenue, 2) - F.col("earned_before")
    )
    return cumulative.groupBy("genre_name").agg(
        F.sum(title_count).alias("nb_titles"),
        F.sum("earned").alias("total_revenue"),
        F.sum(gini_contribution).alias("gini"),
        (F.sum(top_decile_count * revenue) / F.sum("earned")).alias("top_tenth_share"),
        F.sum(F.least(title_count, ceil_div(remaining_to_half, revenue))).alias(
            "titles_for_half"
        ),
    )


def find_outliers(genre_titles: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find titles whose revenue per popularity point is more than ``factor`` times above or below the genre median."""
    ratio = F.col("revenue_per_popularity_point").alias("ratio")
    titles = materialize(
        genre_titles.where(F.col("popularity") > 0).select(
            "genre_name", *TITLE_KEY, ratio
        )
    )
    ratios = titles.select("genre_name", "ratio", title_hash().alias("tiebreak"))
    medians = (
        add_row_numbers(ratios, ["genre_name"], ["ratio", "tiebreak"])
        .where(is_lower_median())
        .select("genre_name", F.col("ratio").alias("genre_median"))
    )
    # Compare to nine decimal places, so floating-point error does not flag a ratio of exactly 20.
    ratio_to_median = F.col("ratio") / F.col("genre_median")
    tolerance = 0.5e-9
    direction = F.when(ratio_to_median >= factor + tolerance, "high").when(
        ratio_to_median < 1 / factor - tolerance, "low"
    )
    flagged = join_lookup(titles, Lookup.of(medians), ["genre_name"]).withColumn(
        "direction", direction
    )
    return flagged.where(F.col("direction").isNotNull())


def find_genre_combinations(
    titles: DataFrame, min_support: Fraction = MIN_COMBINATION_SHARE
) -> DataFrame:
    """Find itemsets of two or more genres that occur in at least two titles and ``min_support`` of all titles.

    Titles are pre-aggregated by genre set, so the search cost does not grow with the number of titles.
    """
    genre_sets = materialize(
        titles.groupBy("genre_names").agg(*moment_aggregates("popularity", "revenue"))
    )
    title_count = genre_sets.agg(F.sum("n")).first()[0] or 0
    itemsets = frequent_subsets(
        genre_sets, "genre_names", "n", max(2, ceil(min_support * title_count))
    )
    return merge_moments(itemsets.where(F.size("subset") > 1), ["subset"]).select(
        F.col("subset").alias("genres"),
        F.col("n").alias("nb_titles"),
        F.col("mean_y").alias("avg_revenue"),
        F.col("mean_x").alias("avg_popularity"),
        moment_correlation().alias("correlation"),
    )
