"""Single-pass approximate aggregations and sampling that shuffle only fixed-size summaries."""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue.reports import GENRE_YEAR_KEY, TITLE_KEY, title_hash
from reelworks.insights.levels import grouping_level_name
from reelworks.operators.ordering import top_n_per_group
from reelworks.scratch import materialize

# 2**14 registers give a standard error of 0.8%, and near-exact counts for small groups.
HLL_LOG_REGISTERS = 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
MERGE_TASKS = 256
SAMPLE_SIZE = 200


def film_sketches(genre_rows: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of film ids per ``partition_month``, genre and year."""
    return (
        genre_rows.dropna(subset=["id", "genre_name"])
        .groupBy("partition_month", *GENRE_YEAR_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("id", HLL_LOG_REGISTERS).alias("films"),
        )
    )


def estimate_distinct_films(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into row counts and approximate distinct film counts at every grouping level."""
    approx_films = F.hll_sketch_estimate(F.hll_union_agg("films"))
    totals = sketches.cube(*GENRE_YEAR_KEY).agg(
        F.sum("row_count").alias("row_count"), approx_films.alias("approx_films")
    )
    return totals.select(grouping_level_name().alias("level"), "*")


def estimate_measure_quantiles(genre_rows: DataFrame) -> DataFrame:
    """Estimate revenue and popularity quantiles per genre and year."""

    def build_quantiles(measure: str) -> Column:
        estimates = F.percentile_approx(
            F.col(measure).cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        quantiles = (
            estimates[index].alias(name) for index, name in enumerate(QUANTILES)
        )
        return F.struct(
            F.lit(measure).alias("measure"), F.count("*").alias("row_count"), *quantiles
        )

    aggregated = genre_rows.groupBy(*GENRE_YEAR_KEY).agg(
        F.array(build_quantiles("revenue"), build_quantiles("popularity")).alias(
            "spreads"
        )
    )
    return aggregated.select(*GENRE_YEAR_KEY, F.inline("spreads"))


def find_frequent_titles(films: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every title in at least ``min_share`` of rows with a non-null title, and none below half that share.

    Counts come from a frequent-items sketch and overestimate by less than a quarter of ``min_share``.
    """
    # The sketch's error is at most 3.5 * rows / slots, and its load factor is 0.75.
    max_items_tracked = F.lit(ceil(3.5 * 0.75 / (min_share / 4)))
    non_null_titles = films.select(
        "title", (F.spark_partition_id() % MERGE_TASKS).alias("merger")
    ).dropna()
    # Merge in two stages, so no single task receives a sketch from every task.
    partial_sketches = non_null_titles.groupBy("merger").agg(
        F.count("*").alias("rows"),
        F.call_function(
            "approx_top_k_accumulate", F.col("title"), max_items_tracked
        ).alias("sketch"),
    )
    # Group by a constant, so empty input yields no rows instead of an unusable sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    candidates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(ceil(2 / min_share))
    )
    return (
        merged_sketch.select("rows", F.inline(candidates).alias("title", "approx_rows"))
        .where(F.col("approx_rows") >= 0.75 * min_share * F.col("rows"))
        .drop("rows")
    )


def sample_titles_by_year(
    titles: DataFrame, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` titles per year, weighting each by its inverse sampling probability."""
    population = materialize(titles.select(*TITLE_KEY, "popularity", "revenue"))
    sampled = top_n_per_group(
        population, ["release_year"], [title_hash(seed), *TITLE_KEY], sample_size
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(sample_size))
    weights = population.groupBy("release_year").agg(weight.alias("weight"))
    return sampled.join(weights, "release_year").select(*population.columns, "weight")
