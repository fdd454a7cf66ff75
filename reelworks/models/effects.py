"""Estimate the effects of popularity, genre and year on revenue with a single ridge regression."""

from math import exp

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.catalogue.reports import with_log_measures
from reelworks.operators.ridge import fit_ridge
from reelworks.schemas import Schema
from reelworks.sources.tables import create_dataframe, empty_dataframe

EFFECT_SCHEMA: Schema = {"kind": "string", "term": "string", "factor": "double"}


def fit_revenue_effects(titles: DataFrame, reg_param: float = 1.0) -> DataFrame:
    """Fit the regression and return each term's multiplicative effect on revenue as ``factor``.

    Log revenue is modelled as an intercept, a linear term in log popularity, and one coefficient for each of
    the title's genres and for its year. ``reg_param`` is the L2 penalty on all coefficients but the intercept.
    """
    genres = F.transform("genre_names", lambda name: F.concat(F.lit("genre:"), name))
    tags = F.array_append(
        genres, F.concat(F.lit("year:"), F.col("release_year").cast("string"))
    )
    model = fit_ridge(
        with_log_measures(titles).withColumn("tags", tags),
        "y",
        ["x"],
        "tags",
        reg_param,
    )
    if model is None:
        return empty_dataframe(titles.sparkSession, EFFECT_SCHEMA)
    coefficients = {
        "intercept:": model.intercept,
        "popularity:": model.slopes["x"],
        **model.effects,
    }
    factors = [
        (*tag.split(":", 1), exp(coefficient))
        for tag, coefficient in coefficients.items()
    ]
    return create_dataframe(titles.sparkSession, factors, EFFECT_SCHEMA)
