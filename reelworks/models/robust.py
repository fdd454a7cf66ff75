"""Per-genre Huber regression of log revenue on log popularity.

The loss is linear for absolute residuals above 1, so outliers such as a revenue entered in thousands
cannot dominate the fit. All genres are fitted together: each iteration is one aggregation over the
titles, and only about a dozen aggregates per genre are collected to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelworks.catalogue.reports import with_log_measures
from reelworks.operators.joins import Lookup, join_lookup
from reelworks.schemas import Schema
from reelworks.scratch import materialize
from reelworks.sources.tables import create_dataframe

MIN_DISTINCT_POPULARITIES = 10
MAX_ITERATIONS = 200
# A fit has converged when the next step's predicted decrease in mean loss is below this threshold.
TOLERANCE = 1e-14

LINE_SCHEMA: Schema = {
    "genre_name": "string",
    "centre": "double",
    "height": "double",
    "slope": "double",
}
FIT_SCHEMA: Schema = {
    "genre_name": "string",
    "nb_titles": "bigint",
    "slope": "double",
    "intercept": "double",
    "mean_loss": "double",
}


@dataclass
class _HuberSolver:
    """Damped Newton solver for one genre's coefficients: (fitted value at ``centre``, slope).

    A ``damping`` of 0 gives a Newton step, which is exact once no residual crosses the Huber threshold.
    A value of 1 gives iteratively reweighted least squares, which is slow but never increases the loss.
    Damping decreases after a step that reduces the loss and increases otherwise.
    """

    titles: int
    centre: float
    trial: np.ndarray
    damping: float = 1e-3
    best: np.ndarray | None = None
    sums: Row | None = None

    def advance(self, sums: Row) -> bool:
        """Update the ``trial`` coefficients from their aggregates and return whether to keep iterating."""
        if self.sums is None or sums.loss < self.sums.loss:
            self.best, self.sums, self.damping = (
                self.trial,
                sums,
                max(self.damping / 10, 1e-6),
            )
        elif self.damping < 1:
            self.damping = min(self.damping * 30, 1)
        else:
            return False
        h00, h01, h11 = np.add(
            self.sums.inner, np.multiply(self.sums.outer, self.damping)
        )
        step, *_ = np.linalg.lstsq([[h00, h01], [h01, h11]], self.sums.pull)
        self.trial = self.best + step
        return np.dot(step, self.sums.pull) > TOLERANCE


def fit_robust_lines(genre_titles: DataFrame) -> DataFrame:
    """Fit the line that minimises mean Huber loss for each genre with enough distinct popularity values."""
    points = materialize(
        with_log_measures(genre_titles).select("genre_name", "popularity", "x", "y")
    )
    initial_fits = points.groupBy("genre_name").agg(
        F.count_distinct("popularity").alias("variety"),
        F.count("*").alias("titles"),
        F.avg("x").alias("centre"),
        F.array(F.avg("y"), F.coalesce(F.regr_slope("y", "x"), F.lit(0.0))).alias(
            "line"
        ),
    )
    solvers = {
        row.genre_name: _HuberSolver(row.titles, row.centre, np.array(row.line))
        for row in initial_fits.where(
            F.col("variety") >= MIN_DISTINCT_POPULARITIES
        ).collect()
    }
    _run_solvers(points, solvers)
    fits = [
        (
            genre,
            solver.titles,
            solver.best[1],
            solver.best[0] - solver.best[1] * solver.centre,
            solver.sums.loss,
        )
        for genre, solver in solvers.items()
    ]
    return create_dataframe(points.sparkSession, fits, FIT_SCHEMA)


def _run_solvers(points: DataFrame, solvers: Mapping[str, _HuberSolver]) -> None:
    for _ in range(MAX_ITERATIONS):
        if not solvers:
            return
        lines = [
            (genre, solver.centre, *solver.trial) for genre, solver in solvers.items()
        ]
        trial_lookup = Lookup.counted(
            create_dataframe(points.sparkSession, lines, LINE_SCHEMA), len(lines)
        )
        sums_by_genre = {
            row.genre_name: row
            for row in _compute_huber_sums(points, trial_lookup).collect()
        }
        solvers = {
            genre: solver
            for genre, solver in solvers.items()
            if solver.advance(sums_by_genre[genre])
        }
    raise RuntimeError(
        f"no robust line after {MAX_ITERATIONS} passes for {sorted(solvers)}"
    )


def _compute_huber_sums(points: DataFrame, lines: Lookup) -> DataFrame:
    """Compute each genre's mean loss, negative gradient, and Hessian terms for inliers and reweighted outliers."""
    x = F.col("x") - F.col("centre")
    residual = F.col("y") - F.col("height") - F.col("slope") * x
    abs_residual = F.abs(residual)
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), residual))

    def hessian_terms(weight: Column) -> Column:
        return F.array(F.avg(weight), F.avg(weight * x), F.avg(weight * x * x))

    return (
        join_lookup(points, lines, ["genre_name"])
        .groupBy("genre_name")
        .agg(
            F.avg(clipped * (residual - clipped / 2)).alias("loss"),
            F.array(F.avg(clipped), F.avg(clipped * x)).alias("pull"),
            hessian_terms((abs_residual <= 1).cast("double")).alias("inner"),
            hessian_terms(
                F.when(abs_residual > 1, 1 / abs_residual).otherwise(0.0)
            ).alias("outer"),
        )
    )
