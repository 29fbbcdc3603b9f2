"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the most tightly clustered fraction of a group's points, so it
is robust to arbitrarily distant outliers among the rest. It is computed with concentration steps (C-steps;
Rousseeuw and Van Driessen, 1999): rank all points by Mahalanobis distance, refit on the nearest, and
repeat while the determinant decreases. The fit is initialized from both the classical and the median
estimate, and the result with the lower determinant is kept.

Each step is one aggregation over all points. It sums their moments in narrow distance buckets (shells),
which reduces a group to a few hundred rows for the solver. The outermost included shell is partially weighted.

Each covariance is regularized by adding the identity (Boudt et al., 2020), because a feature that is zero for
most points would make it singular. Scale each feature so that a difference of one is within normal variation.
"""

import math
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, floor, log1p

from loadledger.llm.frames import join_lookup
from loadledger.llm.tasks import map_groups
from loadledger.operators.graph import iterate

_SHELLS_PER_E_FOLD = 32
_CONVERGENCE_TOLERANCE = 0.005

_MODEL_SCHEMA = "group string, start int, center array<double>, whitener array<double>, log_det double, settled boolean"


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, degrees_of_freedom / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(400)
    )


def consistency_factor(support_fraction: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central `support_fraction`."""
    low, high = 0.0, 10.0 * dimensions + 100
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dimensions) < support_fraction
            else (low, middle)
        )
    return support_fraction / chi_square_cdf(high, dimensions + 2)


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance between each row's `vector` and `center`, using its `whitener`."""
    components = (
        " + ".join(
            f"whitener[{i * dimensions + j}] * (vector[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return expr(" + ".join(f"pow({component}, 2)" for component in components))


def fit(points: DataFrame, dimensions: int, support_fraction: float) -> DataFrame:
    """Estimate a `center` and `whitener` per `group`. `points` must be materialized and have finite `vector`s.

    The whitener is the inverse of the covariance's Cholesky factor, in row-major order. `support_fraction`
    is the fraction of points included in the estimate.
    """
    pairs = list(combinations_with_replacement(range(dimensions), 2))
    sums = ", ".join(f"sum(vector[{i}])" for i in range(dimensions))
    products = ", ".join(f"sum(vector[{i}] * vector[{j}])" for i, j in pairs)
    shell = floor(
        _SHELLS_PER_E_FOLD * log1p(squared_mahalanobis_distance(dimensions))
    ).alias("shell")
    refit = partial(
        _refit, support_fraction, consistency_factor(support_fraction, dimensions)
    )

    def run_concentration_step(models: DataFrame, model_count: int) -> DataFrame:
        shell_stats = (
            join_lookup(
                points, models.filter("NOT settled"), ["group"], lookup_rows=model_count
            )
            .groupBy("group", "start", "log_det", shell)
            .agg(
                count("*").alias("n"),
                expr(f"array({sums}) AS sums"),
                expr(f"array({products}) AS products"),
            )
        )
        return map_groups(shell_stats, ["group", "start"], refit, _MODEL_SCHEMA).union(
            models.filter("settled")
        )

    models = iterate(
        _initialize_models(points, dimensions),
        run_concentration_step,
        "NOT every(settled)",
    )
    best_model = expr(
        "min_by(struct(center, whitener), struct(log_det, start)) AS best"
    )
    return models.groupBy("group").agg(best_model).select("group", "best.*")


def _initialize_models(points: DataFrame, dimensions: int) -> DataFrame:
    # Round to reduce cardinality, because an exact percentile keeps every distinct value in memory.
    quartiles = ", ".join(
        f"percentile(rint(vector[{i}] * 8) / 8, array(0.25, 0.5, 0.75))"
        for i in range(dimensions)
    )
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    diagonal = "transform(q, (a, i) -> transform(q, (b, j) -> if(i = j, 1 / hypot((a[2] - a[0]) / 1.349, 1), 0)))"
    return (
        points.groupBy("group")
        .agg(expr(f"array({quartiles}) AS q"))
        .selectExpr("group", "q", "explode(array(0, 1)) AS start")
        .selectExpr(
            "group",
            "start",
            "transform(q, a -> a[1]) AS center",
            # An all-zero whitener puts every point in one shell, so the first refit is the classical estimate.
            f"transform(flatten({diagonal}), weight -> weight * start) AS whitener",
            "double('Infinity') AS log_det",
            "false AS settled",
        )
    )


def _refit(support_fraction: float, correction: float, shell_stats: pa.Table) -> dict:
    shell_stats = shell_stats.sort_by("shell")
    counts = shell_stats["n"].to_numpy()
    support_size = support_fraction * counts.sum()
    weights = (
        np.clip((support_size - (np.cumsum(counts) - counts)) / counts, 0, 1)
        / support_size
    )
    center = weights @ np.stack(shell_stats["sums"].to_numpy())
    moments = np.zeros((len(center), len(center)))
    upper = np.triu_indices(len(center))
    moments[upper] = moments.T[upper] = weights @ np.stack(
        shell_stats["products"].to_numpy()
    )
    cholesky_factor = np.linalg.cholesky(
        correction * (moments - np.outer(center, center)) + np.eye(len(center))
    )
    log_det = round(2 * np.log(cholesky_factor.diagonal()).sum(), 8)
    # Round off floating-point noise from Spark's summation order to keep results reproducible.
    return {
        "group": shell_stats["group"][:1],
        "start": shell_stats["start"][:1],
        "center": [center.round(8)],
        "whitener": [np.linalg.inv(cholesky_factor).ravel().round(8)],
        "log_det": [log_det],
        "settled": [
            log_det > shell_stats["log_det"][0].as_py() - _CONVERGENCE_TOLERANCE
        ],
    }
