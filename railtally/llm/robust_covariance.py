"""Minimum covariance determinant (MCD) estimation for many strata at once, in pure Spark SQL.

The estimate is the mean and covariance of the fixed-size subset of a stratum's points with the
smallest covariance determinant, which makes it robust to arbitrarily extreme outliers. It is
computed with concentration steps (C-steps; Rousseeuw and Van Driessen, 1999): select the points
nearest to the current estimate, refit on them, and repeat until the determinant stops decreasing.

Each covariance is regularized by adding the identity matrix, similar to Boudt et al. (2020), so
features should be scaled such that differences below 1 are negligible. With regularization, a
near-constant feature doesn't make the matrix singular or turn every deviation into an outlier.
"""

import math
from bisect import bisect_left
from itertools import combinations_with_replacement, count, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.llm.steps import CheckpointTables, broadcast_if_small
from railtally.operators.summaries import summarize

_BINS_PER_LOG_UNIT = 32
_LOG_DETERMINANT_TOLERANCE = 0.005
_REWEIGHTING_QUANTILE = 0.975


def fit(
    points: DataFrame,
    dimensions: int,
    checkpoints: CheckpointTables,
    support: float = 0.75,
) -> DataFrame:
    """Estimate ``centre`` and ``precision`` (row-major inverse covariance) for each ``stratum``.

    ``points`` has ``stratum`` and ``point``, an array of doubles. It is scanned on every iteration,
    so it should be materialized. ``support`` is the fraction of points used for the raw estimate.
    Two initializations are run, and the better result is reweighted by refitting on its inliers.
    """
    if not 0.5 <= support <= 1:
        raise ValueError("support must lie between 0.5 and 1")
    sums = {
        name: F.expr(f"sum({term})")
        for name, term in _moment_expressions(dimensions).items()
    }
    distance = squared_mahalanobis(dimensions)

    models = checkpoints.keep(
        _initial_estimates(summarize(points, ["stratum"], **sums), dimensions)
    )
    row_bytes = F.length(F.to_json(F.struct("stratum"))) + 8 * (dimensions + 2) ** 2
    model_bytes = models.agg(F.sum(row_bytes)).first()[0] or 0

    def join_to_points(estimates: DataFrame) -> DataFrame:
        return points.join(broadcast_if_small(estimates, model_bytes), "stratum")

    distance_bin = F.floor(F.log1p(distance) * _BINS_PER_LOG_UNIT).alias("ring")
    bin_key = [
        "stratum",
        "start",
        F.least("least", "log_determinant").alias("least"),
        distance_bin,
    ]
    improved = F.col("log_determinant") < F.col("least") - _LOG_DETERMINANT_TOLERANCE
    while True:
        moments = _sum_nearest_bins(
            summarize(join_to_points(models), bin_key, **sums), list(sums), support
        )
        models = checkpoints.keep(_estimate_from_moments(moments, dimensions, support))
        if models.filter(improved).isEmpty():
            break

    by_determinant = Window.partitionBy("stratum").orderBy("log_determinant", "start")
    best = models.withColumn("place", F.row_number().over(by_determinant)).filter(
        "place = 1"
    )
    cutoff = chi_square_quantile(_REWEIGHTING_QUANTILE, dimensions)
    inlier_moments = summarize(
        join_to_points(best).filter(distance <= cutoff), ["stratum"], **sums
    )
    reweighted = _estimate_from_moments(
        inlier_moments, dimensions, _REWEIGHTING_QUANTILE
    )
    return reweighted.select("stratum", "centre", "precision")


def squared_mahalanobis(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``centre`` under ``precision``."""
    terms = (
        f"{1 if i == j else 2} * precision[{i * dimensions + j}]"
        f" * (point[{i}] - centre[{i}]) * (point[{j}] - centre[{j}])"
        for i, j in combinations_with_replacement(range(dimensions), 2)
    )
    return F.expr(" + ".join(terms))


def chi_square_quantile(share: float, degrees: int) -> float:
    """Return the chi-square quantile at probability ``share``, accurate to 0.0001."""
    grid = range(1, 10_000 * (4 * degrees + 100))
    return (
        bisect_left(grid, share, key=lambda n: _chi_square_cdf(n / 10_000, degrees))
        / 10_000
    )


def _chi_square_cdf(value: float, degrees: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x, cdf = degrees / 2, value / 2, 0.0
    for n in count():
        term = math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        cdf += term
        if n > x and term < 1e-17:
            return cdf


def _moment_expressions(dimensions: int) -> dict[str, str]:
    """Return the SQL expressions to sum for the mean and covariance, keyed by output column."""
    pairs = combinations_with_replacement(range(dimensions), 2)
    return {
        "n": "1D",
        **{f"sum_{i}": f"point[{i}]" for i in range(dimensions)},
        **{f"sum_{i}_{j}": f"point[{i}] * point[{j}]" for i, j in pairs},
    }


def _initial_estimates(moments: DataFrame, dimensions: int) -> DataFrame:
    """Return two initial estimates centred on the mean, with empirical and identity covariance."""
    identity = F.lit([float(i == j) for i, j in product(range(dimensions), repeat=2)])
    return _estimate_from_moments(moments, dimensions, 1).select(
        "stratum",
        "centre",
        F.posexplode(F.array("precision", identity)).alias("start", "precision"),
        F.lit(math.inf).alias("log_determinant"),
        F.lit(math.inf).alias("least"),
    )


def _sum_nearest_bins(
    bins: DataFrame, moment_cols: list[str], support: float
) -> DataFrame:
    """Sum moments over the nearest distance bins until they cover the ``support`` fraction.

    Binning avoids sorting or collecting a stratum's points. The last bin gets a fractional weight.
    """
    model_key = ["stratum", "start", "least"]
    model_window = Window.partitionBy(*model_key)
    n_preceding = F.sum("n").over(model_window.orderBy("ring")) - F.col("n")
    n_needed = F.ceil(F.sum("n").over(model_window) * support) - n_preceding
    weighted = bins.withColumn("weight", F.least(n_needed / F.col("n"), F.lit(1.0)))
    totals = {name: F.expr(f"sum(weight * {name})") for name in moment_cols}
    return summarize(weighted.filter("weight > 0"), model_key, **totals)


def _estimate_from_moments(
    moments: DataFrame, dimensions: int, share: float
) -> DataFrame:
    """Compute centre, precision and log determinant from the nearest ``share`` of points' moments."""
    # Consistency correction: truncating a normal distribution shrinks its variance by a known factor.
    correction = 1.0
    if share < 1:
        correction = share / _chi_square_cdf(
            chi_square_quantile(share, dimensions), dimensions + 2
        )
    means = ", ".join(f"sum_{i} / n" for i in range(dimensions))
    covariances = ", ".join(
        f"{correction}D * (sum_{min(i, j)}_{max(i, j)} - sum_{i} * sum_{j} / n) / n + {int(i == j)}"
        for i, j in product(range(dimensions), repeat=2)
    )
    inverted = moments.withColumn(
        "swept", _sweep_inverse(F.expr(f"array({covariances})"), dimensions)
    )
    estimates = {
        "centre": F.expr(f"array({means})"),
        "precision": F.transform("swept.matrix", lambda entry: -entry),
        "log_determinant": F.col("swept.log_determinant"),
    }
    return inverted.withColumns(estimates).drop(
        "swept", *_moment_expressions(dimensions)
    )


def _sweep_inverse(matrix: Column, size: int) -> Column:
    """Return the negated inverse and ``log_determinant`` of a positive definite ``matrix``."""

    def build_state(entries: Column, log_determinant: Column) -> Column:
        return F.struct(
            entries.alias("matrix"), log_determinant.alias("log_determinant")
        )

    def sweep_pivot(acc: Column, k: Column) -> Column:
        entries = acc["matrix"]
        pivot = entries[k * size + k]

        def update_entry(value: Column, index: Column) -> Column:
            i, j = (index / size).cast("int"), index % size
            return (
                F.when((i == k) & (j == k), -1 / pivot)
                .when((i == k) | (j == k), value / pivot)
                .otherwise(
                    value - entries[i * size + k] * entries[k * size + j] / pivot
                )
            )

        return build_state(
            F.transform(entries, update_entry), acc["log_determinant"] + F.log(pivot)
        )

    return F.aggregate(
        F.lit(list(range(size))), build_state(matrix, F.lit(0.0)), sweep_pivot
    )
