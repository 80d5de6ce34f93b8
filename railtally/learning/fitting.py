"""Fitting MLlib models on columns, and applying them as plain column expressions.

A fitted model here is a handful of numbers. Applied as an expression it stays in generated code,
and it is defined also when there was nothing to learn from.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.operators.summaries import summarize

_REGULARIZATION = 0.001
_CENTRE_TOLERANCE = 0.01


def fit_linear(
    examples: DataFrame, features: Sequence[Column], target: Column
) -> Column:
    """A ridge regression of the target on the features, from one pass; 0 without examples."""
    training = _vectors(examples, features, target)
    if training.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(solver="normal", regParam=_REGULARIZATION).fit(training)
    return _linear_predictor(model.intercept, model.coefficients, features)


def fit_probability(
    examples: DataFrame, features: Sequence[Column], outcome: Column
) -> Column:
    """A logistic regression of a boolean outcome on the features; one half without examples."""
    training = _vectors(examples, features, outcome)
    if training.isEmpty():
        return F.lit(0.5)
    model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-4).fit(training)
    return 1 / (
        1 + F.exp(-_linear_predictor(model.intercept, model.coefficients, features))
    )


def fit_kmeans(rows: DataFrame, columns: Sequence[str], k: int) -> Column:
    """The number of a row's k-means cluster. All ``k`` are used if there are that many points.

    Equal rows are one weighted point. MLlib can end with fewer clusters than asked for, so its
    result is checked, and a missing cluster is started at the point that is served worst.
    """
    points = summarize(rows, columns, weight=F.count("*").cast("double"))
    if points.isEmpty():
        return F.lit(0)
    vectors = points.select(
        array_to_vector(F.array(*columns)).alias("features"), "weight"
    )
    model = KMeans(
        k=k, weightCol="weight", maxIter=100, tol=_CENTRE_TOLERANCE, seed=1
    ).fit(vectors)
    centres = sorted(centre.tolist() for centre in model.clusterCenters())
    while True:
        own = _nearest_centroid(columns, centres)
        clusters = summarize(
            points.withColumn("own", own),
            ["own.number"],
            mean=F.array(
                *(
                    F.sum(F.col(name) * F.col("weight")) / F.sum("weight")
                    for name in columns
                )
            ),
            worst=F.max(
                F.struct(
                    "own.distance",
                    F.array(*columns).cast("array<double>").alias("point"),
                )
            ),
        ).collect()
        worst = max(cluster.worst for cluster in clusters)
        is_short = len(clusters) < k and worst.distance > 1e-12
        has_moved = any(
            math.dist(c.mean, centres[c.number]) > _CENTRE_TOLERANCE for c in clusters
        )
        if not (is_short or has_moved):
            return own["number"]
        centres = sorted(
            [cluster.mean for cluster in clusters] + ([worst.point] if is_short else [])
        )


def _vectors(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> DataFrame:
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return examples.select(
        vector.alias("features"), label.cast("double").alias("label")
    )


def _linear_predictor(
    intercept: float, weights: Sequence[float], features: Sequence[Column]
) -> Column:
    terms = (
        float(weight) * feature.cast("double")
        for weight, feature in zip(weights, features)
    )
    return sum(terms, F.lit(intercept))


def _nearest_centroid(
    columns: Sequence[str], centres: Sequence[Sequence[float]]
) -> Column:
    """A struct of the squared ``distance`` to the nearest centre and that centre's ``number``."""

    def option(number: int, centre: Sequence[float]) -> Column:
        distance = sum(
            (F.col(name) - value) ** 2 for name, value in zip(columns, centre)
        )
        return F.struct(distance.alias("distance"), F.lit(number).alias("number"))

    return F.array_min(
        F.array(*(option(number, centre) for number, centre in enumerate(centres)))
    )
