"""Distributed k-means with several starts, and assignment to its centres in plain SQL."""

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.parallel import run_concurrently

log = logging.getLogger(__name__)

Centres = Sequence[Sequence[float]]


def fit_centres(
    rows: DataFrame,
    point: Column,
    count: int,
    starts: int = 3,
    max_iterations: int = 1000,
) -> Centres:
    """The centres of the best of ``starts`` runs over the arrays ``point``, in ascending order.

    There are fewer than ``count`` only if there are fewer different points. A warning says so
    if the best run had not converged after ``max_iterations``.
    """
    some_points = rows.select(point).distinct().head(count + 1)
    if len(some_points) <= count:
        return sorted(only for (only,) in some_points)
    vectors = rows.select(array_to_vector(point).alias("features"))

    def run(seed: int) -> KMeansModel:
        return KMeans(k=count, seed=seed, maxIter=max_iterations, tol=0.005).fit(
            vectors
        )

    runs = run_concurrently(rows.sparkSession, run, range(starts))
    best = min(runs, key=lambda model: model.summary.trainingCost)
    if best.summary.numIter >= max_iterations:
        log.warning(
            "K-means stopped after %d iterations without converging", max_iterations
        )
    return sorted(centre.tolist() for centre in best.clusterCenters())


def nearest_centre(point: Column, centres: Centres) -> Column:
    """The number, from 0, of the centre nearest to the array ``point``; null without centres."""
    listed = ", ".join(
        "array(" + ", ".join(f"{x!r}D" for x in centre) + ")" for centre in centres
    )

    def squared_distance(centre: Column) -> Column:
        squares = F.zip_with(point, centre, lambda x, y: (x - y) * (x - y))
        return F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)

    matrix = F.expr(f"CAST(array({listed}) AS array<array<double>>)")
    distances = F.transform(matrix, squared_distance)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
