"""Customer segmentation by purchase frequency and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    rint,
    stddev_pop,
    struct,
)

from tillwright.storage.scratch import materialize

# Grid cell width and centroid convergence tolerance, both in standard deviations.
GRID_STEP = 1 / 64
TOLERANCE = 0.005
MAX_ITERATIONS = 100


def segment_customers(
    customers: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Add ``segment`` based on ``purchases`` and ``revenue``; segment 0 has the lowest spend.

    Segments are k-means clusters of the standardised log features. Customers are pre-aggregated on
    a fine grid, so k-means iterates over the non-empty cells rather than all customers.
    """
    customers = materialize(customers, "customers")
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    log_features = [log1p(greatest("revenue", lit(0.0))), log1p("purchases")]
    features = _standardize(customers, log_features)
    centroids = _fit_centroids(customers, features, num_segments, seed)
    distances = array(
        *(_squared_distance(features, centroid) for centroid in centroids)
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return customers.withColumn("segment", nearest_index.cast("int"))


def _standardize(df: DataFrame, columns: list[Column]) -> list[Column]:
    """Scale each column to mean 0 and standard deviation 1. Constant columns become 0."""
    stats = [struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in columns]
    return [
        (column - mean) / stddev if has_variance else lit(0.0)
        for column, (mean, stddev, has_variance) in zip(columns, df.agg(*stats).first())
    ]


def _fit_centroids(
    df: DataFrame, features: list[Column], k: int, seed: int
) -> list[list[float]]:
    """Fit k-means and return at most ``k`` centroids in ascending order."""
    grid_cell = array(*(rint(feature / GRID_STEP) * GRID_STEP for feature in features))
    # Initial centroids are sampled by row position, so sort the cells for reproducibility.
    cell_counts = (
        df.groupBy(grid_cell.alias("cell")).count().sortWithinPartitions("cell")
    )
    points = materialize(
        cell_counts.withColumn("features", array_to_vector(col("cell"))), "cells"
    )
    # The block solver fails when there are fewer cells than clusters.
    estimator = KMeans(
        k=k,
        weightCol="count",
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        seed=seed,
        solver="row",
    )
    return sorted(
        centroid.tolist() for centroid in estimator.fit(points).clusterCenters()
    )


def _squared_distance(features: list[Column], centroid: list[float]) -> Column:
    return sum(
        (feature - coordinate) ** 2 for feature, coordinate in zip(features, centroid)
    )
