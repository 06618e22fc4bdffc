"""Analyse the pollutant mix with city clustering and principal component analysis (PCA)."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions.stats import varies
from airshed.model import POLLUTANTS
from airshed.operators.totals import named
from airshed.session import checkpoint_dataframe, create_local_dataframe

_KMEANS_STARTS = 20


def cluster_cities(
    readings: DataFrame, num_clusters: int = 4, min_readings: int = 24
) -> DataFrame:
    """Cluster cities with k-means on their log-transformed mean concentrations.

    Cluster IDs are ordered by each cluster's first city name. distance is the Euclidean distance
    from the city to its cluster centroid.
    """
    is_valid = F.least(*[F.coalesce(name, F.lit(-1.0)) for name in POLLUTANTS]) >= 0
    features = F.array(
        *[F.coalesce(F.log1p(F.avg(name)), F.lit(0.0)) for name in POLLUTANTS]
    )
    points = checkpoint_dataframe(
        named(readings)
        .filter(is_valid)
        .groupBy("city")
        .agg(F.count("*").alias("reading_count"), features.alias("point"))
        .filter(F.col("reading_count") >= min_readings)
    )
    clustered = _assign_clusters(
        points, points.select("point").distinct().limit(num_clusters).count()
    )
    centroid = F.array(
        *[F.avg(F.col("point")[axis]) for axis in range(len(POLLUTANTS))]
    )
    clusters = clustered.groupBy("group").agg(
        F.min("city").alias("first_city"), centroid.alias("centre")
    )
    sorted_clusters = clusters.agg(
        F.sort_array(F.collect_list(F.struct("first_city", "group", "centre")))
    )
    assigned_centroid = F.get("groups", "cluster_id")["centre"]
    deltas = [
        F.col("point")[axis] - assigned_centroid[axis]
        for axis in range(len(POLLUTANTS))
    ]
    return (
        clustered.withColumn("groups", sorted_clusters.scalar())
        .withColumn(
            "cluster_id",
            F.array_position("groups.group", F.col("group")).cast("int") - 1,
        )
        .withColumn("distance", F.sqrt(sum(delta * delta for delta in deltas)))
        .select("city", "reading_count", "cluster_id", "distance")
    )


def principal_components(readings: DataFrame, num_components: int = 3) -> DataFrame:
    """Return the leading eigenvectors of the pollutant correlation matrix over complete readings.

    The 6x6 matrix is computed in a single pass. The result is empty if any pollutant is constant.
    """
    num_pollutants = len(POLLUTANTS)
    pairs = combinations_with_replacement(POLLUTANTS, 2)
    has_variance, covariances = (
        readings.dropna(subset=list(POLLUTANTS))
        .agg(
            F.array(*map(varies, POLLUTANTS)),
            F.array(*[F.covar_pop(a, b) for a, b in pairs]),
        )
        .first()
    )
    rows = []
    if all(has_variance):
        matrix = np.zeros((num_pollutants, num_pollutants))
        matrix[np.triu_indices(num_pollutants)] = covariances
        stddevs = np.sqrt(np.diag(matrix))
        eigenvalues, eigenvectors = np.linalg.eigh(
            matrix / np.outer(stddevs, stddevs), UPLO="U"
        )
        for component in range(1, num_components + 1):
            loadings, variance_share = (
                eigenvectors[:, -component],
                eigenvalues[-component] / num_pollutants,
            )
            loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
            rows += [
                (component, name, loading, variance_share)
                for name, loading in zip(POLLUTANTS, loadings)
            ]
    schema = "component int, pollutant string, loading double, variance_share double"
    return create_local_dataframe(readings.sparkSession, rows, schema)


def _assign_clusters(points: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    if num_clusters < 2:
        return points.withColumn("group", F.lit(0))
    for seed in range(_KMEANS_STARTS):
        kmeans = KMeans(
            k=num_clusters,
            featuresCol="point",
            predictionCol="group",
            tol=1e-9,
            maxIter=300,
            seed=seed,
        )
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(points)
    raise RuntimeError(f"k-means found no {num_clusters} non-empty clusters")
