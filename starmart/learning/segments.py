"""K-means clustering of products by nutrient profile."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.fields import PROFILE_NUTRIENTS
from starmart.functions.numbers import all_in_range, euclidean_norm
from starmart.model import PRODUCT
from starmart.operators.concurrent import map_concurrently
from starmart.sources.extracts import Extracts
from starmart.sources.scratch import materialize

NUM_SEGMENTS = 8

# k-means can converge to a poor local optimum, so run it with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
_CONVERGENCE_TOLERANCE_GRAMS = 0.1


def segment_products(
    products: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return the ``cluster_id`` and ``distance`` from the cluster mean for each product with a plausible profile."""
    points_df = products.filter(all_in_range(PROFILE_NUTRIENTS)).select(
        "product_code", *PROFILE_NUTRIENTS
    )
    centroid_distances = [
        F.struct(
            _distance_to_centroid(centroid).alias("distance"),
            F.lit(cluster_id).alias("number"),
        )
        for cluster_id, centroid in enumerate(_fit_centroids(points_df, num_segments))
    ]
    assigned_df = points_df.withColumn(
        "cluster_id", F.array_min(F.array(*centroid_distances))["number"]
    )
    means_df = assigned_df.groupBy("cluster_id").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in PROFILE_NUTRIENTS)
    )
    distance = _distance_to_centroid(
        [F.col(f"mean_{name}") for name in PROFILE_NUTRIENTS]
    )
    # Safe to broadcast: there is only one row per cluster.
    joined_df = assigned_df.join(F.broadcast(means_df), "cluster_id")
    return joined_df.select("product_code", "cluster_id", distance.alias("distance"))


def learn_nutrient_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored products into eight segments by nutrient profile, regardless of their tags.

    This provides peer groups for the many products without a category. The profile is fat, sugars, proteins
    and salt in grams.
    """
    return segment_products(Extracts(spark, data_dir).read(PRODUCT))


def _fit_centroids(points_df: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means on the distinct profiles, weighted by product count, and return the sorted centroids."""
    profiles_df = points_df.groupBy(*PROFILE_NUTRIENTS).agg(
        F.count("*").alias("weight")
    )
    materialized_df = materialize(
        profiles_df.select(F.array(*PROFILE_NUTRIENTS).alias("profile"), "weight")
    )
    if materialized_df.isEmpty():
        return [[0.0] * len(PROFILE_NUTRIENTS)]
    train_df = materialized_df.withColumn(
        "features", array_to_vector(materialized_df["profile"])
    )
    params = {
        "k": num_segments,
        "weightCol": "weight",
        "tol": _CONVERGENCE_TOLERANCE_GRAMS,
        "maxIter": 100,
        "solver": "row",
    }
    models = map_concurrently(
        points_df.sparkSession,
        _SEEDS,
        lambda seed: KMeans(seed=seed, **params).fit(train_df),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _distance_to_centroid(centroid: Sequence[Column | float]) -> Column:
    return euclidean_norm(
        F.col(name) - coordinate
        for name, coordinate in zip(PROFILE_NUTRIENTS, centroid)
    )
