"""Geographic hotspots: k-means over call coordinates with Spark ML.

Training runs as distributed passes over the points (k-means|| initialisation); only the
k centres and k summary rows reach the driver. Distances use a local flat projection:
longitude is scaled by the cosine of the mean latitude so that a degree counts about the
same in both directions.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.session import written_once

HOTSPOT_SCHEMA = "cluster_id int, center_lat double, center_lon double, calls bigint, fire_calls bigint"


def hotspot_clusters(points: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster rows with double columns lat, lon and boolean fire.

    Returns cluster_id, center_lat, center_lon (mean of the members), calls and
    fire_calls, one row per non-empty cluster.
    """
    spark = points.sparkSession
    # Written once: the mean and the clustering both read the points, not the feed behind them.
    points = written_once(points.select("lat", "lon", "fire"), "hotspot-points")
    mean_lat = points.agg(F.avg("lat")).first()[0]
    if mean_lat is None:
        return spark.createDataFrame([], HOTSPOT_SCHEMA)
    scale = math.cos(math.radians(mean_lat))
    projected = points.withColumn("_x", F.col("lon") * F.lit(scale))
    features = VectorAssembler(inputCols=["lat", "_x"], outputCol="features").transform(projected)
    # k-means makes several passes; keep the points in at most one partition per core, so
    # each pass runs one task per core.
    features = features.select("lat", "lon", "fire", "features")
    cores = spark.sparkContext.defaultParallelism
    features = features.coalesce(min(cores, features.rdd.getNumPartitions())).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster_id").fit(features)
        stats = (
            model.transform(features)
            .groupBy("cluster_id")
            .agg(
                F.avg("lat").alias("center_lat"),
                F.avg("lon").alias("center_lon"),
                F.count(F.lit(1)).alias("calls"),
                F.count_if("fire").alias("fire_calls"),
            )
            .collect()
        )
    finally:
        features.unpersist()
    rows = [(int(r.cluster_id), float(r.center_lat), float(r.center_lon), int(r.calls), int(r.fire_calls)) for r in stats]
    return spark.createDataFrame(rows, HOTSPOT_SCHEMA)
