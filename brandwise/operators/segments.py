"""Segment customers by preference, clustering normalized vectors so that spend does not affect the result."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, lit

from brandwise.functions.vectors import distance, mean_vector
from brandwise.model import vector_length
from brandwise.operators.neighbours import normalize_vectors
from brandwise.operators.skew import ensure_parallelism
from brandwise.sources.scratch import ScratchTable, materialize


def cluster_customers(
    customers: DataFrame, n_segments: int, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """Cluster customers into at most ``n_segments`` segments with k-means.

    Returns the assignments (cust_id, segment, distance to the centroid) and the centroids (segment, customers, mean).
    """
    rank = vector_length(customers) or 1
    normalized = ScratchTable(
        normalize_vectors(ensure_parallelism(customers), rank), "directions"
    )
    if normalized.count > 1 and n_segments > 1:
        points = normalized.rows.withColumn("point", array_to_vector("features"))
        kmeans = KMeans(
            k=n_segments,
            seed=seed,
            maxIter=100,
            tol=0.005,
            featuresCol="point",
            predictionCol="segment",
        )
        assignments = kmeans.fit(points).transform(points)
    else:
        assignments = normalized.rows.withColumn("segment", lit(0))
    centroid = mean_vector("features", rank).alias("mean")
    centroids = materialize(
        assignments.groupBy("segment").agg(count("*").alias("customers"), centroid),
        "means",
    )
    # Safe to broadcast: there is only one row per segment.
    members = assignments.join(broadcast(centroids), "segment")
    return (
        members.select(
            "cust_id", "segment", distance("features", "mean", rank).alias("distance")
        ),
        centroids,
    )
