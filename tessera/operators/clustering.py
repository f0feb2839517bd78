"""Clustering: k-means fitting, nearest-centre assignment and silhouette."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import squared_distance
from tessera.functions.vectors import to_ml_vector


def kmeans_fit(train: DataFrame, features: str = "features", k: int = 20, seed: int = 42,
               max_iter: int = 100, tol: float = 1e-9) -> KMeansModel:
    """Fit k-means on ``array<double>`` features; the input is cached for the iterations, then released.

    A fit that stops at ``max_iter`` before the centres settle is done again with twice as many.
    """
    data = train.select(to_ml_vector(F.col(features)).alias("__v")).persist()
    try:
        while (model := KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="__v").fit(data)).summary.numIter >= max_iter:
            max_iter *= 2
    finally:
        data.unpersist()
    return model


def centres_table(model: KMeansModel, spark) -> DataFrame:
    """The fitted centres as rows (cluster, centre); k rows, bounded by the parameter."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster int, centre array<double>")


def centres_literal(model: KMeansModel) -> Column:
    """The k centres as one literal array column, small enough to ship inside the plan."""
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in model.clusterCenters()])


def kmeans_assign(df: DataFrame, model: KMeansModel, features: str = "features") -> DataFrame:
    """Nearest centre by Euclidean distance (ties to the lower index) and the distance to it.

    The k centres travel with the plan as a literal, so assignment is a map-only step.
    """
    centres = centres_literal(model)
    dists = F.transform(centres, lambda c: squared_distance(F.col(features), c))
    nearest = F.array_min(dists)
    cluster = (F.array_position(dists, nearest) - 1).cast("int")
    return df.withColumn("cluster", cluster).withColumn("distance", F.sqrt(nearest))


def silhouette(df: DataFrame, features: str = "features", cluster: str = "cluster") -> float:
    """Mean silhouette under squared Euclidean distance (one-row clusters score 0).

    The evaluator passes over the rows twice, so they are cached for it, then released.
    """
    data = df.select(to_ml_vector(F.col(features)).alias("__v"), F.col(cluster).cast("double").alias("__c")).persist()
    evaluator = ClusteringEvaluator(featuresCol="__v", predictionCol="__c", metricName="silhouette",
                                    distanceMeasure="squaredEuclidean")
    try:
        return evaluator.evaluate(data)
    finally:
        data.unpersist()
