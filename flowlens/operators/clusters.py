"""Grouping rows by nearness of their feature lists (k-means over all rows)."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Features closer than this are the same point.
SAME = 1e-9


def nearest(features: Column, centers: np.ndarray, means: np.ndarray) -> Column:
    """``struct<cluster, distance>``: the number of the nearest center, and the distance
    to the mean of that number. Null features have neither."""

    @F.pandas_udf("cluster int, distance double")
    def find(features: pd.Series) -> pd.DataFrame:
        clusters, distances = pd.array([None] * len(features), "Int32"), pd.array([None] * len(features), "Float64")
        known = features.notna().to_numpy()
        if known.any():
            points = np.stack(features[known].to_list())
            number = np.stack([((points - c) ** 2).sum(axis=1) for c in centers]).argmin(axis=0)
            clusters[known], distances[known] = number, np.linalg.norm(points - means[number], axis=1)
        return pd.DataFrame({"cluster": clusters, "distance": distances})

    return find(features)


def with_clusters(rows: DataFrame, features: str, size: int, k: int, tolerance: float) -> DataFrame:
    """Adds ``cluster`` and ``distance``, that to the cluster's mean, to ``rows``.

    ``features`` holds lists of ``size`` numbers; rows where it is null join no cluster.
    There are ``k`` clusters, none empty, or one for each different point if there are
    fewer. No other cluster's mean is nearer to a row by more than ``tolerance``.

    ``rows`` are read several times, so they should come from a stored table. Only means
    and counts of clusters reach the driver.
    """
    points = rows.where(F.col(features).isNotNull()).select(features)
    if points.isEmpty():
        return rows.select("*", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    vectors = points.select(array_to_vector(features).alias("features"))
    model = KMeans(k=k, maxIter=100, tol=tolerance / 8, seed=1).fit(vectors)
    centers = np.array(model.clusterCenters())
    while True:
        placed = points.select(features, nearest(F.col(features), centers, centers).alias("near"))
        averages = F.array(*[F.avg(F.col(features)[i]) for i in range(size)])
        found = placed.groupBy("near.cluster").agg(averages.alias("mean"), F.max("near.distance").alias("farthest")).orderBy("cluster").collect()
        means = np.array([r["mean"] for r in found])
        if len(found) < k and max(r["farthest"] for r in found) > SAME:
            # A cluster is missing or empty: the row that fits worst starts a new one.
            worst = placed.orderBy(F.desc("near.distance")).first()[features]
            centers = np.vstack([means, worst])
        elif len(found) == len(centers) and np.linalg.norm(means - centers, axis=1).max() <= tolerance / 2:
            # Means this close to the centers change no distance by more than half of it.
            near = nearest(F.col(features), centers, means)
            return rows.withColumn("_near", near).select(*rows.columns, "_near.cluster", "_near.distance")
        else:
            centers = means
