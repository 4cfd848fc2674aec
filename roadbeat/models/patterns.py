"""Cluster roads by their weekday traffic profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadbeat.analytics.speeds import DAY_PART_COLUMNS
from roadbeat.models.fitting import SEED, feature_vector
from roadbeat.sources.storage import stage, write_table


def cluster_day_shapes(
    profiles_df: DataFrame, centroids_path: str, num_clusters: int = 4
) -> DataFrame:
    """Add a k-means ``cluster_no`` to each point's daily profile, and save each cluster's centroid and size.

    There are fewer than ``num_clusters`` clusters only if there are fewer distinct profiles.
    """
    profiles_df = stage(profiles_df, "day-shapes")
    features = feature_vector(*DAY_PART_COLUMNS)
    if profiles_df.isEmpty():
        clustered_df = profiles_df.withColumn("cluster_no", F.lit(0))
    else:
        distinct_df = (
            profiles_df.groupBy(*DAY_PART_COLUMNS)
            .agg(F.count("*").alias("points"))
            .select(features, "points")
        )
        # The default solver fails when there are fewer distinct rows than clusters.
        k_means = KMeans(
            k=num_clusters,
            seed=SEED,
            weightCol="points",
            predictionCol="cluster_no",
            solver="row",
        )
        clustered_df = (
            k_means.fit(distinct_df)
            .transform(profiles_df.select("*", features))
            .drop("features")
        )
    centroids_df = clustered_df.groupBy("cluster_no").agg(
        F.count("*").alias("points"),
        *(F.avg(day_part).alias(day_part) for day_part in DAY_PART_COLUMNS),
    )
    write_table(centroids_df, centroids_path)
    return clustered_df
