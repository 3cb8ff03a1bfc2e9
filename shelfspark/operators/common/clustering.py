"""Per-group k-means clustering, with all groups processed in the same Spark jobs.

Points are sparse maps from feature name to value, where missing features are 0. Centroids have one
row per group, cluster and feature, so a group can have any number of points and features.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    map_concat,
    struct,
)

from shelfspark.scratch import (
    broadcast_if_small,
    materialize_as_table,
    materialize_with_metrics,
    estimate_size_bytes,
)

# Zero-valued feature added to every point. It provides the cluster's member count, and ensures
# that a point joins to every centroid in its group even if they share no other feature.
_BIAS_FEATURE = ""


def refine_clusters(
    points: DataFrame, group_col: str, min_gain: float = 0.005
) -> DataFrame:
    """Refine the ``cluster`` of each ``point`` within its group using Lloyd's algorithm.

    Args:
        points: stored or materialized rows with a unique ``point_id`` and an initial assignment.
        min_gain: stop once the relative gain in the explained sum of squares is at most this
            value. The sum is bounded, so no iteration limit is needed.
    """
    weight = col("weight")
    # Round so that nondeterministic floating-point summation error cannot break ties.
    distance = F.round(F.max("squared_length") - 2 * F.sum(col("value") * weight), 9)
    assignments, previous_explained_ss = points, 0.0
    while True:
        centroids = cluster_centres(assignments, group_col)
        centroids, metrics = materialize_with_metrics(
            centroids,
            materialize_as_table,
            size=estimate_size_bytes(centroids),
            explained=coalesce(F.sum(col("members") * weight * weight), lit(0.0)),
        )
        if metrics["explained"] <= previous_explained_ss * (1 + min_gain):
            return assignments
        previous_explained_ss = metrics["explained"]
        nearest = (
            _explode_features(points, group_col, "point_id")
            .join(
                broadcast_if_small(centroids, metrics["size"]), [group_col, "feature"]
            )
            .groupBy("point_id", "cluster")
            .agg(distance.alias("distance"))
            .groupBy("point_id")
            .agg(F.min(struct("distance", "cluster"))["cluster"].alias("cluster"))
        )
        assignments = points.drop("cluster").join(nearest, "point_id")


def cluster_centres(assignments: DataFrame, group_col: str) -> DataFrame:
    """Compute each cluster's mean ``weight`` per ``feature`` and its number of ``members``."""
    cluster_window = Window.partitionBy(group_col, "cluster")
    return (
        _explode_features(assignments, group_col, "cluster")
        .groupBy(group_col, "cluster", "feature")
        .agg(F.sum("value").alias("weight"), count("*").alias("members"))
        .withColumn("members", F.max("members").over(cluster_window))
        .withColumn("weight", col("weight") / col("members"))
        .withColumn("squared_length", F.sum(col("weight") ** 2).over(cluster_window))
    )


def _explode_features(points: DataFrame, *columns: str) -> DataFrame:
    features = map_concat("point", create_map(lit(_BIAS_FEATURE), lit(0.0)))
    return points.select(*columns, explode(features).alias("feature", "value"))
