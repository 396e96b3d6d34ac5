"""Clustering of stacks by observed cargo mix, to compare actual usage with the yard's zoning."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardflow.entities.visits import with_cargo_flags
from yardflow.functions.text import normalize_code_or_null
from yardflow.session import run_concurrently
from yardflow.sources.extracts import Extracts
from yardflow.sources.scratch import materialize

SHARE_FLAG_COLUMNS = {
    "reefer_share": "is_r",
    "oog_share": "is_o",
    "dangerous_share": "is_d",
}


def compute_cargo_shares(extracts: Extracts) -> DataFrame:
    """Compute each stack's distinct visit count and the fraction of those visits in each cargo list."""
    stack_visits = (
        extracts.item_location.select(
            "item_key", normalize_code_or_null("stack").alias("stack")
        )
        .dropna()
        .distinct()
    )
    return (
        with_cargo_flags(stack_visits, extracts)
        .groupBy("stack")
        .agg(
            F.count("*").alias("visits"),
            *(
                F.avg(flag_col).alias(name)
                for name, flag_col in SHARE_FLAG_COLUMNS.items()
            ),
        )
    )


def _score_clustering(model: KMeansModel) -> tuple[int, float]:
    """Rank a model by most non-empty clusters, then by lowest sum of squared distances."""
    return sum(size > 0 for size in model.summary.clusterSizes), -round(
        model.summary.trainingCost, 9
    )


def cluster_stacks(
    shares: DataFrame, num_clusters: int = 4, num_restarts: int = 8
) -> DataFrame:
    """Add a `cluster_id` using k-means on the unscaled shares, keeping the best of `num_restarts` runs.

    Fitting on sorted distinct points, weighted by stack count, is deterministic and assigns identical
    points to the same cluster. With at most `num_clusters` distinct points, each gets its own cluster.
    """
    stacks = materialize(shares)
    point = F.array(*SHARE_FLAG_COLUMNS)
    features = array_to_vector(point).alias("features")
    points = materialize(
        stacks.groupBy(*SHARE_FLAG_COLUMNS).count().orderBy(*SHARE_FLAG_COLUMNS)
    )
    sample_points = sorted(
        row[0] for row in points.select(point).take(num_clusters + 1)
    )
    if len(sample_points) <= num_clusters:
        cluster_id = (
            F.array_position(F.lit(sample_points).cast("array<array<double>>"), point)
            - 1
        )
        return stacks.withColumn("cluster_id", cluster_id.cast("int"))

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=num_clusters,
            initSteps=num_clusters,
            seed=seed,
            weightCol="count",
            predictionCol="cluster_id",
        )
        return k_means.fit(points.select(features, "count"))

    best_model = max(
        run_concurrently(shares.sparkSession, fit, range(num_restarts)),
        key=_score_clustering,
    )
    return best_model.transform(stacks.select("*", features)).drop("features")
