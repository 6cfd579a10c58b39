"""Cluster accounts by product usage."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterlight.functions.numbers import mean, safe_divide
from quarterlight.models.fitting import FitResult, compute_feature_scales, repeatable
from quarterlight.sources.workspace import materialize

_FEATURE_COLUMNS = ("sessions_per_user", "tickets_per_user", "avg_satisfaction")
_ACCOUNTS_PER_TASK = 200_000


def _nearest_centroid(features: list[Column], centroids: list[list[float]]) -> Column:
    distances = F.array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")


def cluster_account_health(
    usage: DataFrame, num_clusters: int = 5, seed: int = 1
) -> FitResult:
    """Run k-means on engagement, support load and satisfaction; cluster 1 is least satisfied."""
    accounts = materialize(
        usage.filter(F.col("active_users") > 0)
        .dropna(subset=["weekly_sessions", "support_tickets", "satisfaction_score"])
        .groupBy("account_id")
        .agg(
            safe_divide(F.sum("weekly_sessions"), F.sum("active_users")).alias(
                "sessions_per_user"
            ),
            safe_divide(F.sum("support_tickets"), F.sum("active_users")).alias(
                "tickets_per_user"
            ),
            mean("satisfaction_score").alias("avg_satisfaction"),
        )
    )
    account_count, scales = compute_feature_scales(accounts, _FEATURE_COLUMNS)
    cluster = F.lit(1)
    if scales:
        features = [scale.standardize(name) for name, scale in scales.items()]
        # Seeded initialization samples by position, so partitions and order must be deterministic.
        train_df = (
            accounts.repartition(
                math.ceil(account_count / _ACCOUNTS_PER_TASK), "account_id"
            )
            .sortWithinPartitions("account_id")
            .select(array_to_vector(F.array(*features)).alias("features"))
        )
        # The block solver fails with fewer distinct points than clusters. The extra
        # initialization steps allow for outliers, each of which can consume a whole step.
        kmeans = KMeans(
            k=num_clusters, seed=seed, initSteps=5, maxIter=60, tol=0.002, solver="row"
        )
        model = kmeans.fit(train_df)
        centroids = [
            list(map(repeatable, centroid)) for centroid in model.clusterCenters()
        ]
        cluster = _nearest_centroid(
            features, sorted(centroids, key=lambda centroid: centroid[::-1])
        )

    clustered = accounts.withColumn("cluster_no", cluster)
    profiles = clustered.groupBy("cluster_no").agg(
        F.count("*").alias("accounts"),
        *(F.avg(name).alias(name) for name in _FEATURE_COLUMNS),
    )
    report = {
        f"cluster_{profile.cluster_no}_{name}": profile[name]
        for profile in sorted(profiles.take(num_clusters))
        for name in ("accounts", *_FEATURE_COLUMNS)
    }
    return FitResult(clustered, {"accounts": account_count, **report})
