"""Cluster geographic units by their category shares to find comparable units."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubeyard.model import LEADING_CATEGORIES
from cubeyard.plans.staging import run_concurrently, stage_to_disk


def build_unit_profiles(
    cells: DataFrame, components: Sequence[tuple[str | None, ...]]
) -> DataFrame:
    """Compute each unit's ``total`` over ``components`` and its ``profile`` of component shares.

    Each component is a category triple. ``cells`` must cover a single cube, level, period and
    variable. Units with a missing or negative component, or a total of 0, are dropped.
    """
    category_triple = F.array(*LEADING_CATEGORIES)
    component_values = [
        F.max(
            F.when(
                category_triple == F.lit(list(component)).cast("array<string>"),
                F.col("value"),
            )
        )
        for component in components
    ]
    return (
        cells.filter("cell_value >= 0")
        .withColumn("value", F.col("cell_value").cast("double"))
        .groupBy("geo_code")
        .agg(F.array(*component_values).alias("parts"))
        .withColumn("total", F.expr("reduce(parts, 0D, (total, part) -> total + part)"))
        .filter("total > 0")
        .selectExpr(
            "geo_code", "total", "transform(parts, part -> part / total) AS profile"
        )
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int, n_init: int = 3
) -> DataFrame:
    """Cluster profiles with k-means, replacing ``profile`` with a 0-based ``cluster_no``.

    k-means can converge to a poor local optimum, so it is run with ``n_init`` different seeds
    and the model with the lowest training cost is used.
    """
    staged = stage_to_disk(profiles, "profiles")
    if staged.isEmpty():
        return staged.selectExpr("* EXCEPT (profile)", "0 AS cluster_no")
    features = staged.withColumn("profile", array_to_vector("profile"))
    # Unlike the block solver, the row solver handles fewer distinct profiles than clusters.
    kmeans = KMeans(
        featuresCol="profile",
        predictionCol="cluster_no",
        k=n_clusters,
        maxIter=100,
        solver="row",
    )
    fit_tasks = [
        partial(kmeans.copy({kmeans.seed: seed}).fit, features)
        for seed in range(n_init)
    ]
    models = run_concurrently(profiles.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return best_model.transform(features).drop("profile")
