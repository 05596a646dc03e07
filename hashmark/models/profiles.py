"""Player-season similarity search and clustering based on usage statistics."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hashmark.functions.numbers import zero_if_null
from hashmark.models.learning import infinities_to_null
from hashmark.operators.neighbours import nearest_neighbours
from hashmark.session import run_concurrently
from hashmark.storage import materialize

log = logging.getLogger(__name__)

PROFILE_KEY = ("player_id", "season")
MEASURE_COLUMNS = (
    "passing_yards",
    "rushing_yards",
    "receiving_yards",
    "carries",
    "receptions",
    "total_touchdowns",
)
SCORE_COLUMNS = tuple(f"{name}_score" for name in MEASURE_COLUMNS)
# A single k-means run often converges to a poor local optimum.
NUM_KMEANS_RUNS = 4


def season_profiles(facts: DataFrame, min_rows: int = 4) -> DataFrame:
    """Return the means of ``MEASURE_COLUMNS`` per player-season, with their z-scores in ``SCORE_COLUMNS``."""
    means = materialize(
        infinities_to_null(facts)
        .groupBy(*PROFILE_KEY)
        .agg(
            F.count("*").alias("fact_rows"),
            *(
                F.avg(zero_if_null(f"{name}_avg")).alias(name)
                for name in MEASURE_COLUMNS
            ),
        )
        .filter(F.col("fact_rows") >= min_rows),
        "profiles",
    )
    scaling_stats = means.selectExpr(
        *(
            f"struct(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), NULL))"
            for name in MEASURE_COLUMNS
        )
    ).first()
    return means.withColumns(
        {
            score_col: (F.col(measure_col) - mean) / stddev if stddev else F.lit(0.0)
            for measure_col, score_col, (mean, stddev) in zip(
                MEASURE_COLUMNS, SCORE_COLUMNS, scaling_stats
            )
        }
    )


def similar_seasons(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Return each profile's exact ``k`` nearest neighbours among other players' seasons."""
    return nearest_neighbours(profiles, PROFILE_KEY, SCORE_COLUMNS, k)


def archetypes(profiles: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Group profiles into ``k`` clusters with k-means, or one per distinct profile if there are fewer."""
    centroids = _fit_centroids(profiles, k, seed)
    while True:
        assigned = _assign_nearest_centroid(profiles, centroids)
        clusters = _summarize_clusters(assigned).collect()
        farthest = max((cluster.farthest for cluster in clusters), default=None)
        if not clusters or (
            len(clusters) == len(centroids) and (len(clusters) == k or not farthest.gap)
        ):
            break
        # k-means can produce empty clusters. Reinitialise one with the profile farthest from its centroid.
        centroids = [centroids[cluster.archetype] for cluster in clusters]
        if len(centroids) < k and farthest.gap:
            centroids.append(farthest.scores)

    for cluster in clusters:
        means = ", ".join(f"{name} {cluster[name]:.1f}" for name in MEASURE_COLUMNS)
        log.info(
            "archetype %d: %d profiles; %s", cluster.archetype, cluster.profiles, means
        )
    distances_sql = _squared_distances_sql(
        [cluster.mean_scores for cluster in clusters] or centroids
    )
    return assigned.selectExpr(
        *PROFILE_KEY, "archetype", f"sqrt({distances_sql}[archetype]) AS distance"
    )


def _fit_centroids(profiles: DataFrame, k: int, seed: int) -> list[Sequence[float]]:
    if profiles.isEmpty():
        return [[0.0] * len(SCORE_COLUMNS)]
    vectors = profiles.select(
        array_to_vector(F.array(*SCORE_COLUMNS)).alias("features")
    )
    estimators = [
        KMeans(k=k, seed=seed + run, tol=1e-2) for run in range(NUM_KMEANS_RUNS)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    return profiles.selectExpr(
        "*", f"{_squared_distances_sql(centroids)} AS gaps"
    ).selectExpr(
        "*", "CAST(array_position(gaps, array_min(gaps)) - 1 AS int) AS archetype"
    )


def _summarize_clusters(assigned: DataFrame) -> DataFrame:
    return (
        assigned.groupBy("archetype")
        .agg(
            F.count("*").alias("profiles"),
            *(F.avg(name).alias(name) for name in MEASURE_COLUMNS),
            F.array(*(F.avg(name) for name in SCORE_COLUMNS)).alias("mean_scores"),
            F.max(
                F.struct(
                    F.array_min("gaps").alias("gap"),
                    F.array(*SCORE_COLUMNS).alias("scores"),
                )
            ).alias("farthest"),
        )
        .orderBy("archetype")
    )


def _squared_distances_sql(centroids: Sequence[Sequence[float]]) -> str:
    def squared_distance_to(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(SCORE_COLUMNS, centroid)
        )

    return f"array({', '.join(map(squared_distance_to, centroids))})"
