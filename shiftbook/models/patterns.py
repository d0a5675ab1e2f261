"""K-means clustering of employees by arrival pattern."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.functions.dates import is_weekend
from shiftbook.operators.stays import with_arrival
from shiftbook.schemas import EMPLOYEE_DAY_KEY
from shiftbook.session import run_concurrently
from shiftbook.sources.inputs import read_input
from shiftbook.sources.scratch import materialize, materialize_with_count

SHARE_COLUMNS = ("morning_share", "afternoon_share", "night_share", "weekend_share")
MIN_ARRIVALS = 10

_MORNING = (4 * 60, 12 * 60 - 1)
_AFTERNOON = (12 * 60, 20 * 60 - 1)
_KMEANS_RESTARTS = 4


def cluster_work_patterns(
    spark: SparkSession, data_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster employees by observed arrivals: mornings, rotating shifts, nights or weekends.

    Clusters are numbered in descending order of morning share.
    """
    shares = compute_arrival_shares(read_input(spark, data_dir, "stored_attendance"))
    profiles, employee_count = materialize_with_count(shares, "profiles", F.lit(True))
    if not employee_count:
        return profiles.withColumn("cluster", F.lit(1))
    return profiles.withColumn(
        "cluster", nearest_centroid(fit_kmeans_centroids(profiles, clusters))
    )


def compute_arrival_shares(attendance: DataFrame) -> DataFrame:
    """Compute `SHARE_COLUMNS` for each employee with at least `MIN_ARRIVALS` arrivals."""
    is_morning = F.col("came").between(*_MORNING)
    is_afternoon = F.col("came").between(*_AFTERNOON)
    conditions = (is_morning, is_afternoon, ~is_morning & ~is_afternoon, is_weekend())
    arrival_count = F.count("*")
    return (
        with_arrival(attendance)
        .groupBy(*EMPLOYEE_DAY_KEY)
        .agg(F.min("came").alias("came"))
        .groupBy("employee_id")
        .agg(
            arrival_count.alias("arrivals"),
            *(
                (F.count_if(cond) / arrival_count).alias(name)
                for name, cond in zip(SHARE_COLUMNS, conditions)
            ),
        )
        .filter(F.col("arrivals") >= MIN_ARRIVALS)
        .drop("arrivals")
    )


def fit_kmeans_centroids(profiles: DataFrame, clusters: int) -> list[list[float]]:
    """Return the centroids of the best k-means run. Identical profiles form one weighted point."""
    weighted = materialize(
        profiles.groupBy(*SHARE_COLUMNS).agg(F.count("*").alias("weight")), "points"
    )
    points = weighted.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    estimators = [
        KMeans(k=clusters, seed=seed, weightCol="weight")
        for seed in range(_KMEANS_RESTARTS)
    ]
    models = run_concurrently(
        points.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        (centre.tolist() for centre in best_model.clusterCenters()), reverse=True
    )


def nearest_centroid(centres: Sequence[Sequence[float]]) -> Column:
    """Return the 1-based index of the centroid nearest to each profile."""
    distances = F.array(
        *(
            sum(
                (F.col(name) - coord) ** 2 for name, coord in zip(SHARE_COLUMNS, centre)
            )
            for centre in centres
        )
    )
    return F.array_position(distances, F.array_min(distances)).cast("int")
