"""K-means clustering of schools by facilities and size."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.census import CURRENT_YEAR, FLAGS, SCHOOL, SCHOOL_YEAR, YEAR
from boletim.plans import job
from boletim.schools import enrolments, has_facility, aggregate_school_years
from boletim.session import run_concurrently, materialize
from boletim.sources.tables import read_tables

# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2, 3)


@job
def school_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the current year's schools into six profiles by facilities and size."""
    return cluster_schools(**read_tables(spark, data_dir, "escola", "matricula"))


def cluster_schools(
    escola: DataFrame, matricula: DataFrame, year: int = CURRENT_YEAR, k: int = 6
) -> DataFrame:
    """Return each school's cluster and its squared distance to the mean of that cluster's members.

    The features are the six facility flags as 0 or 1, and log10(1 + enrolment).
    """
    features = [*FLAGS, "log_size"]
    schools = materialize(
        aggregate_school_years(
            escola, **{flag: has_facility(flag).cast("double") for flag in FLAGS}
        )
        .join(enrolments(matricula), SCHOOL_YEAR, "left")
        .filter(F.col(YEAR) == str(year))
        .withColumn("log_size", F.log10(1 + F.greatest("enrolment", F.lit(0))))
    ).withColumn("features", array_to_vector(F.array(*features)))

    if len(schools.select(features).distinct().take(2)) < 2:
        assigned = schools.withColumn("cluster_id", F.lit(0))
    else:
        estimators = [
            KMeans(k=k, seed=seed, predictionCol="cluster_id") for seed in SEEDS
        ]
        models = run_concurrently(
            schools.sparkSession, lambda est: est.fit(schools), estimators
        )
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            schools
        )

    # One row per cluster, so it is safe to broadcast.
    centroids = assigned.groupBy("cluster_id").agg(
        *(F.avg(f).alias(f"mean_{f}") for f in features)
    )
    squared_distance = F.expr(" + ".join(f"pow({f} - mean_{f}, 2)" for f in features))
    return assigned.join(F.broadcast(centroids), "cluster_id").select(
        SCHOOL, "log_size", "cluster_id", squared_distance.alias("squared_distance")
    )
