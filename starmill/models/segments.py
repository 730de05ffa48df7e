"""K-means segmentation of businesses by their hourly check-in distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, expr, lit

from starmill.plans.scope import explode_checkins
from starmill.runtime import materialize, run_with_metrics
from starmill.sinks.warehouse import Warehouse
from starmill.sources.tables import read_table_repartitioned

HOURS = range(24)
MIN_TASKS = 8
PROFILES_PER_TASK = 100_000


def build_hourly_profiles(checkins: DataFrame, min_checkins: int) -> DataFrame:
    """Return `n_checkins` and `profile` (check-in share by hour) per business with at least `min_checkins`."""
    hourly_shares = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in HOURS)
    return (
        explode_checkins(checkins)
        .selectExpr("business_id", "minute DIV 60 AS hour")
        .groupBy("business_id")
        .agg(count("*").alias("n_checkins"), expr(f"array({hourly_shares}) AS profile"))
        .where(col("n_checkins") >= min_checkins)
    )


def assign_segments(profiles: DataFrame, segments: int, seed: int) -> DataFrame:
    """Cluster the profiles and add `segment`, numbered from 1 in order of peak hour."""
    profiles, metrics = run_with_metrics(profiles, materialize, rows=count("*"))
    if not metrics["rows"]:
        return profiles.withColumn("segment", lit(1))

    # Initialization samples each partition in order, so partitioning and row order must be deterministic.
    n_partitions = MIN_TASKS + metrics["rows"] // PROFILES_PER_TASK
    features = profiles.withColumn("features", array_to_vector("profile"))
    partitioned = features.repartition(
        n_partitions, "business_id"
    ).sortWithinPartitions("business_id")
    # The default block solver fails if there are fewer distinct profiles than segments.
    model = KMeans(
        k=segments, seed=seed, tol=1e-3, solver="row", predictionCol="cluster"
    ).fit(partitioned)

    centroids = model.clusterCenters()
    clusters_by_peak = sorted(
        range(len(centroids)),
        key=lambda i: (centroids[i].argmax(), tuple(centroids[i])),
    )
    segment = array_position(lit(clusters_by_peak), col("cluster")).cast("int")
    return model.transform(features).select(*profiles.columns, segment.alias("segment"))


def checkin_profile_segments(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    segments: int = 6,
    min_checkins: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Segment businesses by hourly check-in profile and write each segment's mean profile to `checkin_segments`."""
    warehouse = warehouse or Warehouse.scratch(spark)
    assignments = assign_segments(
        build_hourly_profiles(
            read_table_repartitioned(spark, data_dir, "checkins"), min_checkins
        ),
        segments,
        seed,
    )
    mean_profile = expr(
        "array("
        + ", ".join(f"avg(profile[{hour}])" for hour in HOURS)
        + ") AS mean_profile"
    )
    dimension = assignments.groupBy("segment").agg(
        count("*").alias("n_businesses"), mean_profile
    )
    warehouse.replace("checkin_segments", dimension)
    return assignments.drop("profile")
