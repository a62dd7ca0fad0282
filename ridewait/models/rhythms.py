"""Cluster zones by their hourly demand profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewait.functions.times import HOURS_PER_DAY, hour_of_day
from ridewait.session import materialize

_MAX_ITERATIONS = 100
_MAX_STARTS = 20


def compute_hourly_profiles(rides: DataFrame, min_rides: int = 5) -> DataFrame:
    """Compute each zone's ``rhythm`` (its share of rides per pickup hour) and ``peak_hour``."""
    hourly_df = rides.groupBy("zone", hour_of_day("pickup_ts").alias("hour")).count()
    zones_df = hourly_df.groupBy("zone").agg(
        F.sum("count").alias("ride_count"),
        F.min_by("hour", F.struct(-F.col("count"), "hour")).alias("peak_hour"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("by_hour"),
    )
    hourly_profile = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)),
        lambda hour: F.zeroifnull(F.try_element_at("by_hour", hour))
        / F.col("ride_count"),
    )
    eligible_df = zones_df.where(F.col("ride_count") >= min_rides)
    return eligible_df.withColumn("rhythm", hourly_profile).drop("by_hour")


def cluster_hourly_profiles(profiles_df: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Replace ``rhythm`` with ``cluster_id``, the lowest zone id in the zone's k-means cluster.

    No cluster is empty. With at most ``num_clusters`` distinct profiles, each gets its own cluster.
    """
    profiles_df = materialize(profiles_df)
    if profiles_df.select("rhythm").distinct().count() > num_clusters:
        clustered_df = _run_k_means(profiles_df, num_clusters)
    else:
        clustered_df = profiles_df.withColumn("cluster", F.col("rhythm"))
    min_zone_id = F.min("zone").over(Window.partitionBy("cluster"))
    return clustered_df.withColumn("cluster_id", min_zone_id).drop("rhythm", "cluster")


def _run_k_means(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    profiles_df = profiles_df.withColumn("rhythm", array_to_vector(F.col("rhythm")))
    # One row per zone fits in a single partition. Sorting makes the clustering deterministic.
    sorted_df = profiles_df.coalesce(1).sortWithinPartitions("zone")
    k_means = KMeans(k=num_clusters, featuresCol="rhythm", predictionCol="cluster")
    for seed in range(_MAX_STARTS):
        model = k_means.setParams(seed=seed, maxIter=_MAX_ITERATIONS, tol=0.0).fit(
            sorted_df
        )
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == num_clusters and all(cluster_sizes):
            return model.transform(profiles_df)
    raise RuntimeError(f"k-means left a cluster empty in each of {_MAX_STARTS} starts")
