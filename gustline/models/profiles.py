"""Clustering of turbines' daily power profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.operators.skew import SizeAwareLookup
from gustline.schema import HOURLY, TURBINE_DAY
from gustline.scratch import materialize
from gustline.sources.warehouse import Table, Warehouse

MEAN_PROFILES = Table(
    "model_daily_profiles",
    "Per cluster of turbine days: their number, and their mean power by hour as a share of peak.",
    by_date=False,
)
HOURS = 24


def daily_profiles(hourly_df: DataFrame) -> DataFrame:
    """Return the 24 peak-normalised hourly means of each complete turbine day with any output."""
    daily_df = hourly_df.groupBy(
        *HOURLY.keys, F.to_date("hour_start").alias("date")
    ).agg(
        F.sort_array(F.collect_list(F.struct("hour_start", "avg_power"))).alias(
            "hours"
        ),
        F.max("avg_power").alias("peak"),
    )
    complete_df = daily_df.filter((F.size("hours") == HOURS) & (F.col("peak") > 0))
    profile = F.transform("hours.avg_power", lambda power: power / F.col("peak"))
    return complete_df.select(*TURBINE_DAY, profile.alias("profile"))


def cluster_days(
    warehouse: Warehouse, hourly_df: DataFrame, num_clusters: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster the daily profiles with k-means and publish each cluster's centroid.

    Returns each day's `cluster_no` and `distance` from its centroid. A large distance indicates a
    day that matches no typical profile.
    """
    profiles_df = materialize(daily_profiles(hourly_df))
    if profiles_df.isEmpty():
        clustered_df = profiles_df.withColumn("cluster_no", F.lit(0))
    else:
        features_df = profiles_df.withColumn(
            "features", array_to_vector(F.col("profile"))
        )
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster_no"
        )
        clustered_df = kmeans.fit(features_df).transform(features_df)

    mean_profile = F.array(*[F.avg(F.col("profile")[hour]) for hour in range(HOURS)])
    centroids_df = clustered_df.groupBy("cluster_no").agg(
        F.count("*").alias("day_count"), mean_profile.alias("mean_profile")
    )
    published_df = warehouse.replace(MEAN_PROFILES, centroids_df)
    joined_df = SizeAwareLookup(published_df, ["cluster_no"]).join(clustered_df)
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return joined_df.select(*TURBINE_DAY, "cluster_no", distance.alias("distance"))
