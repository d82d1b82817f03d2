"""Cluster coins by their price returns."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rankdrift.functions.statistics import has_variation
from rankdrift.plans import charts
from rankdrift.runtime import checkpoint


def coin_return_clusters(
    spark: SparkSession,
    data_dir: str,
    num_clusters: int = 5,
    last_day: date = charts.STUDY_END,
    days: int = charts.PROFILE_DAYS,
) -> DataFrame:
    """Cluster all coins with k-means on their standardized returns, regardless of category."""
    profiles = charts.build_return_profiles(
        charts.read_all_charts(spark, data_dir), last_day, days
    )
    profiles = checkpoint(profiles.select("coin_id", "profile"))
    # Spark's k-means fails with fewer than two distinct points.
    if profiles.agg(has_variation("profile")).first()[0]:
        points = profiles.withColumn("features", array_to_vector("profile"))
        clustered = (
            KMeans(k=num_clusters, maxIter=50, tol=0.005, seed=1)
            .fit(points)
            .transform(points)
        )
    else:
        clustered = profiles.withColumn("prediction", lit(0))
    return clustered.select(
        "coin_id", col("prediction").cast("bigint").alias("cluster")
    )
