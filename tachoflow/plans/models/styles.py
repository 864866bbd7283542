"""Identify driving styles by k-means clustering of vehicle speed profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from tachoflow.session import run_concurrently, materialize
from tachoflow.sources.tables import SILVER_READINGS

FEATURES = ["mean_speed", "speed_stddev", "crawl_share"]

# k-means can converge to a poor local optimum, so try several seeds and keep the lowest-cost model.
SEEDS = range(8)
VEHICLES_PER_PARTITION = 100_000


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles with at least 20 readings into four driving styles by speed profile."""
    return cluster_styles(build_speed_profiles(SILVER_READINGS.read(spark, data_dir)))


def build_speed_profiles(silver: DataFrame, min_readings: int = 20) -> DataFrame:
    """Compute the mean and population standard deviation of speed, and the share of low-speed readings, per vehicle.

    Speeds are integers, so their sums are exact and the profile is independent of row order.
    """
    speed = col("speed_kmph")
    mean = avg(speed)
    variance = greatest(avg(speed * speed) - mean * mean, lit(0.0))
    profiles = silver.groupBy("vehicle_id").agg(
        count("*").alias("readings"),
        mean.alias("mean_speed"),
        sqrt(variance).alias("speed_stddev"),
        (count_if(~col("is_vehicle_moving")) / count("*")).alias("crawl_share"),
    )
    return profiles.where(col("readings") >= min_readings).drop("readings")


def cluster_styles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Assign each profile a deterministic `cluster_id`, numbered by ascending centroid speed."""
    profiles = materialize(profiles)
    vehicle_count = profiles.count()
    if vehicle_count == 0:
        return profiles.withColumn("cluster_id", lit(0))
    # Seeded sampling depends on partitioning and row order, so both must be determined by the data alone.
    train_df = materialize(
        profiles.withColumn(
            "features", array_to_vector(array(*_standardize_features(profiles)))
        )
        .repartition(vehicle_count // VEHICLES_PER_PARTITION + 1, "vehicle_id")
        .sortWithinPartitions("vehicle_id")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer points than clusters.
        return KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, solver="row"
        ).fit(train_df)

    models = run_concurrently(profiles.sparkSession, fit_kmeans, SEEDS)
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(train_df).select(
        *profiles.columns, cluster_ids[col("prediction")].alias("cluster_id")
    )


def _standardize_features(profiles: DataFrame) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    feature_stats = profiles.agg(
        *[struct(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    # Round off floating-point noise that depends on summation order.
    scaling_params = [
        (round(mean, 9), round(stddev, 9)) for mean, stddev in feature_stats
    ]
    return [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, scaling_params, strict=True)
    ]
