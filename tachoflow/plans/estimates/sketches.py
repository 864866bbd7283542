"""Approximate distinct counts, quantiles and heavy hitters with known error bounds.

Each input partition produces one sketch per period it contains. On a large table that is too many for one
task to merge, so they are merged in two stages: first within salt buckets, then across them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tachoflow.functions.time import DAY, HOUR, floor_time, utc_day
from tachoflow.session import new_workspace
from tachoflow.sinks.snapshot import SnapshotTable
from tachoflow.sources.tables import BRONZE_READINGS, SILVER_READINGS

# 2**15 HyperLogLog registers: at most 32 KB per sketch, with a standard error of 0.6 percent.
HLL_BITS = 15

# KLL sketch size. Gives a rank error below 0.15 percentage points with 99 percent confidence.
KLL_SIZE = 2048

# Tracking this many ids keeps the count error below 0.05 percent of the total row count.
MAX_TRACKED_IDS = 6000

MERGE_SALT_BUCKETS = 256


def active_vehicles_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct vehicles reporting per hour, per day and overall.

    Silver is scanned once to persist hourly sketches. Daily and overall estimates use only those sketches.
    """
    base_dir = work_dir or new_workspace(spark, "sketches")
    sketches = build_hourly_sketches(SILVER_READINGS.read(spark, data_dir))
    table = SnapshotTable(
        spark, f"{base_dir}/vehicle_sketches", sketches.schema, by="hour_start"
    )
    table.replace_periods(sketches)
    return estimate_distinct_vehicles(table.read())


def build_hourly_sketches(silver: DataFrame) -> DataFrame:
    """Return the exact `reading_count` and a mergeable HLL sketch of `vehicles` for each UTC hour."""
    # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
    vehicle_sketch = hll_sketch_agg(xxhash64("vehicle_id"), HLL_BITS)
    return (
        _group_with_salt(silver, floor_time("event_time", HOUR).alias("hour_start"))
        .agg(count("*").alias("rows"), vehicle_sketch.alias("vehicles"))
        .groupBy("hour_start")
        .agg(
            F.sum("rows").alias("reading_count"),
            hll_union_agg("vehicles").alias("vehicles"),
        )
    )


def estimate_distinct_vehicles(sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches to the `hour`, `day` and `all` grains. The `all` period starts on the first day."""
    hourly = sketches.withColumns(
        {"hour": col("hour_start"), "day": floor_time("hour_start", DAY)}
    )
    periods = hourly.rollup("day", "hour").agg(
        when(col("day").isNull(), "all")
        .when(col("hour").isNull(), "day")
        .otherwise("hour")
        .alias("grain"),
        coalesce("hour", floor_time(F.min("hour_start"), DAY)).alias("period_start"),
        F.sum("reading_count").alias("reading_count"),
        hll_sketch_estimate(hll_union_agg("vehicles")).alias("vehicle_estimate"),
    )
    return periods.drop("day", "hour")


def measure_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's daily median and tail percentiles of speed, engine temperature and ingestion delay."""
    return estimate_daily_quantiles(SILVER_READINGS.read(spark, data_dir))


def estimate_daily_quantiles(
    silver: DataFrame,
    measures: Sequence[str] = ("speed_kmph", "engine_temp_c", "ingestion_delay_sec"),
    percentiles: Sequence[int] = (5, 50, 95, 99),
) -> DataFrame:
    """Estimate percentiles per UTC day and measure. Each estimate is an observed value close to the target rank."""
    sketches = [
        kll_sketch_agg_double(col(name).cast("double"), KLL_SIZE).alias(name)
        for name in measures
    ]
    daily = (
        _group_with_salt(silver, utc_day("event_time").alias("event_day"))
        .agg(count("*").alias("rows"), *sketches)
        .groupBy("event_day")
        .agg(
            F.sum("rows").alias("reading_count"),
            *[kll_merge_agg_double(name).alias(name) for name in measures],
        )
    )
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    quantiles = arrays_zip(
        lit(list(percentiles)).alias("rank_pct"), estimates.alias("estimate")
    )
    return (
        daily.unpivot(
            ["event_day", "reading_count"], list(measures), "measure_name", "sketch"
        )
        .select("event_day", "measure_name", "reading_count", inline(quantiles))
        .select("event_day", "measure_name", "rank_pct", "reading_count", "estimate")
    )


def heavy_vehicle_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter vehicle ids in ingested data, such as a shared factory default id, in bounded memory."""
    return find_frequent_ids(BRONZE_READINGS.read(spark, data_dir))


def find_frequent_ids(bronze: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return, per UTC ingestion day, the ids estimated to make up at least `min_share` of rows with a non-null id.

    The default is midway between 0.5 and 1 percent, with a margin well above the sketch's error: every id
    with at least 1 percent is returned, and none with less than 0.5 percent.
    """
    sketch = call_function(
        "approx_top_k_accumulate", col("vehicle_id"), lit(MAX_TRACKED_IDS)
    )
    merged = call_function("approx_top_k_combine", col("sketch"), lit(MAX_TRACKED_IDS))
    top_k = call_function("approx_top_k_estimate", merged, lit(int(2 / min_share)))
    return (
        _group_with_salt(
            bronze.where(col("vehicle_id").isNotNull()),
            utc_day("ingestion_time").alias("load_day"),
        )
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("load_day")
        .agg(F.sum("rows").alias("day_rows"), top_k.alias("leaders"))
        .select(
            "load_day",
            "day_rows",
            inline("leaders").alias("vehicle_id", "estimated_rows"),
        )
        .where(col("estimated_rows") >= min_share * col("day_rows"))
        .select("load_day", "vehicle_id", "day_rows", "estimated_rows")
    )


def _group_with_salt(df: DataFrame, period: Column) -> GroupedData:
    return df.withColumn("lane", spark_partition_id() % MERGE_SALT_BUCKETS).groupBy(
        period, "lane"
    )
