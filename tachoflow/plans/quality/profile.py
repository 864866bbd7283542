"""Column profiling for the raw measures in bronze."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    stddev_pop,
    struct,
    when,
)

from tachoflow.functions.time import utc_day
from tachoflow.schemas import MEASURES
from tachoflow.sources.tables import BRONZE_READINGS


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw measure per ingestion day, to detect drift and choose validation thresholds."""
    return profile_measures(BRONZE_READINGS.read(spark, data_dir))


def profile_measures(bronze: DataFrame) -> DataFrame:
    """Compute null counts, non-finite counts and statistics of the finite values per UTC ingestion day and measure.

    Only the distinct counts shuffle values. Computing them separately avoids shuffling partial aggregates per value.
    """
    load_day = utc_day("ingestion_time").alias("load_day")
    daily_stats = bronze.groupBy(load_day).agg(
        array(*map(_summary_stats, MEASURES)).alias("measures")
    )
    measure_stats = daily_stats.select(
        "load_day", posexplode("measures").alias("measure", "found")
    )
    distinct_counts = (
        bronze.select(
            load_day,
            posexplode(array(*map(_finite_or_null, MEASURES))).alias(
                "measure", "value"
            ),
        )
        .groupBy("load_day", "measure")
        .agg(count_distinct("value").alias("distinct_count"))
    )
    summary_columns = [
        f"found.{name}"
        for name in ("column_name", "row_count", "null_count", "nonfinite_count")
    ]
    return measure_stats.join(distinct_counts, ["load_day", "measure"]).select(
        "load_day", *summary_columns, "distinct_count", "found.finite.*"
    )


def _finite_or_null(measure: str) -> Column:
    # NaN sorts above infinity, so a single comparison excludes both.
    value = col(measure).cast("double")
    return when(F.abs(value) < float("inf"), value)


def _summary_stats(measure: str) -> Column:
    """Return an aggregate struct of the measure's statistics that support map-side partial aggregation."""
    finite_value = _finite_or_null(measure)
    return struct(
        lit(measure).alias("column_name"),
        count("*").alias("row_count"),
        (count("*") - count(measure)).alias("null_count"),
        (count(measure) - count(finite_value)).alias("nonfinite_count"),
        struct(
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
            stddev_pop(finite_value).alias("stddev_value"),
        ).alias("finite"),
    )
