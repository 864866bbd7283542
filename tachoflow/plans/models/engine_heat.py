"""Linear regression of engine temperature on speed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    var_pop,
)

from tachoflow.sources.tables import SILVER_READINGS


def engine_temp_speed_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress engine temperature on speed per vehicle, and report its excess temperature over the fleet baseline."""
    return fit_temperature_regressions(SILVER_READINGS.read(spark, data_dir))


def fit_temperature_regressions(silver: DataFrame, min_readings: int = 20) -> DataFrame:
    """Return the least-squares fit and `rmse` for each vehicle with enough readings and at least two distinct speeds.

    `excess_temp` is the vehicle's mean residual against the fleet-wide regression. The fit needs only
    aggregated moments, so a vehicle's readings never have to be collected on a single node.
    """
    temp = col("engine_temp_c")
    speed = col("speed_kmph")
    intercept = regr_intercept(temp, speed)
    slope = regr_slope(temp, speed)
    residual_variance = greatest(
        var_pop(temp) - slope * covar_pop(temp, speed), lit(0.0)
    )
    vehicle_fits = silver.groupBy("vehicle_id").agg(
        count("*").alias("reading_count"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        sqrt(residual_variance).alias("rmse"),
        avg(temp).alias("mean_temp"),
        avg(speed).alias("mean_speed"),
        (F.min(speed) < F.max(speed)).alias("speed_varies"),
    )
    fleet_fit = silver.select(
        struct(intercept.alias("intercept"), slope.alias("slope"))
    ).scalar()
    excess_temp = col("mean_temp") - (
        fleet_fit["intercept"] + fleet_fit["slope"] * col("mean_speed")
    )
    return vehicle_fits.where(
        (col("reading_count") >= min_readings) & col("speed_varies")
    ).select(
        "vehicle_id",
        "reading_count",
        "intercept",
        "slope",
        "rmse",
        excess_temp.alias("excess_temp"),
    )
