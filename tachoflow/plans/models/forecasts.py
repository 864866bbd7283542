"""Next-window forecasts per vehicle, trained on historical data with the last day held out for evaluation."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    log,
    max_by,
)

from tachoflow.functions.time import DAY, floor_time, shift_time
from tachoflow.operators.metrics import aggregate_by_window
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.session import materialize
from tachoflow.sources.tables import SILVER_READINGS


def hot_engine_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether a vehicle's engine will be hot in the next five minutes, and include the actual outcome."""
    return forecast_heat(build_window_examples(SILVER_READINGS.read(spark, data_dir)))


def window_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a vehicle's mean speed in the next 5-minute window, and include the actual value."""
    return forecast_speed(build_window_examples(SILVER_READINGS.read(spark, data_dir)))


def build_window_examples(
    silver: DataFrame, holdout_period: timedelta = DAY, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build end-of-window features and next-window labels for each vehicle window immediately followed by another.

    The cutoff is `holdout_period` before the last window's start. Examples starting at or after it are
    `is_scored`. Those whose next window ends by the cutoff are `is_training`, which prevents test data from
    leaking into training. Each vehicle has one row per window, regardless of how many readings it sends.
    """
    speed = col("speed_kmph")
    temp = col("engine_temp_c")
    aggregates = [
        avg(speed).alias("avg_speed"),
        F.max(speed).alias("max_speed"),
        max_by(speed, "event_time").alias("last_speed"),
        avg(temp).alias("avg_temp"),
        F.max(temp).alias("max_temp"),
        max_by(temp, "event_time").alias("last_temp"),
        bool_or("is_engine_hot").alias("is_hot"),
        count("*").alias("readings"),
    ]
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("window_start")
    cumulative_window = vehicle_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cutoff_time = silver.select(
        shift_time(floor_time(F.max("event_time"), rules.window), -holdout_period)
    ).scalar()
    examples = aggregate_by_window(silver, aggregates, rules.window).withColumns(
        {
            "usual_speed": avg("avg_speed").over(cumulative_window),
            "usual_heat": avg(col("is_hot").cast("double")).over(cumulative_window),
            "next_start": lead("window_start").over(vehicle_window),
            "next_avg_speed": lead("avg_speed").over(vehicle_window),
            "next_is_hot": lead("is_hot").over(vehicle_window),
        }
    )
    return examples.where(col("next_start") == col("window_end")).withColumns(
        {
            "is_training": shift_time("window_end", rules.window) <= cutoff_time,
            "is_scored": col("window_start") >= cutoff_time,
        }
    )


def forecast_heat(examples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Predict the `probability` of a hot engine in the next window for the test set, using logistic regression.

    Falls back to the current engine state unless the training set contains both classes.
    """
    # Clip the offsets: once an engine is well below the threshold, being colder adds no signal.
    temperatures = map(col, ["last_temp", "avg_temp", "max_temp"])
    temp_offsets = [
        greatest(temperature - rules.hot_from, lit(-15.0))
        for temperature in temperatures
    ]
    features = [
        *temp_offsets,
        *map(col, ["is_hot", "usual_heat", "avg_speed", "last_speed"]),
        log("readings"),
    ]
    train_df, test_df = _split_train_test(examples, features, label="next_is_hot")

    probability = col("is_hot").cast("double")
    if train_df.select("label").distinct().count() == 2:
        test_df = (
            LogisticRegression(regParam=1e-3, maxIter=30)
            .fit(train_df)
            .transform(test_df)
        )
        probability = vector_to_array(col("probability"))[1]
    return test_df.select(
        "vehicle_id", "window_start", "next_is_hot", probability.alias("probability")
    )


def forecast_speed(examples: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the next window's `predicted_speed` for the test set, using ridge regression.

    Falls back to the current average speed if the training set has fewer than two distinct labels.
    """
    features = [
        col(name) for name in ("avg_speed", "last_speed", "max_speed", "usual_speed")
    ]
    train_df, test_df = _split_train_test(examples, features, label="next_avg_speed")

    prediction = col("avg_speed")
    if train_df.select(F.min("label") < F.max("label")).first()[0]:
        test_df = (
            LinearRegression(regParam=0.1, solver="normal")
            .fit(train_df)
            .transform(test_df)
        )
        prediction = least(
            greatest("prediction", lit(0.0)), lit(float(rules.speed_up_to))
        )
    passthrough_columns = ["vehicle_id", "window_start", "avg_speed", "next_avg_speed"]
    return test_df.select(*passthrough_columns, prediction.alias("predicted_speed"))


def _split_train_test(
    examples: DataFrame, features: list[Column], label: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets with `features` and `label` columns, materialized once for reuse."""
    feature_vector = array_to_vector(
        array(*[feature.cast("double") for feature in features])
    )
    prepared = materialize(
        examples.withColumns(
            {"features": feature_vector, "label": col(label).cast("double")}
        )
    )
    return prepared.where("is_training"), prepared.where("is_scored")
