"""Test models and sketches against exact results or held-out labels."""

import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, timestamp_seconds, unix_seconds, when

from tachoflow.plans.estimates.sketches import (
    estimate_daily_quantiles,
    find_frequent_ids,
    build_hourly_sketches,
    estimate_distinct_vehicles,
)
from tachoflow.plans.models.anomalies import compute_anomaly_scores
from tachoflow.plans.models.forecasts import (
    forecast_heat,
    forecast_speed,
    build_window_examples,
)
from tachoflow.plans.models.styles import cluster_styles, build_speed_profiles
from tachoflow.schemas import GOLD_COUNT_SCHEMA, GOLD_SPEED_SCHEMA, GOLD_TEMP_SCHEMA
from tachoflow.session import create_small_df
from tachoflow.sources.tables import SILVER_READINGS
from tests.compare import assert_rows_equal
from tests.samples import START, at, make_silver_row, make_silver_df, window


def create_gold_tables(spark, rows):
    """Create the gold speed, temperature and count tables, skipping the first 0, 1 and 2 rows respectively."""
    schemas = [GOLD_SPEED_SCHEMA, GOLD_TEMP_SCHEMA, GOLD_COUNT_SCHEMA]
    return [
        create_small_df(spark, rows[offset:], schema)
        for offset, schema in enumerate(schemas)
    ]


def test_anomaly_scores_match_squared_mahalanobis_distance(spark):
    rng = random.Random(9)
    rows = [
        window(
            "V1",
            5 * n,
            avg_speed=rng.uniform(1, 90),
            max_engine_temp=rng.gauss(90, 3),
            event_count=1 + n % 17,
        )
        for n in range(80)
    ]
    rows.append(
        window("V2", 0, avg_speed=250.0, max_engine_temp=60.0, event_count=5000)
    )
    complete_rows = rows[2:]
    features = np.array(
        [
            [row["avg_speed"], row["max_engine_temp"], np.log(row["event_count"])]
            for row in complete_rows
        ]
    )
    centred = features - features.mean(axis=0)
    scores = np.einsum(
        "ij,jk,ik->i", centred, np.linalg.inv(np.cov(features.T, bias=True)), centred
    ).tolist()
    assert_rows_equal(
        compute_anomaly_scores(create_gold_tables(spark, rows)),
        [
            (row["vehicle_id"], row["window_start"], s, s > 11.345)
            for row, s in zip(complete_rows, scores, strict=True)
        ],
    )


@pytest.mark.parametrize(
    "heat",
    [lambda n: 90.1, lambda n: 60 + n / 3],
    ids=["constant", "follows the speed"],
)
def test_anomaly_scores_are_null_for_singular_covariance(spark, heat):
    rows = [
        window(
            "V1", 5 * n, avg_speed=1.0 + n, max_engine_temp=heat(n), event_count=n + 1
        )
        for n in range(12)
    ]
    assert_rows_equal(
        compute_anomaly_scores(create_gold_tables(spark, rows)).select(
            "score", "is_anomaly"
        ),
        [(None, None)] * 10,
    )


def test_clustering_recovers_known_styles_regardless_of_row_order(spark):
    styles = [[2, 4, 20], [30, 35, 40], [10, 60, 110], [120, 125, 130]]
    rows = [
        make_silver_row(
            f"{style}-{vehicle}", at(n), speed_kmph=speeds[n % 3] + vehicle % 2
        )
        for style, speeds in enumerate(styles)
        for vehicle in range(1 + 3 * style)
        for n in range(21)
    ]
    rows += [make_silver_row("too few", at(n)) for n in range(19)]
    expected = {
        (row["vehicle_id"], int(row["vehicle_id"][0]))
        for row in rows
        if row["vehicle_id"] != "too few"
    }
    for silver in (
        make_silver_df(spark, rows),
        make_silver_df(spark, rows[::-1]).repartition(5),
    ):
        assert_rows_equal(
            cluster_styles(build_speed_profiles(silver)).select(
                "vehicle_id", "cluster_id"
            ),
            expected,
        )


@pytest.mark.parametrize(
    "speeds", [[50], [50, 50, 50], [10, 20, 30, 40], [10, 10, 10, 10, 11, 12, 250]]
)
def test_cluster_count_matches_distinct_profile_count(spark, speeds):
    rows = [
        make_silver_row(f"V{n}", at(minute), speed_kmph=speed)
        for n, speed in enumerate(speeds)
        for minute in range(20)
    ]
    clusters = cluster_styles(build_speed_profiles(make_silver_df(spark, rows)))
    assert_rows_equal(
        clusters.select("cluster_id").distinct(),
        [(cluster_id,) for cluster_id in range(len(set(speeds)))],
    )


@pytest.fixture(scope="module")
def examples(spark, data_root):
    return build_window_examples(SILVER_READINGS.read(spark, str(data_root / "sf0.01")))


def mean_squared_error(scored, label_col, prediction):
    return scored.agg(avg((col(label_col).cast("double") - prediction) ** 2)).first()[0]


def training_mean(examples, label_col):
    return (
        examples.where("is_training").agg(avg(col(label_col).cast("double"))).first()[0]
    )


def test_heat_forecast_beats_base_rate_on_held_out_windows(examples):
    scored = forecast_heat(examples)
    assert scored.count() == scored.where("probability BETWEEN 0 AND 1").count() >= 200
    baseline_mse = mean_squared_error(
        scored, "next_is_hot", training_mean(examples, "next_is_hot")
    )
    assert (
        mean_squared_error(scored, "next_is_hot", col("probability"))
        <= 0.7 * baseline_mse
    )


def test_speed_forecast_beats_persistence_and_mean_baselines_on_held_out_windows(
    examples,
):
    scored = forecast_speed(examples)
    mse = mean_squared_error(scored, "next_avg_speed", col("predicted_speed"))
    assert mse <= 0.95 * mean_squared_error(scored, "next_avg_speed", col("avg_speed"))
    assert mse < mean_squared_error(
        scored, "next_avg_speed", training_mean(examples, "next_avg_speed")
    )


def test_training_and_scoring_examples_do_not_overlap(spark):
    rows = [
        make_silver_row(event_time=at(minute), speed_kmph=1 + minute)
        for minute in range(0, 30, 5)
    ]
    examples = build_window_examples(
        make_silver_df(spark, [*rows, make_silver_row("V2", at(24 * 60 + 15))])
    )
    assert_rows_equal(
        examples.select("window_start", "next_avg_speed", "is_training", "is_scored"),
        [
            (at(minute), minute + 6, minute <= 5, minute >= 15)
            for minute in range(0, 25, 5)
        ],
    )


def test_forecasts_fall_back_to_persistence_without_training_examples(spark):
    examples = build_window_examples(
        make_silver_df(
            spark,
            [
                make_silver_row(engine_temp_c=101),
                make_silver_row(event_time=at(5), speed_kmph=9),
            ],
        )
    )
    assert_rows_equal(forecast_heat(examples), [("V1", START, False, 1)])
    assert_rows_equal(forecast_speed(examples), [("V1", START, 50, 9, 50)])


def create_numbered_rows(spark, num_rows):
    """Create sequential rows whose event and ingestion times are `number` seconds after the Unix epoch."""
    timestamp = timestamp_seconds("id")
    return spark.range(num_rows).select(
        col("id").alias("number"),
        timestamp.alias("event_time"),
        timestamp.alias("ingestion_time"),
    )


def test_distinct_vehicle_estimates_deduplicate_across_hours(spark):
    vehicle = when(
        col("number") % 3 > 0, (col("number") % 50_000).cast("string")
    ).otherwise("")
    silver = create_numbered_rows(spark, 150_000).withColumn("vehicle_id", vehicle)
    estimates = (
        estimate_distinct_vehicles(build_hourly_sketches(silver))
        .withColumn("first", unix_seconds("period_start"))
        .collect()
    )
    assert len(estimates) == 42 + 2 + 1
    for row in estimates:
        period_seconds = {"hour": 3600, "day": 86_400, "all": 150_000}[row.grain]
        numbers = range(row["first"], min(row["first"] + period_seconds, 150_000))
        assert row.reading_count == len(numbers)
        assert row.vehicle_estimate == pytest.approx(
            len({n % 50_000 if n % 3 else "" for n in numbers}), rel=0.05
        )


def test_quantile_estimates_are_within_rank_error_tolerance(spark):
    silver = create_numbered_rows(spark, 50_000).withColumn(
        "delay", col("number") * col("number") % 9973 - 100
    )
    delays = sorted(n * n % 9973 - 100 for n in range(50_000))
    estimates = estimate_daily_quantiles(silver, ["delay"]).collect()
    assert [row.rank_pct for row in estimates] == [5, 50, 95, 99]
    for row in estimates:
        lower_rank = bisect_left(delays, row.estimate)
        upper_rank = bisect_right(delays, row.estimate)
        assert (
            lower_rank < upper_rank
            and lower_rank / 500 <= row.rank_pct + 0.5
            and upper_rank / 500 >= row.rank_pct - 0.5
        )


def test_finds_frequent_ids_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("number") % 1000
    vehicle = (
        when(bucket < 300, "factory").when(bucket < 310, "").when(bucket < 314, "busy")
    )
    bronze = create_numbered_rows(spark, 80_000).withColumn(
        "vehicle_id", vehicle.otherwise(col("number").cast("string"))
    )
    estimated_counts = {
        row.vehicle_id: row.estimated_rows
        for row in find_frequent_ids(bronze).collect()
    }
    assert estimated_counts == pytest.approx({"factory": 24_000, "": 800}, abs=400)
