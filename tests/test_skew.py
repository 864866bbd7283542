"""Test hot key detection, salting and skew-aware joins."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad, when

from tachoflow.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    Crowds,
    skew_aware_join,
)
from tachoflow.plans.quality.rejects import (
    find_conflicting_duplicates,
    find_rejected_rows,
)
from tachoflow.session import scoped_settings
from tests.compare import assert_rows_equal
from tests.samples import START, at, make_bronze_df, reading

ROW_COUNT = 60_000


@pytest.fixture
def lopsided(spark):
    """Yield a skewed 32-partition DataFrame in which a third of the rows have key 0 and a few have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 0).when(row_id % 1000 != 1, row_id % 1000)
    with scoped_settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        yield spark.range(ROW_COUNT, numPartitions=32).withColumn("key", key)


def test_detects_only_hot_key_bucket(lopsided):
    hot_keys = Crowds.find(lopsided, ["key"])
    assert len(hot_keys.sizes) == 1
    assert lopsided.where((col("key") == 0) & ~hot_keys.has_row()).isEmpty()
    assert not Crowds.find(lopsided, ["id"]).sizes


def test_salted_groups_stay_within_hot_key_threshold(lopsided):
    hot_keys = Crowds.find(lopsided, ["key"])
    salted_counts_df = (
        lopsided.withColumn("lane", hot_keys.lane()).groupBy("key", "lane").count()
    )
    assert (
        salted_counts_df.agg(F.max("count")).first()[0]
        <= hot_keys.limit
        < ROW_COUNT / 30
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(
    ("most_bytes", "strategy"),
    [(100_000, "BroadcastHashJoin"), (50_000, "SortMergeJoin")],
)
def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, lopsided, capsys, how, most_bytes, strategy
):
    lookup_df = spark.range(600).select(
        (col("id") % 500).alias("key"), lpad("id", 100, "-").alias("fact")
    )
    with scoped_settings(spark, {BROADCAST_BYTES_SETTING: str(most_bytes)}):
        joined_df = skew_aware_join(lopsided, lookup_df, ["key"], how)
    joined_df.explain()
    assert strategy in capsys.readouterr().out
    assert_rows_equal(joined_df, lopsided.join(lookup_df, "key", how))


def test_hot_key_duplicates_are_resolved_across_salt_buckets(spark, finely_cut):
    duplicates = [
        reading(speed_kmph=10 + i % 3, ingestion_time=at(60 + i % 2))
        for i in range(600)
    ]
    null_latitude_row = reading(latitude=None, ingestion_time=at(70))
    bronze_df = make_bronze_df(
        spark, [*duplicates, null_latitude_row, reading("V2"), *[reading("V3")] * 2]
    ).repartition(7)
    assert_rows_equal(
        bronze_df.exceptAll(find_rejected_rows(bronze_df).drop("reason")).select(
            "vehicle_id", "speed_kmph", "ingestion_time"
        ),
        [("V1", 10, at(60)), ("V2", 50, at(60)), ("V3", 50, at(60))],
    )
    assert_rows_equal(
        find_conflicting_duplicates(bronze_df),
        [("V1", START, 601, 4, "speed_kmph,latitude", at(60), at(70))],
    )
