"""Detection of high engine temperature at low speed, which suggests a cooling system fault."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tachoflow.functions.time import to_interval_string
from tachoflow.operators.ingest import with_column_computed_once
from tachoflow.rules import DEFAULT_RULES, Rules
from tachoflow.schemas import WINDOW_KEY
from tachoflow.streaming.lateness import watched


def hot_while_slow(
    temperature_df: DataFrame,
    speed_df: DataFrame,
    speed_threshold: float = 40,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Join two streams of finalized gold windows to find high temperature at low speed, regardless of arrival order.

    All windows advance the watermark, but only high-temperature or low-speed ones enter the join state. The
    watermark column is a join key, so rows still unmatched after the allowed lateness are evicted.
    """

    def watermark_and_filter(windows_df: DataFrame, condition: Column) -> DataFrame:
        watermarked_df = windows_df.withColumn(
            "watched", watched("window_end")
        ).withWatermark("watched", lateness)
        # A plain filter would be pushed below the watermark, stalling it whenever no rows match.
        return (
            with_column_computed_once(watermarked_df, "is_chosen", condition)
            .where("is_chosen")
            .drop("is_chosen")
        )

    lateness = to_interval_string(rules.lateness)
    high_temp_df = watermark_and_filter(
        temperature_df, col("max_engine_temp") >= rules.hot_from
    )
    low_speed_df = watermark_and_filter(speed_df, col("avg_speed") < speed_threshold)
    return high_temp_df.join(low_speed_df, [*WINDOW_KEY, "watched"]).drop("watched")
