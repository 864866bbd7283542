"""Exact quantiles computed from value counts, for low-cardinality measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tachoflow.functions.time import floor_div


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct `value`, with its `count`, cumulative count (`up_to`) and `group_size`.

    Counts are partially aggregated before the shuffle, so tasks sort a group's distinct values instead of its rows.
    """
    counts = df.groupBy(*keys, col(value_col).alias("value")).count()
    window = Window.partitionBy(*keys).orderBy("value")
    return counts.withColumns(
        {
            "up_to": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "group_size": F.sum("count").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def value_at_rank(rank: Column) -> Column:
    """Return a histogram aggregate for the value at the given 1-based rank in ascending order."""
    return F.min(when(col("up_to") >= rank, col("value")))


def percentile(percent: int) -> Column:
    """Return a histogram aggregate for the nearest-rank percentile."""
    return value_at_rank(floor_div(col("group_size") * percent + 99, 100))


def median() -> Column:
    """Return a histogram aggregate for the median, averaging the two middle values of an even-sized group."""
    size = col("group_size")
    return (
        value_at_rank(floor_div(size + 1, 2)) + value_at_rank(floor_div(size + 2, 2))
    ) / 2


def count_where(condition: Column) -> Column:
    """Return a histogram aggregate that counts the source rows whose value satisfies `condition`."""
    return F.sum(when(condition, col("count")).otherwise(0))
