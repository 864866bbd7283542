"""Douglas-Peucker simplification for GPS tracks of any length.

The algorithm splits a segment at its farthest point and recurses on both halves independently. Segments
too large for one task are split with DataFrame operations, one recursion level at a time, until they fit.
Each task then simplifies thousands of segments at once with vectorized NumPy operations.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from tachoflow.functions.geo import gps_fix
from tachoflow.operators.skew import Crowds
from tachoflow.session import materialize

# Maximum number of points per segment that a task holds in memory.
SEGMENT_POINTS_SETTING = "spark.tachoflow.stretchPoints"
DEFAULT_SEGMENT_POINTS = 1_000_000

# Broadcast per-segment aggregates for up to this many oversized segments; above that, use a sort-merge join.
MAX_BROADCAST_SEGMENTS = 100_000


def simplify_tracks(
    points: DataFrame, track_keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Return the points retained by Douglas-Peucker, with the track's original point count in `track_points`.

    Args:
        points: the track key columns, `event_time` (unique within a track), `latitude` and `longitude`.
        tolerance: a point is kept if its planar distance from its segment, in degrees, exceeds this value.
    """
    max_points = max(
        2,
        int(
            points.sparkSession.conf.get(
                SEGMENT_POINTS_SETTING, str(DEFAULT_SEGMENT_POINTS)
            )
        ),
    )
    initial_segment = struct(
        *track_keys, lit(None).cast("timestamp_ltz").alias("cut_at")
    )
    pending = points.withColumns(
        {"stretch": initial_segment, "track_points": lit(None).cast("long")}
    )
    ready_dfs = []
    while (skew := Crowds.find(pending, ["stretch"], max_points)).sizes:
        oversized = materialize(
            pending.where(skew.has_row())
            .groupBy("stretch")
            .count()
            .where(col("count") > max_points)
        )
        oversized_count = oversized.count()
        if oversized_count == 0:
            break
        join_hint = (
            "broadcast" if oversized_count <= MAX_BROADCAST_SEGMENTS else "merge"
        )
        ready_dfs.append(pending.join(oversized.hint(join_hint), "stretch", "anti"))
        to_split = pending.join(oversized.hint(join_hint), "stretch")
        with_counts = to_split.withColumn(
            "track_points", coalesce("track_points", "count")
        ).drop("count")
        pending = materialize(_split_once(with_counts, tolerance, join_hint))

    # Spark sorts by top-level columns much faster than by a struct.
    ready = reduce(DataFrame.unionByName, [*ready_dfs, pending]).withColumn(
        "cut_at", col("stretch.cut_at")
    )
    simplified = _simplify_partitions(
        ready.drop("stretch"), [*track_keys, "cut_at"], tolerance
    )
    # A split point ends one segment and starts the next. Keep only the copy in the first segment.
    is_duplicate = col("event_time").eqNullSafe(col("cut_at"))
    return simplified.where(~is_duplicate).select(*points.columns, "track_points")


def _split_once(points: DataFrame, tolerance: float, join_hint: str) -> DataFrame:
    """Split each segment at its farthest point, or keep only its endpoints if all points are within tolerance."""
    endpoints = points.groupBy("stretch").agg(
        F.min(gps_fix()).alias("start"), F.max(gps_fix()).alias("end")
    )
    time = col("event_time")
    is_interior = (time > col("start.event_time")) & (time < col("end.event_time"))
    with_endpoints = points.join(endpoints.hint(join_hint), "stretch")

    split_points = (
        with_endpoints.withColumn(
            "distance", _distance_column(col("start"), col("end"))
        )
        .where(is_interior & (col("distance") > tolerance))
        .groupBy("stretch")
        .agg(F.min(struct(-col("distance"), time))["event_time"].alias("cut_at"))
    )
    split_time = col("cut_at")
    left_key = col("stretch")
    right_key = left_key.withField("cut_at", split_time)
    new_keys = when(time == split_time, array(left_key, right_key)).when(
        time > split_time, array(right_key)
    )
    return (
        with_endpoints.join(split_points.hint(join_hint), "stretch", "left")
        .where(split_time.isNotNull() | ~is_interior)
        .withColumn("stretch", explode(new_keys.otherwise(array(left_key))))
        .select(*points.columns)
    )


def _distance_column(start: Column, end: Column) -> Column:
    """Return the point-to-segment distance. Mirrors the operations in `_distances` for bit-identical results."""
    x = col("longitude") - start["longitude"]
    y = col("latitude") - start["latitude"]
    dx = end["longitude"] - start["longitude"]
    dy = end["latitude"] - start["latitude"]
    projection = least(
        greatest(try_divide(x * dx + y * dy, dx * dx + dy * dy), lit(0.0)), lit(1.0)
    )
    offset_x = x - projection * dx
    offset_y = y - projection * dy
    return sqrt(offset_x * offset_x + offset_y * offset_y)


def _distances(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Return point-to-segment distances, or 0 where a coordinate is missing. Inputs are (2, n) arrays of x and y."""
    (x, y), (dx, dy) = points - start, end - start
    squared_length = dx * dx + dy * dy
    projection = np.divide(
        x * dx + y * dy, squared_length, out=np.zeros_like(x), where=squared_length > 0
    ).clip(0, 1)
    offset_x = x - projection * dx
    offset_y = y - projection * dy
    return np.nan_to_num(np.sqrt(offset_x * offset_x + offset_y * offset_y))


def _simplify_partitions(
    points: DataFrame, segment_keys: Sequence[str], tolerance: float
) -> DataFrame:
    window = Window.partitionBy(*segment_keys).orderBy("event_time")
    size = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    flagged = points.withColumns(
        {
            "track_points": coalesce("track_points", size),
            "is_last": row_number().over(window) == size,
        }
    )
    simplify = partial(_simplify_batches, tolerance=tolerance)
    return flagged.sortWithinPartitions(*segment_keys, "event_time").mapInArrow(
        simplify, flagged.schema
    )


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify a sorted partition, buffering only the trailing incomplete segment between batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        end_indices = np.flatnonzero(batch["is_last"].to_numpy(zero_copy_only=False))
        if end_indices.size == 0:
            buffered.append(batch)
            continue
        complete = pa.Table.from_batches([*buffered, batch[: end_indices[-1] + 1]])
        buffered = [batch[end_indices[-1] + 1 :]]
        coords = np.stack(
            [complete["longitude"].to_numpy(), complete["latitude"].to_numpy()]
        )
        yield from complete.filter(
            _douglas_peucker_mask(coords, complete["is_last"].to_numpy(), tolerance)
        ).to_batches()


def _douglas_peucker_mask(
    coords: np.ndarray, is_last: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep in consecutive segments. Each iteration splits all pending segments."""
    keep_mask = is_last | np.roll(is_last, 1)
    endpoints = np.flatnonzero(keep_mask)
    interior = np.flatnonzero(~keep_mask)
    next_endpoint = np.searchsorted(endpoints, interior)
    start = endpoints[next_endpoint - 1]
    end = endpoints[next_endpoint]
    while interior.size:
        dist = _distances(coords[:, interior], coords[:, start], coords[:, end])
        is_first_interior = interior == start + 1
        offsets = np.flatnonzero(is_first_interior)
        segment_ids = np.cumsum(is_first_interior) - 1
        max_dist = np.maximum.reduceat(dist, offsets)[segment_ids]
        farthest = np.minimum.reduceat(
            np.where(dist == max_dist, interior, len(keep_mask)), offsets
        )[segment_ids]
        should_split = max_dist > tolerance
        keep_mask[farthest[should_split]] = True
        start = np.where(interior > farthest, farthest, start)
        end = np.where(interior < farthest, farthest, end)
        is_pending = should_split & (interior != farthest)
        interior = interior[is_pending]
        start = start[is_pending]
        end = end[is_pending]
    return keep_mask
