"""Linear recurrences, such as exponential smoothing, that window functions cannot express.

Consecutive affine steps `y = decay * y_prev + drive` compose into a single step of the same form. Each slice of a
skewed key is reduced to one step, a prefix scan over those steps gives each slice's initial value, and all slices
are then solved in parallel.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, max_by, row_number, zeroifnull

from tachoflow.operators.timeline import SLICE_COLUMN, Timeline


def solve_recurrence(
    timeline: Timeline, name: str, decay: Column, drive: Column
) -> DataFrame:
    """Add the column `name`, computed per key as `y[i] = decay[i] * y[i - 1] + drive[i]`.

    The initial value for each key is 0.
    """
    keys = list(timeline.keys)
    order_col = timeline.order
    steps = (
        timeline.with_columns(_decay=decay.cast("double"), _drive=drive.cast("double"))
        .settled()
        .sliced
    )
    if not timeline.is_cut:
        return _accumulate(steps, [*keys, SLICE_COLUMN], order_col).select(
            *timeline.rows.columns, col("_drive").alias(name)
        )

    skewed_steps = steps.where(col(SLICE_COLUMN).isNotNull()).select(
        *keys, SLICE_COLUMN, order_col, "_decay", "_drive"
    )
    slice_steps = (
        _accumulate(skewed_steps, [*keys, SLICE_COLUMN], order_col)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            max_by("_decay", order_col).alias("_decay"),
            max_by("_drive", order_col).alias("_drive"),
        )
    )
    initial_value = lag("_drive").over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
    initial_df = _accumulate(slice_steps, keys, SLICE_COLUMN).select(
        *keys, SLICE_COLUMN, initial_value.alias("_entry")
    )

    solved = _accumulate(
        steps.join(initial_df.hint("shuffle_hash"), [*keys, SLICE_COLUMN], "left"),
        [*keys, SLICE_COLUMN],
        order_col,
    )
    value = col("_decay") * zeroifnull("_entry") + col("_drive")
    return solved.select(*timeline.rows.columns, value.alias(name))


def _accumulate(steps: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Replace each row's step with the composition of all steps in its group up to and including that row."""
    flagged = steps.withColumn(
        "_first", row_number().over(Window.partitionBy(*keys).orderBy(order_col)) == 1
    )
    return (
        flagged.sortWithinPartitions(*keys, order_col)
        .mapInArrow(_compose_steps, flagged.schema)
        .drop("_first")
    )


def _compose_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run a segmented prefix scan by recursive doubling, carrying the last step over when a group spans batches."""
    last_decay, last_drive = 1.0, 0.0
    for batch in batches:
        decay = np.append(last_decay, batch["_decay"])
        drive = np.append(last_drive, batch["_drive"])
        done = np.append(True, batch["_first"].to_numpy(zero_copy_only=False))
        stride = 1
        while (pending := np.flatnonzero(~done)).size:
            drive[pending] += decay[pending] * drive[pending - stride]
            decay[pending] *= decay[pending - stride]
            done[pending] = done[pending - stride]
            stride *= 2
        last_decay, last_drive = decay[-1], drive[-1]
        composed = {"_decay": pa.array(decay[1:]), "_drive": pa.array(drive[1:])}
        yield pa.record_batch(
            [composed.get(name, batch[name]) for name in batch.schema.names],
            schema=batch.schema,
        )
