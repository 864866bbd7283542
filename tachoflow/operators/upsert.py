"""Key-based upserts implemented with plain DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    concat,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from tachoflow.schemas import conform_to_schema


def upsert(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], are_few: bool = False
) -> DataFrame:
    """Replace target rows that match an update's key and insert the other updates. Unmatched target rows are kept.

    `updates` must have unique, non-null keys, like the output of an aggregation. Use `get_latest_updates`
    to deduplicate an external backlog first. `updates` is read twice.

    Args:
        are_few: whether `updates` is known to be small. If so, its keys are broadcast to avoid shuffling the target.
    """
    updates = conform_to_schema(updates, target.schema)
    update_keys = updates.select(*keys)
    if are_few:
        update_keys = broadcast(update_keys)
        updates = updates.coalesce(1)
    return (
        target.join(update_keys, list(keys), "anti")
        .select(*target.columns)
        .unionByName(updates)
    )


def upsert_newer(
    target: DataFrame, updates: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Like `upsert`, but keep the highest version per key, so replaying a stale update has no effect.

    A null version is treated as older than any other.
    """
    value_cols = [name for name in target.columns if name not in (*keys, version)]
    combined = target.unionByName(conform_to_schema(updates, target.schema))
    latest = combined.groupBy(*keys).agg(
        F.max(struct(version, *value_cols)).alias("newest")
    )
    return latest.select(*keys, "newest.*").select(*target.columns)


def get_latest_updates(
    backlog: DataFrame, keys: Sequence[str], version: str
) -> DataFrame:
    """Return the update with the highest version for each key, ignoring exact duplicates.

    Evaluating the result fails if any version, even a superseded one, has a null key or conflicting values for a key.
    """
    version_keys = [*keys, version]
    values = struct(*[name for name in backlog.columns if name not in version_keys])
    per_version = backlog.groupBy(*version_keys).agg(
        F.min(values).alias("low"), F.max(values).alias("high")
    )

    def reject_update(reason: str) -> Column:
        return raise_error(
            concat(lit(f"update refused, {reason}: "), to_json(struct(*version_keys)))
        )

    validated = (
        when(
            array_contains(array(*[isnull(name) for name in version_keys]), True),
            reject_update("null key"),
        )
        .when(col("low") != col("high"), reject_update("two values for one key"))
        .otherwise(struct(version, "high"))
    )
    latest = per_version.groupBy(*keys).agg(F.max(validated).alias("newest"))
    return latest.select(*keys, f"newest.{version}", "newest.high.*").select(
        *backlog.columns
    )
