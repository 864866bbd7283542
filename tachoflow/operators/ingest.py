"""Bronze layer: parse each hub message into exactly one typed row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, current_timestamp, explode
from pyspark.sql.types import DataType

from tachoflow.functions.payload import (
    RAW_READING_SCHEMA,
    decode_body,
    parse_wrapped_json,
    extract_raw_id,
    parse_event_time,
    unwrap_json_object,
)
from tachoflow.schemas import (
    BRONZE_SCHEMA,
    ENVELOPE_SCHEMA,
    READING_SCHEMA,
    column_types,
    make_schema,
)

# Envelope metadata columns that trace a bronze row back to its source message.
HUB_COLUMNS = ["hub_partition", "sequence_number", "enqueued_time"]
BRONZE_WITH_HUB_METADATA = make_schema(
    **column_types(BRONZE_SCHEMA),
    **{name: ENVELOPE_SCHEMA[name].dataType for name in HUB_COLUMNS}
)


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    The optimizer inlines a regular column's expression into every filter on it, but does not inline generators.
    """
    return df.withColumn(name, explode(array(expr)))


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: DataType
) -> DataFrame:
    """Parse `text` into a new struct or map column, which is null unless `text` is exactly one complete JSON object."""
    return with_column_computed_once(
        df, name, parse_wrapped_json(text, schema)
    ).withColumn(name, unwrap_json_object(col(name), text))


def parse_envelopes(envelopes: DataFrame) -> DataFrame:
    """Add the eight reading columns and `is_object`, which is true if the body is one complete JSON object.

    A missing or wrongly typed field nulls only its own column. If the body is not a JSON object, all eight are null.
    """
    text, payload = decode_body("body"), col("sent")
    fields = {name: payload[name] for name in READING_SCHEMA.names} | {
        "event_time": parse_event_time(payload["event_time"], text)
    }
    fields |= {
        name: extract_raw_id(name, payload[name], text)
        for name in ("vehicle_id", "producer_id")
    }
    parsed = with_json_object(envelopes, "sent", text, RAW_READING_SCHEMA)
    return parsed.withColumns({**fields, "is_object": payload.isNotNull()}).drop("sent")


def to_bronze(
    envelopes: DataFrame, keep: Sequence[str] = (), clock: Column | None = None
) -> DataFrame:
    """Parse each message body with the reading schema and add `ingestion_time`. No rows are filtered out.

    Args:
        keep: envelope columns to pass through after the bronze columns.
        clock: expression for `ingestion_time`; defaults to processing time.
    """
    ingestion_time = current_timestamp() if clock is None else clock
    return parse_envelopes(envelopes).select(
        *READING_SCHEMA.names, ingestion_time.alias("ingestion_time"), *keep
    )
