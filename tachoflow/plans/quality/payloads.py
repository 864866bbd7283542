"""Detect malformed message payloads and drift from the reading schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    inline,
    isnull,
    length,
    when,
    zeroifnull,
)

from tachoflow.functions.payload import (
    STRING_MAP_TYPE,
    JSON_WHITESPACE_PATTERN,
    TYPED_FIELDS,
    mask_json_values,
    decode_body,
    deduplicate_map_entries,
    prefix_json_strings,
    typed_fields_as_text,
    strip_string_prefix,
    value_kind,
)
from tachoflow.operators.ingest import (
    parse_envelopes,
    with_column_computed_once,
    with_json_object,
)
from tachoflow.schemas import READING_SCHEMA
from tachoflow.session import new_workspace
from tachoflow.sinks.snapshot import SnapshotTable
from tachoflow.sources.tables import HUB_ENVELOPES


def envelope_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine the hub messages that would silently parse to nulls, with their raw bytes and a reason."""
    base_dir = work_dir or new_workspace(spark, "quarantine")
    malformed = faulty_envelopes(HUB_ENVELOPES.read(spark, data_dir))
    table = SnapshotTable(
        spark, f"{base_dir}/faulty_envelopes", malformed.schema, by="enqueued_time"
    )
    table.overwrite(malformed)
    return table.read().select(
        "hub_partition", "sequence_number", "reason", "bad_fields", "body_bytes"
    )


def faulty_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return malformed envelopes with a `reason`: `empty`, `not_object` or `bad_field` (listed in `bad_fields`).

    Missing fields, unknown fields and implausible values do not make an envelope malformed. Only bodies
    that produced a null are parsed again, to distinguish unparseable fields from missing ones.
    """
    body_text = decode_body("body")
    is_object = col("is_object")
    candidates = parse_envelopes(envelopes).where(greatest(*map(isnull, TYPED_FIELDS)))
    bad_fields = [
        when(isnull(name) & col("as_sent")[name].isNotNull(), name)
        for name in TYPED_FIELDS
    ]
    reason = (
        when(col("body").isNull() | body_text.rlike(JSON_WHITESPACE_PATTERN), "empty")
        .when(~is_object, "not_object")
        .otherwise("bad_field")
    )
    return (
        with_column_computed_once(
            candidates, "as_sent", typed_fields_as_text(body_text)
        )
        .select(
            *envelopes.columns,
            reason.alias("reason"),
            when(is_object, concat_ws(",", *bad_fields)).alias("bad_fields"),
            zeroifnull(length("body")).cast("long").alias("body_bytes"),
        )
        .where(~col("bad_fields").eqNullSafe(""))
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types that producers actually send, with counts and first and last seen times."""
    return profile_payload_fields(HUB_ENVELOPES.read(spark, data_dir))


def profile_payload_fields(envelopes: DataFrame) -> DataFrame:
    """Return one row per top-level field name and JSON value type, across the bodies that are JSON objects.

    Nearly all bodies share a few shapes, so they are grouped by shape first and only distinct shapes are parsed.
    """
    shapes = envelopes.groupBy(
        mask_json_values(decode_body("body")).alias("shape")
    ).agg(
        count("*").alias("messages"),
        F.min("enqueued_time").alias("first"),
        F.max("enqueued_time").alias("last"),
    )
    field_name = strip_string_prefix(col("key"))
    return (
        with_json_object(
            shapes, "fields", prefix_json_strings(col("shape")), STRING_MAP_TYPE
        )
        .select(
            "messages", "first", "last", inline(deduplicate_map_entries(col("fields")))
        )
        .groupBy("key", value_kind(col("value")).alias("value_kind"))
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .select(
            field_name.alias("field_name"),
            "value_kind",
            field_name.isin(READING_SCHEMA.names).alias("is_declared"),
            "message_count",
            "first_seen",
            "last_seen",
        )
    )
