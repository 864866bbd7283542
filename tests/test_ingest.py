"""Test message body parsing. The bodies are synthetic, and many are deliberately malformed."""

import json
import random
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col, unix_seconds

from tachoflow.operators.ingest import to_bronze
from tachoflow.plans.quality.payloads import faulty_envelopes, profile_payload_fields
from tachoflow.schemas import (
    BRONZE_SCHEMA,
    ENVELOPE_SCHEMA,
    READING_SCHEMA,
    column_types,
)
from tachoflow.session import create_small_df
from tachoflow.sources.hub import Hub
from tests.compare import assert_rows_equal
from tests.samples import START, make_envelope, reading

NON_OBJECT_BODIES = [
    None,
    b"",
    b" \t\n",
    b"hello",
    b"42",
    b"null",
    b'[{"vehicle_id": "V1"}]',
    b'{"vehicle_id": "V1", "speed_kmph": 5',
    b'{"vehicle_id": "V1"} and more',
    b'{"vehicle_id": "V1"}, {"vehicle_id": "V2"}',
    b"{'vehicle_id': 'V1'}",
    b'{"vehicle_id": "V1", "latitude": NaN}',
    b'{"vehicle_id": "V\xff"}',
    b'{"vehicle_id": "V1"}],"x":[1',
    b'{"vehicle_id": "V1"}],"closed":true} junk',
    b'{"vehicle_id": "V1"}, {"frame_mark": "0"}] junk',
    b'{"vehicle_id": "V1"}]',
]

FIELD_PARSE_CASES = {
    "event_time": {
        '"2025-03-10T10:00:00Z"': START,
        '"2025-03-10T15:30:00.000001+05:30"': START.replace(microsecond=1),
        '"2025-03-10T07:00:00-0300"': START,
        '"2025-03-10T10:00:00"': START,
        '"2025-03-10 10:00"': START,
        '"2025-03-10"': START.replace(hour=0),
        '"20250310T100000Z"': START,
        '"2025-03-10T10:00:00,5Z"': START.replace(microsecond=500_000),
        '"2025-03-10T10Z"': START,
        '"20250310T0930.5-00"': START.replace(hour=9, minute=30, second=30),
        '"2025-W11-1T11+01"': START,
        '"2025069T10"': START,
        '"2025-03-09T24:00:00Z"': START.replace(hour=0),
        '"20250310"': START.replace(hour=0),
        "20250310": datetime.fromtimestamp(20250310, UTC),
        '"2025-W53-1"': None,
        '"2025-366"': None,
        '"2025-03-10T24:01"': None,
        "1741600800": START,
        "9223372036855": None,
        "-1": datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        '"1741600800"': None,
        "1741600800.5": None,
        "99999999999999999999": None,
        '"2025-02-30T10:00:00Z"': None,
        '"10:20"': None,
        '"now"': None,
        "true": None,
    },
    "speed_kmph": {
        "48": 48,
        "-1": -1,
        "2147483647": 2**31 - 1,
        "2147483648": None,
        "91.0": None,
        '"48"': None,
    },
    "engine_temp_c": {
        "true": None,
        "[90]": None,
        '{"c": 90}': None,
        "null": None,
        '""': None,
    },
    "latitude": {
        "12": 12.0,
        "-1.25e1": -12.5,
        '"12.5"': None,
        '"NaN"': None,
        "false": None,
    },
    "vehicle_id": {
        '" v\\u00fc "': " vü ",
        '""': "",
        "7": "7",
        "true": "true",
        '{"a":1}': '{"a":1}',
        "null": None,
    },
}
FIELD_PARSE_CASES["vehicle_id"] |= {
    text: text for text in ["1.50", "1e3", "-0", "1E999", '["1.50",2.0e0]']
} | {'"1.50"': "1.50"}


def envelopes(spark, bodies):
    return create_small_df(
        spark,
        [make_envelope(seq_num, body) for seq_num, body in enumerate(bodies)],
        ENVELOPE_SCHEMA,
    )


def test_reading_round_trips_through_json(spark):
    sent = reading(event_time=START.replace(microsecond=123456), ingestion_time=START)
    bronze = to_bronze(envelopes(spark, [sent]), clock=col("enqueued_time"))
    assert column_types(bronze.schema) == column_types(BRONZE_SCHEMA)
    assert_rows_equal(bronze, [tuple(sent[name] for name in BRONZE_SCHEMA.names)])


def test_non_object_body_yields_null_row_with_ingestion_time(spark):
    bronze = to_bronze(envelopes(spark, NON_OBJECT_BODIES))
    assert_rows_equal(
        bronze.select(*READING_SCHEMA.names), [(None,) * 8] * len(NON_OBJECT_BODIES)
    )
    assert bronze.where("ingestion_time IS NULL").isEmpty()


@pytest.mark.parametrize("field", FIELD_PARSE_CASES)
def test_invalid_value_nulls_only_its_own_column(spark, field):
    bodies = [
        f'{{"producer_id": "gw", "{field}": {text}, "longitude": 1}}'.encode()
        for text in FIELD_PARSE_CASES[field]
    ]
    bronze = to_bronze(envelopes(spark, bodies), keep=["sequence_number"])
    expected = [
        (seq_num, value, "gw", 1.0)
        for seq_num, value in enumerate(FIELD_PARSE_CASES[field].values())
    ]
    assert_rows_equal(
        bronze.select("sequence_number", field, "producer_id", "longitude"), expected
    )


def test_accepts_large_epoch_seconds_within_timestamp_range(spark):
    messages = envelopes(spark, [b'{"event_time": 1741600800000}'])
    assert_rows_equal(
        to_bronze(messages).select(unix_seconds("event_time")), [(1741600800000,)]
    )
    assert faulty_envelopes(messages).isEmpty()


def test_non_object_bodies_are_quarantined(spark):
    reasons = faulty_envelopes(envelopes(spark, NON_OBJECT_BODIES)).select("reason")
    assert_rows_equal(
        reasons, [("empty",)] * 3 + [("not_object",)] * (len(NON_OBJECT_BODIES) - 3)
    )


def test_parses_only_top_level_fields_with_exact_names(spark):
    body = b' {"Speed_Kmph": 1, "inner": {"speed_kmph": 2}, "engine_temp_c": 3} '
    assert_rows_equal(
        to_bronze(envelopes(spark, [body])).select("speed_kmph", "engine_temp_c"),
        [(None, 3)],
    )


def test_quarantine_records_reason_and_preserves_raw_body(spark):
    invalid_body = b'{"longitude": "x", "event_time": "soon", "speed_kmph": null}'
    quarantined = faulty_envelopes(
        envelopes(
            spark, [b"{}", b'{"speed_kmph": -5}', None, b"\n", b"\xff", invalid_body]
        )
    )
    assert_rows_equal(
        quarantined.select("body", "reason", "bad_fields", "body_bytes"),
        [
            (None, "empty", None, 0),
            (b"\n", "empty", None, 1),
            (b"\xff", "not_object", None, 1),
            (invalid_body, "bad_field", "event_time,longitude", len(invalid_body)),
        ],
    )


def test_field_profile_reports_json_types_and_keeps_last_duplicate_key(spark):
    body = rb'{"a": 1, "speed_kmph": "48", "q\"": "\\", "b": [], "c": {"d": 1, "d": 2}, "e": null, "a": false}'
    profile = profile_payload_fields(envelopes(spark, [body, *NON_OBJECT_BODIES]))
    assert_rows_equal(
        profile.select("field_name", "value_kind", "is_declared", "message_count"),
        [
            ("a", "boolean", False, 1),
            ("speed_kmph", "string", True, 1),
            ('q"', "string", False, 1),
            ("b", "array", False, 1),
            ("c", "object", False, 1),
            ("e", "null", False, 1),
        ],
    )


def test_large_body_is_fully_parsed(spark):
    body = json.dumps(
        {"log": '"\\ü ' * 50_000, "tags": ["x"] * 50_000, "speed_kmph": 7}
    ).encode()
    assert_rows_equal(to_bronze(envelopes(spark, [body])).select("speed_kmph"), [(7,)])
    assert_rows_equal(
        profile_payload_fields(envelopes(spark, [body])).select(
            "field_name", "value_kind"
        ),
        [("log", "string"), ("tags", "array"), ("speed_kmph", "number")],
    )


def generate_corrupted_bodies(count: int) -> list[bytes]:
    """Generate bodies with up to two characters inserted, replaced or deleted. Many remain valid JSON objects."""
    rng, bodies = random.Random(2), []
    values = [
        "-0.5",
        "10",
        "1e3",
        '"a"',
        '": 1,"',
        r'"\u00fc\""',
        "null",
        "true",
        '["x", ":2"]',
        '{"b": 7}',
    ]
    for _ in range(count):
        text = (
            "{"
            + ", ".join(
                f'"{rng.choice("abc")}": {rng.choice(values)}' for _ in range(4)
            )
            + "}"
        )
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'"\\:,.{}[]0e-\t '])
                + text[pos + rng.randrange(2) :]
            )
        bodies.append(text.encode())
    return bodies


def test_field_profile_matches_stdlib_json_on_corrupted_bodies(spark):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    bodies = generate_corrupted_bodies(20_000)
    expected = Counter()
    for body in bodies:
        try:
            fields = json.loads(body)
        except ValueError:
            continue
        expected.update(
            (name, json_types.get(type(value), "null"))
            for name, value in fields.items()
        )
    actual = profile_payload_fields(envelopes(spark, bodies)).select(
        "field_name", "value_kind", "message_count"
    )
    assert_rows_equal(
        actual, [(*field, message_count) for field, message_count in expected.items()]
    )


def test_converts_kafka_records_to_envelopes(spark):
    hub = Hub.kafka("broker.example:9093", "readings", {"startingOffsets": "latest"})
    records = spark.createDataFrame(
        [(b"key", b"{}", 3, 17, START)],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    assert_rows_equal(hub.to_envelopes(records), [(3, 17, START, b"{}")])
    assert (hub.options["startingOffsets"], hub.options["failOnDataLoss"]) == (
        "latest",
        "false",
    )
    assert "broker.example" not in repr(hub)
