"""Builders for small test tables. All data is synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tachoflow import schemas
from tachoflow.operators.simplify import SEGMENT_POINTS_SETTING
from tachoflow.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from tachoflow.session import create_small_df
from tachoflow.sources import tables

START = datetime(2025, 3, 10, 10, tzinfo=UTC)
FACTORY_ID = "V0000000"

# Lower the thresholds so that small tables exercise the code paths meant for very large ones.
LOW_THRESHOLD_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "4",
    SEGMENT_POINTS_SETTING: "40",
    BROADCAST_BYTES_SETTING: "0",
}

STORED_TABLES = [
    tables.HUB_ENVELOPES,
    tables.BRONZE_READINGS,
    tables.SILVER_READINGS,
    tables.STORED_SPEED,
    tables.STORED_TEMP,
    tables.STORED_COUNT,
    tables.SPEED_UPDATES,
    tables.GEOFENCES,
]


def at(minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(minutes=minutes, seconds=seconds)


def reading(
    vehicle_id: str | None = "V1", event_time: datetime | None = START, **values: object
) -> dict:
    """Build a bronze row from valid defaults and the given overrides."""
    defaults = {
        "producer_id": "gw-1",
        "speed_kmph": 50,
        "engine_temp_c": 90,
        "fuel_level_pct": 40.0,
        "latitude": 12.9,
        "longitude": 77.6,
        "ingestion_time": at(60),
    }
    return {"vehicle_id": vehicle_id, "event_time": event_time, **defaults, **values}


def make_silver_row(
    vehicle_id: str = "V1", event_time: datetime = START, **values: object
) -> dict:
    """Build a silver row, filling in any derived columns that are not overridden."""
    row = reading(vehicle_id, event_time, **values)
    derived = {
        "speed_mps": round(row["speed_kmph"] * 0.277778, 2),
        "is_vehicle_moving": row["speed_kmph"] > 5,
        "is_engine_hot": row["engine_temp_c"] >= 100,
        "is_geo_valid": True,
        "ingestion_delay_sec": int(
            row["ingestion_time"].timestamp() // 1 - event_time.timestamp() // 1
        ),
    }
    return derived | row


def window(vehicle_id: str | None, minutes: float, **values: object) -> dict:
    """Build a gold row for the five-minute window starting `minutes` after `START`."""
    return {
        "vehicle_id": vehicle_id,
        "window_start": at(minutes),
        "window_end": at(minutes + 5),
        **values,
    }


def make_envelope(
    sequence_number: int,
    body: dict | bytes | None,
    enqueued_time: datetime = START,
    partition: int = 0,
) -> dict:
    """Build a hub message whose body is either raw bytes or a reading serialized as JSON."""
    if isinstance(body, dict):
        body = json.dumps(
            {name: body[name] for name in schemas.READING_SCHEMA.names},
            default=datetime.isoformat,
        ).encode()
    return {
        "hub_partition": partition,
        "sequence_number": sequence_number,
        "enqueued_time": enqueued_time,
        "body": body,
    }


def make_circular_geofence(
    area_id: int,
    latitude: float | None,
    longitude: float | None,
    radius_m: float | None,
) -> dict:
    """Build a circular geofence row of kind `depot`."""
    centre = {"centre_latitude": latitude, "centre_longitude": longitude}
    return {"area_id": area_id, "kind": "depot", **centre, "radius_m": radius_m}


def polygon(area_id: int, *vertices: tuple) -> dict:
    """Build a polygon geofence row from (latitude, longitude) vertices, leaving `kind` unset."""
    return {
        "area_id": area_id,
        "polygon": [{"latitude": lat, "longitude": lon} for lat, lon in vertices],
    }


def make_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the silver schema."""
    return create_small_df(spark, list(rows), schemas.SILVER_SCHEMA)


def make_bronze_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the bronze schema."""
    return create_small_df(spark, list(rows), schemas.BRONZE_SCHEMA)


def append_parquet_file(
    table_dir: Path, rows: Iterable[dict], schema: StructType
) -> Path:
    """Atomically write the rows to a new Parquet file in `table_dir`."""
    table_dir.mkdir(parents=True, exist_ok=True)
    name = f"{uuid4().hex}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)),
        table_dir / f"_{name}",
    )
    return (table_dir / f"_{name}").rename(table_dir / name)


def write_tables(data_dir: Path, **rows_by_table: list[dict]) -> Path:
    """Write each stored table to `data_dir` as two files. Tables not provided are written empty."""
    for table in STORED_TABLES:
        rows = rows_by_table.get(table.name, [])
        for part in (rows[::2], rows[1::2]):
            append_parquet_file(Path(table.path(str(data_dir))), part, table.schema)
    return data_dir


def write_edge_case_tables(data_dir: Path) -> Path:
    """Write tables dominated by boundary values, ties, duplicates, nulls and unusual IDs."""
    rng = random.Random(11)
    ids = [FACTORY_ID] * 3 + ["V1", "v1", "V1 ", "", "wagen-ø"]
    event_times = dict.fromkeys(ids, at(13 * 60))

    def generate_reading() -> dict:
        vehicle = rng.choice(ids)
        event_times[vehicle] += timedelta(
            seconds=rng.choice(
                [0.000001, 1, 5, 10, 10, 59, 60, 300, 600, 600.000001, 2100]
            )
        )
        latitude, longitude, is_geo_valid = rng.choice(
            [(12.9, 77.6, True)] * 4
            + [(12.9 + rng.random() / 50, -0.01 + rng.random() / 50, True)] * 4
            + [
                (0.0, 0.0, True),
                (None, 77.6, None),
                (999.0, None, False),
                (float("nan"), 1.0, False),
            ]
        )
        ingestion_time = event_times[vehicle] + timedelta(
            seconds=rng.choice([-200, 1, 30, 600, 601, 50_000])
        )
        return make_silver_row(
            vehicle,
            event_times[vehicle],
            producer_id=rng.choice(["gw-1"] * 4 + ["GW-1", "", None]),
            speed_kmph=rng.choice([1, 5, 6, 39, 120, 121, 130, 250]),
            engine_temp_c=rng.choice([60, 94, 95, 99, 100, 100, 101, 120, 120]),
            fuel_level_pct=rng.choice(
                [0.0, 10.0, 19.99, 20.0, 24.5, 100.0, 255.0, None, float("nan")]
            ),
            latitude=latitude,
            longitude=longitude,
            is_geo_valid=is_geo_valid,
            ingestion_time=ingestion_time.replace(second=0, microsecond=0),
        )

    silver = [generate_reading() for _ in range(300)]
    bronze = rng.sample(silver, 40) + [generate_reading() for _ in range(200)]
    faults = [{name: None} for name in schemas.READING_SCHEMA.names] + [
        dict.fromkeys(schemas.READING_SCHEMA.names)
    ]
    faults += [{"speed_kmph": speed} for speed in (-1, 0, 0, 0, 0, 0, 251, 2**31 - 1)]
    faults += [
        {"engine_temp_c": 59},
        {"engine_temp_c": 121},
        {"event_time": datetime(1970, 1, 1, tzinfo=UTC)},
    ]
    bronze += [
        row | rng.choice([{}, {"speed_kmph": 7}, {"ingestion_time": at(40 * 60)}])
        for row in bronze[:90]
    ]
    bronze += [row | rng.choice(faults) for row in bronze[30:200]]
    bronze += [
        reading("V9", at(0, 40 * step), speed_kmph=0, ingestion_time=at(12 * 60))
        for step in range(12)
    ]

    bodies = [
        row
        for row in bronze
        if "nan" not in str([row["latitude"], row["fuel_level_pct"]])
    ]
    envelopes = [
        make_envelope(3 * n // 2, row, row["ingestion_time"], n % 2)
        for n, row in enumerate(bodies)
    ]
    malformed_bodies = [
        None,
        b"",
        b" \n",
        b"\xff\xfe",
        b"[1]",
        b"7",
        b"{}",
        b'{"vehicle_id": "V1", "speed',
        b'{"a": 1} x',
    ]
    malformed_bodies += [
        b'{"vehicle_id": 7, "event_time": 1741600800, "speed_kmph": 91.0, "latitude": "1", "extra": {"a": []}}'
    ]
    envelopes += [
        make_envelope(2**40 + n, body, at(14 * 60), 2)
        for n, body in enumerate(malformed_bodies)
    ]

    def generate_windows(metric: str, values: list) -> list[dict]:
        keys = [
            (vehicle, 13 * 60 + 5 * step)
            for vehicle in dict.fromkeys(ids)
            for step in range(-6, 24)
        ]
        return [
            window(*key, **{metric: rng.choice(values)})
            for key in keys
            if rng.random() < 0.6
        ]

    speeds = [1.0, 39.5, 40.0, 250.0]
    updates = [
        row | {"batch_id": batch}
        for batch in (-3, 0, 7, 2**40)
        for row in generate_windows("avg_speed", speeds)[::3]
    ]
    nan, inf = float("nan"), float("inf")
    geofences = [
        make_circular_geofence(n, 12.9, 77.6, radius)
        for n, radius in enumerate([10, 10, 3e7, 0, -5, nan, inf, None])
    ]
    geofences += [
        make_circular_geofence(10, 12.91, 0, 800),
        make_circular_geofence(11, 91, 0, 3e7),
        make_circular_geofence(12, None, 0, 3e7),
        {"area_id": 13},
    ]
    geofences += [
        polygon(20, (12.9, 77.6), (13, 77.6), (13, 78)),
        polygon(
            21,
            (12.9, -0.01),
            (12.92, 0.01),
            (12.9, 0.01),
            (12.92, -0.01),
            (12.9, -0.01),
        ),
        polygon(22, (-90, -180), (90, -180), (90, 180), (-90, 180)),
        polygon(23, (0, 0), (80, nan), (0, 170)),
        polygon(24, (0, -1), (80, 0), (0, 170), (None, 1)),
        make_circular_geofence(25, 12.9, 77.6, 10)
        | polygon(25, (12.9, 77.6), (13, 78)),
        polygon(26),
    ]
    erasure_rows = [
        reading(vehicle, at(n))
        for n, vehicle in enumerate(["V2000003", " v2000018 ", "V2000018\t", "V200002"])
    ]
    return write_tables(
        data_dir,
        geofences=geofences,
        hub_envelopes=envelopes,
        bronze_readings=bronze + erasure_rows,
        silver_readings=silver,
        stored_speed_5min=generate_windows("avg_speed", speeds),
        stored_temp_5min=generate_windows(
            "max_engine_temp", [60.0, 99.0, 100.0, 120.0]
        ),
        stored_count_5min=generate_windows("event_count", [1, 2, 60]),
        speed_updates=updates + updates[:15],
    )
