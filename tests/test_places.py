"""Test zones, travel times and track simplification against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby, pairwise, product

import pytest
from pyspark.sql.functions import spark_partition_id

from tachoflow.operators import routes
from tachoflow.operators.fences import find_geofence_visits
from tachoflow.operators.routes import compute_shortest_path_costs
from tachoflow.operators.simplify import SEGMENT_POINTS_SETTING
from tachoflow.plans.places.reach import compute_travel_times
from tachoflow.plans.places.tracks import resample_positions, thinned_tracks
from tachoflow.plans.places.traffic import find_low_speed_zones
from tachoflow.plans.places.visits import detect_area_visits
from tachoflow.plans.quality.positions import detect_position_faults
from tachoflow.plans.vehicles.trips import build_trips
from tachoflow.schemas import GEOFENCE_SCHEMA
from tachoflow.session import create_small_df, scoped_settings
from tests.compare import assert_rows_equal
from tests.samples import (
    at,
    make_circular_geofence,
    make_silver_row,
    polygon,
    make_silver_df,
)

NEIGHBOUR_OFFSETS = list(product([-1, 0, 1], repeat=2))

# Rows that every geospatial job must filter out.
INVALID_GEO_READINGS = [
    make_silver_row("nowhere", at(0), speed_kmph=1, latitude=999.0, is_geo_valid=False),
    make_silver_row("nowhere", at(1), speed_kmph=1, latitude=None, is_geo_valid=None),
]

# Rows flagged as geo-valid whose null longitude maps to no grid cell.
MISSING_LONGITUDE_READINGS = [
    make_silver_row("A", at(0, 0.5 + i), speed_kmph=1, longitude=None) for i in range(3)
]


def cheapest(edges: dict, sources: set) -> dict:
    costs = dict.fromkeys(sources, 0.0)
    while improved_costs := {
        dst: costs[src] + cost
        for (src, dst), cost in edges.items()
        if src in costs and costs[src] + cost < costs.get(dst, math.inf)
    }:
        costs |= improved_costs
    return costs


def test_low_speed_zones_match_flood_fill(spark):
    rng = random.Random(2)
    corners = [(0, 0), (1024, -8192), (65536, 1024), (-89_990, 179_990)]
    cell_counts = {
        (lat + dlat, lon + dlon): rng.choice([1, 2, 3, 4])
        for (lat, lon), dlat, dlon in product(corners, range(-6, 6), range(-6, 6))
        if rng.random() < 0.8
    }
    cell_counts |= {(500 + step % 2, step): 3 for step in range(-1100, 1100)}
    reading_cells = [cell for cell, count in cell_counts.items() for _ in range(count)]
    rows = [
        make_silver_row(
            "V1",
            at(0, n),
            speed_kmph=5,
            latitude=(lat + 0.5) / 1000,
            longitude=(lon + 0.5) / 1000,
        )
        for n, (lat, lon) in enumerate(reading_cells)
    ]
    rows += (
        [make_silver_row("fast", at(n), speed_kmph=6) for n in range(3)]
        + INVALID_GEO_READINGS * 3
        + MISSING_LONGITUDE_READINGS
    )

    unvisited = {cell for cell, count in cell_counts.items() if count >= 3}
    expected = []
    while unvisited:
        zone = [unvisited.pop()]
        for lat, lon in zone:
            neighbours = unvisited & {
                (lat + dlat, lon + dlon) for dlat, dlon in NEIGHBOUR_OFFSETS
            }
            unvisited -= neighbours
            zone += neighbours
        zone_summary = (*min(zone), len(zone), sum(cell_counts[cell] for cell in zone))
        expected += [(*cell, cell_counts[cell], *zone_summary) for cell in zone]
    assert_rows_equal(find_low_speed_zones(make_silver_df(spark, rows)), expected)


def test_skewed_zone_is_distributed_across_partitions(spark, finely_cut):
    rows = [
        make_silver_row(
            "V1", at(0, n), speed_kmph=1, latitude=0.0005, longitude=(n + 0.5) / 1000
        )
        for n in range(800)
    ]
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, settings):
        cells_df = find_low_speed_zones(
            make_silver_df(spark, rows), min_readings=1
        ).withColumn("task", spark_partition_id())
        cells_pdf = cells_df.toPandas()
    assert (
        set(cells_pdf.zone_cells) == {800}
        and cells_pdf.task.value_counts().max() <= 400
    )


def test_shortest_path_iteration_materializes_only_changed_tiles(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = routes.materialize
    monkeypatch.setattr(
        routes,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    path_df = spark.range(16).selectExpr("0", "int(id)", "0", "int(id + 1)", "1e0")
    edges_df = path_df.toDF(
        "lat_cell", "lon_cell", "to_lat_cell", "to_lon_cell", "cost"
    )
    result_df = compute_shortest_path_costs(
        edges_df, edges_df.where("lon_cell = 0"), tile_bits=2
    )
    assert_rows_equal(result_df, [(0, cell, cell) for cell in range(17)])
    assert [df.count() for df in materialized_dfs[2:]] == [5, 5, 5, 5, 1]


def test_shortest_paths_cross_tile_boundaries_in_both_directions(spark):
    rng = random.Random(4)
    edges = {
        ((lat, lon), (lat + dlat, lon + dlon)): rng.choice([0.0, 1.0, 2.5, 40.0])
        for lat, lon, (dlat, dlon) in product(
            range(-5, 5), range(-5, 5), NEIGHBOUR_OFFSETS
        )
        if rng.random() < 0.4
    }
    sources = {(-5, -5), (4, 0), (70, 70)}
    result_df = compute_shortest_path_costs(
        spark.createDataFrame(
            [(*src, *dst, cost) for (src, dst), cost in edges.items()],
            "lat_cell int, lon_cell int, to_lat_cell int, to_lon_cell int, cost double",
        ),
        spark.createDataFrame(list(sources), "lat_cell int, lon_cell int"),
        tile_bits=2,
    )
    assert_rows_equal(
        result_df, [(*cell, cost) for cell, cost in cheapest(edges, sources).items()]
    )


def test_travel_times_match_brute_force(spark, finely_cut):
    rng = random.Random(6)
    rows = []
    edge_durations = defaultdict(list)
    cell_counts = Counter()
    for vehicle_id in ("A", "B", "C"):
        cell, seconds, route = (0, 0), 0, []
        for _ in range(120):
            cell = tuple(
                max(-4, min(4, coord + rng.choice([-1, -1, 0, 0, 0, 1, 1, 2])))
                for coord in cell
            )
            seconds += rng.choice([5, 30, 300, 601])
            route.append((cell, seconds))
            latitude, longitude = ((coord + 0.5) / 100 for coord in cell)
            rows.append(
                make_silver_row(
                    vehicle_id, at(0, seconds), latitude=latitude, longitude=longitude
                )
            )
        cell_counts.update(cell for cell, _ in route)
        visits = [
            next(visit) for _, visit in groupby(route, key=lambda point: point[0])
        ]
        for (src, src_entry_time), (dst, dst_entry_time) in pairwise(visits):
            if (
                max(abs(src[0] - dst[0]), abs(src[1] - dst[1])) <= 1
                and dst_entry_time - src_entry_time <= 600
            ):
                edge_durations[src, dst].append(dst_entry_time - src_entry_time)

    cells_by_count_asc = sorted(
        cell_counts, key=lambda cell: (-cell_counts[cell], cell), reverse=True
    )
    source_by_region = {
        (lat // 100, lon // 100): (lat, lon) for lat, lon in cells_by_count_asc
    }
    costs = cheapest(
        {
            edge: sum(durations) / len(durations)
            for edge, durations in edge_durations.items()
        },
        set(source_by_region.values()),
    )
    result_df = compute_travel_times(
        make_silver_df(spark, rows + INVALID_GEO_READINGS + MISSING_LONGITUDE_READINGS)
    )
    assert_rows_equal(result_df, [(*cell, cost) for cell, cost in costs.items()])


def douglas_peucker(points: list[dict]) -> list[dict]:
    def distance_to_segment(point: dict) -> float:
        first, last = points[0], points[-1]
        x = point["longitude"] - first["longitude"]
        y = point["latitude"] - first["latitude"]
        dx = last["longitude"] - first["longitude"]
        dy = last["latitude"] - first["latitude"]
        projection = (
            min(1, max(0, (x * dx + y * dy) / (dx * dx + dy * dy))) if dx or dy else 0
        )
        return math.sqrt((x - projection * dx) ** 2 + (y - projection * dy) ** 2)

    if len(points) <= 2:
        return points
    farthest_index = max(
        range(1, len(points) - 1), key=lambda i: distance_to_segment(points[i])
    )
    if distance_to_segment(points[farthest_index]) <= 0.0005:
        return [points[0], points[-1]]
    return (
        douglas_peucker(points[: farthest_index + 1])
        + douglas_peucker(points[farthest_index:])[1:]
    )


@pytest.mark.parametrize("points_per_task", ["1000000", "60"])
def test_simplified_tracks_match_recursive_douglas_peucker(spark, points_per_task):
    rng, rows = random.Random(8), []
    for vehicle_id, num_points in {"long": 260, "short": 2, "single": 1}.items():
        lat = lon = 0
        for step in range(num_points):
            lat, lon = lat + rng.choice([-1, 0, 0, 1]), lon + rng.choice([-1, 0, 1, 1])
            rows.append(
                make_silver_row(
                    vehicle_id,
                    at(0, 20 * step),
                    latitude=lat / 2048,
                    longitude=lon / 2048,
                )
            )
    rows += [make_silver_row("parked", at(0, step)) for step in range(100)]
    rows += [
        make_silver_row("loop", at(step), latitude=float(lat))
        for step, lat in enumerate([0, 1, -1, 0])
    ]

    expected = []
    for _, track in groupby(
        rows, key=lambda row: (row["vehicle_id"], row["event_time"].hour)
    ):
        points = list(track)
        columns = ["vehicle_id", "event_time", "latitude", "longitude"]
        expected += [
            (*[point[name] for name in columns], len(points))
            for point in douglas_peucker(points)
        ]
    settings = {
        SEGMENT_POINTS_SETTING: points_per_task,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    with scoped_settings(spark, settings):
        assert_rows_equal(
            thinned_tracks(
                make_silver_df(
                    spark, rows + INVALID_GEO_READINGS + MISSING_LONGITUDE_READINGS
                )
            ),
            expected,
        )


def distance_km(point_a: tuple, point_b: tuple) -> float:
    def to_unit_vector(latitude: float, longitude: float) -> tuple:
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    return (
        2
        * 6371
        * math.asin(
            min(1.0, math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
        )
    )


def test_geofence_visits_match_brute_force(spark, finely_cut):
    fences = [
        ("yard", 0.0, 0.0, 3.0),
        ("gate", 0.01, -0.01, 2.0),
        ("date line", -17.0, 179.99, 4.0),
        ("far north", 89.9, 20.0, 4.0),
        ("pole", -89.99, 0.0, 4.0),
    ]
    rng, rows = random.Random(4), []
    for vehicle_id, (fence_index, (_, centre_lat, centre_lon, _)) in product(
        "AB", enumerate(fences)
    ):
        for step in range(30):
            latitude = max(-90.0, centre_lat + rng.uniform(-0.04, 0.04))
            longitude = (
                centre_lon
                + rng.uniform(-0.04, 0.04) / math.cos(math.radians(centre_lat))
                + 180
            ) % 360 - 180
            rows.append(
                make_silver_row(
                    vehicle_id,
                    at(100 * fence_index + step),
                    latitude=latitude,
                    longitude=longitude,
                )
            )

    expected = []
    for vehicle_id, (fence_id, *centre, radius) in product("AB", fences):
        vehicle_rows = [row for row in rows if row["vehicle_id"] == vehicle_id]
        flagged_times = [
            (
                distance_km(centre, (row["latitude"], row["longitude"])) <= radius,
                row["event_time"],
            )
            for row in vehicle_rows
        ]
        for is_inside, run in groupby(flagged_times, key=lambda pair: pair[0]):
            times = [time for _, time in run]
            expected += [
                (vehicle_id, fence_id, times[0], times[-1], len(times))
            ] * is_inside
    assert {visit[1] for visit in expected} == {fence[0] for fence in fences}

    fences_df = spark.createDataFrame(
        fences, "fence_id string, latitude double, longitude double, radius_km double"
    )
    assert_rows_equal(
        find_geofence_visits(
            make_silver_df(
                spark, rows + INVALID_GEO_READINGS + MISSING_LONGITUDE_READINGS
            ),
            fences_df,
        ).drop("exited_at"),
        expected,
    )


def test_area_visits_include_boundaries_and_end_at_next_valid_position(spark):
    concave_polygon = polygon(1, (1, 1), (1, 5), (5, 5), (5, 4), (2, 3), (5, 2), (5, 1))
    areas_df = create_small_df(
        spark, [concave_polygon, make_circular_geofence(2, 1, 1, 1000)], GEOFENCE_SCHEMA
    )
    track = [(1, 1), (0, 0), (2, 3), (4, 3), (3, 4.5), (5, 4.5)]
    rows = [
        make_silver_row("A", at(60 * n), latitude=lat, longitude=lon)
        for n, (lat, lon) in enumerate(track)
    ]
    assert_rows_equal(
        detect_area_visits(
            make_silver_df(spark, rows + MISSING_LONGITUDE_READINGS), areas_df
        ),
        [
            ("A", 1, None, at(0), at(120), at(180), 2),
            ("A", 1, None, at(240), at(300), None, 2),
            ("A", 2, "depot", at(0), at(0), at(120), 1),
        ],
    )


def test_null_longitude_is_reported_as_missing_and_excluded_from_trip_distance(spark):
    silver_df = make_silver_df(
        spark,
        [
            make_silver_row("A", at(0)),
            *MISSING_LONGITUDE_READINGS,
            make_silver_row("A", at(1), latitude=12.91),
        ],
    )
    assert_rows_equal(
        detect_position_faults(silver_df).select("fault"), [("missing",)] * 3
    )
    assert_rows_equal(
        build_trips(silver_df).select("path_km"),
        [(distance_km((12.9, 77.6), (12.91, 77.6)),)],
    )


def test_resampling_interpolates_across_antimeridian_but_not_gaps_or_jumps(spark):
    track = [
        (at(0), 179.99),
        (at(3), -179.95),
        (at(14, 30), -179.95),
        (at(15, 30), -170.0),
    ]
    rows = [
        make_silver_row("A", time, latitude=0.0, longitude=longitude)
        for time, longitude in [*track, (at(2), 0.0)]
    ]
    assert_rows_equal(
        resample_positions(
            make_silver_df(
                spark, rows + INVALID_GEO_READINGS + MISSING_LONGITUDE_READINGS
            )
        ).drop("vehicle_id", "latitude"),
        [
            (at(0), 179.99, False),
            (at(1), -179.99, True),
            (at(2), -179.97, True),
            (at(3), -179.95, False),
        ],
    )
