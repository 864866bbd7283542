"""Geofence visit detection, using a spatial index to avoid a cross join of positions and fences.

The index has several grid levels, each with eight times the resolution of the previous one. A fence is indexed by the
cells of its bounding box, at a level where the box is at most five cells across. Positions are equi-joined to fences on
their cell at each level. Polygons are also split into latitude bands, so a position is tested only against the edges
in its band.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    asin,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    exists,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    max_by,
    pi,
    pmod,
    radians,
    sequence,
    sin,
    size,
    struct,
    transform,
    when,
)

from tachoflow.functions.geo import (
    CELL_COLUMNS,
    EARTH_RADIUS_KM,
    POSITION_COLUMNS,
    great_circle_km,
    has_position,
)
from tachoflow.operators.timeline import Timeline, lead_row, sum_preceding
from tachoflow.session import materialize

# Grid level n has 8**n cells per 360 degrees. Cells at the finest level are about a kilometre wide.
FINEST_LEVEL = 5
CORNERS_PER_BAND = 8
# Padding so that rounding errors cannot put a point on a circle's boundary outside its bounding box.
BOX_MARGIN_DEGREES = 1e-6


def find_geofence_visits(silver: DataFrame, fences: DataFrame) -> DataFrame:
    """Return one row per run of consecutive vehicle positions inside a fence, regardless of time gaps.

    `visit_start` and `visit_end` are the run's first and last event times. `exited_at` is the event time of the
    next position, or null if there is none.

    Args:
        fences: rows with a unique `fence_id` and either a `polygon` of three or more vertices or, if `polygon` is null
            or absent, a circle's `latitude`, `longitude` and `radius_km`. Polygons use planar latitude/longitude
            coordinates and the even-odd rule. Boundaries are inclusive, and fences may overlap.
    """
    if "polygon" not in fences.columns:
        fences = fences.withColumn(
            "polygon",
            lit(None).cast("array<struct<latitude: double, longitude: double>>"),
        )
    fences = materialize(_with_bounding_boxes(fences))
    levels = [level for (level,) in fences.select("level").distinct().collect()]

    latitude, longitude = map(col, POSITION_COLUMNS)
    in_circle = great_circle_km(col("centre"), struct(*POSITION_COLUMNS)) <= col(
        "radius_km"
    )
    in_bbox = latitude.between(col("south"), col("north")) & longitude.between(
        col("west"), col("east")
    )
    matches = (
        Timeline.by_vehicle(silver.where(has_position()))
        .look(after=lead_row("event_time"), place=sum_preceding(lit(1)))
        .select(*POSITION_COLUMNS, "after", "place")
        .settled()
        .with_columns(level=explode(lit(levels).cast("array<int>")))
        .with_columns(
            lat_cell=_cell_index(latitude),
            lon_cell=pmod(_cell_index(longitude), _cells_per_360_degrees()),
        )
        .split_by("fence_id", _covered_cells(fences), on=["level", *CELL_COLUMNS])
        .where(when(col("bands").isNull(), in_circle).otherwise(in_bbox))
        .select(
            *POSITION_COLUMNS, "after", "place", _band_index(latitude).alias("band")
        )
        .with_facts(materialize(_banded_edges(fences)), on=["fence_id", "band"])
        .where(col("band").isNull() | _in_polygon())
        .select("after", "place")
        .settled()
        .look(rank=sum_preceding(lit(1)))
    )
    visits = matches.rows.groupBy(
        "vehicle_id", "fence_id", (col("place") - col("rank")).alias("run")
    )
    return visits.agg(
        F.min("event_time").alias("visit_start"),
        F.max("event_time").alias("visit_end"),
        count("*").alias("reading_count"),
        max_by("after.event_time", "event_time").alias("exited_at"),
    ).drop("run")


def _with_bounding_boxes(fences: DataFrame) -> DataFrame:
    """Add each fence's bounding box, grid `level` and, for polygons, number of latitude `bands`.

    A circle's bounding box may cross the antimeridian. It spans all longitudes if the circle contains a pole.
    """
    angle = least(col("radius_km") / EARTH_RADIUS_KM, pi())
    lat_delta = F.degrees(angle) + BOX_MARGIN_DEGREES
    lon_delta = when(
        F.abs("latitude") + lat_delta < 90,
        F.degrees(asin(sin(angle) / cos(radians("latitude")))),
    )
    lon_delta = lon_delta.otherwise(180) + BOX_MARGIN_DEGREES
    extent = greatest(
        col("north") - col("south"), col("east") - col("west"), lit(BOX_MARGIN_DEGREES)
    )
    level = least(
        greatest(floor(log(8.0, 4 * 360 / extent)), lit(0)), lit(FINEST_LEVEL)
    )
    return fences.select(
        "fence_id",
        "polygon",
        "radius_km",
        struct(*POSITION_COLUMNS).alias("centre"),
        coalesce(array_min("polygon.latitude"), col("latitude") - lat_delta).alias(
            "south"
        ),
        coalesce(array_max("polygon.latitude"), col("latitude") + lat_delta).alias(
            "north"
        ),
        coalesce(array_min("polygon.longitude"), col("longitude") - lon_delta).alias(
            "west"
        ),
        coalesce(array_max("polygon.longitude"), col("longitude") + lon_delta).alias(
            "east"
        ),
        ceil(array_size("polygon") / CORNERS_PER_BAND).alias("bands"),
    ).withColumn("level", level.cast("int"))


def _cells_per_360_degrees() -> Column:
    return call_function("shiftleft", lit(1), 3 * col("level"))


def _cell_index(degrees: Column) -> Column:
    return floor(degrees / 360 * _cells_per_360_degrees())


def _covered_cells(fences: DataFrame) -> DataFrame:
    """Explode each fence into one row per grid cell of its bounding box, dropping `polygon`."""
    bottom, top, left, right = (
        _cell_index(col(side)) for side in ("south", "north", "west", "east")
    )
    return (
        fences.drop("polygon")
        .withColumn("lat_cell", explode(sequence(bottom, top)))
        .withColumn(
            "lon_cell",
            explode(sequence(left, least(right, left + _cells_per_360_degrees() - 1))),
        )
        .withColumn("lon_cell", pmod("lon_cell", _cells_per_360_degrees()))
    )


def _band_index(latitude: Column) -> Column:
    """Return the index of the polygon band containing `latitude`, or null for a circle."""
    height = col("north") - col("south") + BOX_MARGIN_DEGREES
    return floor((latitude - col("south")) / height * col("bands"))


def _banded_edges(fences: DataFrame) -> DataFrame:
    """Collect the `edges` that intersect each latitude band of each polygon."""

    def build_edge(vertex: Column, index: Column) -> Column:
        endpoints = {
            "from": vertex,
            "to": get("polygon", (index + 1) % size("polygon")),
        }
        return struct(
            *[
                point[name].alias(f"{prefix}_{name[:3]}")
                for prefix, point in endpoints.items()
                for name in POSITION_COLUMNS
            ]
        )

    edges = fences.select("*", explode(transform("polygon", build_edge)).alias("edge"))
    bands = sequence(_band_index(col("edge.from_lat")), _band_index(col("edge.to_lat")))
    banded = edges.withColumn("band", explode(bands))
    return banded.groupBy("fence_id", "band").agg(collect_list("edge").alias("edges"))


def _in_polygon() -> Column:
    """Build a point-in-polygon test using ray casting.

    True if the position lies on one of the `edges` or an eastward ray from it crosses an odd number of them.
    """
    latitude, longitude = map(col, POSITION_COLUMNS)

    def cross_product(edge: Column) -> Column:
        """Return a value that is positive if the position is left of the edge, and 0 if it is collinear."""
        lat_delta = edge["to_lat"] - edge["from_lat"]
        lon_delta = edge["to_lon"] - edge["from_lon"]
        return lon_delta * (latitude - edge["from_lat"]) - lat_delta * (
            longitude - edge["from_lon"]
        )

    def intersects_ray(edge: Column) -> Column:
        ends_above = edge["to_lat"] > latitude
        return ((edge["from_lat"] > latitude) != ends_above) & (
            (cross_product(edge) > 0) == ends_above
        )

    def is_on_edge(edge: Column) -> Column:
        def is_within(value: Column, axis: str) -> Column:
            endpoints = edge[f"from_{axis}"], edge[f"to_{axis}"]
            return value.between(least(*endpoints), greatest(*endpoints))

        return (
            (cross_product(edge) == 0)
            & is_within(latitude, "lat")
            & is_within(longitude, "lon")
        )

    return (size(F.filter("edges", intersects_ray)) % 2 == 1) | exists(
        "edges", is_on_edge
    )
