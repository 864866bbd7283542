"""Connected components of grid cells, in a fixed number of passes regardless of component diameter.

Adjacent cells are first merged within small tiles, which are processed in parallel. Each later pass uses
larger tiles and handles only the edges that cross the boundaries of the smaller ones. The tile size and the
length of its internal boundaries limit each task to a few million edges for any input.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    shiftright,
    struct,
    when,
)

from tachoflow.operators.skew import skew_aware_join
from tachoflow.session import materialize

# Each pass uses tiles of 2**bits cells per side. The largest covers the globe at 1000 cells per degree.
TILE_BITS = (10, 13, 16, 19)
GRID_BITS = TILE_BITS[-1]
GRID_SIDE = 1 << GRID_BITS
ORIGIN = GRID_SIDE // 2

# Offsets from a cell's id to the four of its eight neighbours that have a higher id.
FORWARD_NEIGHBOUR_OFFSETS = (1, GRID_SIDE - 1, GRID_SIDE, GRID_SIDE + 1)


def label_zones(cells: DataFrame) -> DataFrame:
    """Add `zone_lat_cell` and `zone_lon_cell`, the minimum cell in each cell's 8-connected component.

    Rows must be unique by `lat_cell` and `lon_cell`, on a grid of at most 1000 cells per degree.
    """
    cell_id = (
        (col("lat_cell").cast("long") + ORIGIN) * GRID_SIDE + col("lon_cell") + ORIGIN
    )
    labelled = materialize(cells.withColumn("zone", cell_id))
    edges = materialize(_build_adjacency_edges(labelled.select("zone")))

    for (bits,) in sorted(edges.select("bits").distinct().collect()):
        level_edges = edges.where(col("bits") == bits).select("tile", "one", "other")
        label_map = materialize(
            level_edges.groupBy("tile").applyInPandas(
                _merge_tile_components, "old long, new long"
            )
        )
        labelled = _relabel(labelled, "zone", label_map)
        edges = _relabel(
            _relabel(edges.where(col("bits") > bits), "one", label_map),
            "other",
            label_map,
        )

    return labelled.select(
        *cells.columns,
        (shiftright("zone", GRID_BITS) - ORIGIN).cast("int").alias("zone_lat_cell"),
        (col("zone") % GRID_SIDE - ORIGIN).cast("int").alias("zone_lon_cell"),
    )


def _tile_id(cell_id_col: str, bits: int) -> Column:
    """Return the id of the first cell in the tile containing the given cell."""
    offset_mask = (1 << bits) - 1
    return col(cell_id_col).bitwiseAND(~(offset_mask << GRID_BITS | offset_mask))


def _build_adjacency_edges(ids: DataFrame) -> DataFrame:
    """Return one edge per pair of adjacent cells, with the smallest tile that contains both."""
    neighbour = explode(
        array(*[col("zone") + offset for offset in FORWARD_NEIGHBOUR_OFFSETS])
    )
    edges = ids.select(col("zone").alias("one"), neighbour.alias("other")).join(
        ids.toDF("other"), "other", "semi"
    )
    shared_tiles = [
        when(
            _tile_id("one", bits) == _tile_id("other", bits),
            struct(lit(bits).alias("bits"), _tile_id("one", bits).alias("tile")),
        )
        for bits in TILE_BITS
    ]
    return edges.withColumn("smallest", coalesce(*shared_tiles)).select(
        "one", "other", "smallest.*"
    )


def _relabel(df: DataFrame, column: str, label_map: DataFrame) -> DataFrame:
    joined = skew_aware_join(df, label_map.withColumnRenamed("old", column), [column])
    return joined.withColumn(column, coalesce("new", column)).drop("new")


def _merge_tile_components(contacts: pd.DataFrame) -> pd.DataFrame:
    """Map each label in one tile's edges to the minimum label of its component, omitting unchanged labels."""
    labels, endpoints = np.unique(
        contacts[["one", "other"]].to_numpy().ravel(), return_inverse=True
    )
    roots = labels[find_component_roots(endpoints[0::2], endpoints[1::2], len(labels))]
    return pd.DataFrame({"old": labels[labels != roots], "new": roots[labels != roots]})


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Run a vectorized union-find and return the minimum connected node for each node in `range(num_nodes)`."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root
