"""Multi-source shortest path costs over links between adjacent grid cells.

Relaxing one link per shuffle would take as many iterations as the longest route has links. Instead, each iteration
relaxes every tile with pending updates to convergence, so only crossing a tile boundary needs another iteration.
Inactive tiles are neither shuffled nor rewritten. A cell has at most eight links, which bounds the work per tile.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright

from tachoflow.functions.geo import CELL_COLUMNS
from tachoflow.operators.skew import broadcast_if_small
from tachoflow.session import materialize

# A tile is 2**TILE_BITS cells per side, so it has at most 524,288 links.
TILE_BITS = 8
TILE_COLUMNS = ["lat_tile", "lon_tile"]

# `pending` marks a candidate cost from outside the cell's tile that has not been applied yet.
REACHED_SCHEMA = "lat_cell int, lon_cell int, cost double, pending boolean"


def compute_shortest_path_costs(
    links: DataFrame, sources: DataFrame, tile_bits: int = TILE_BITS
) -> DataFrame:
    """Return every cell reachable from a source, with the minimum total `cost` of reaching it.

    Args:
        links: `lat_cell`, `lon_cell`, `to_lat_cell`, `to_lon_cell` and a non-negative `cost`.
        sources: unique (`lat_cell`, `lon_cell`) pairs; these cells have cost 0.
    """
    tile_exprs = {
        name: shiftright(cell, tile_bits)
        for name, cell in zip(TILE_COLUMNS, CELL_COLUMNS, strict=True)
    }
    network = materialize(links).withColumns(tile_exprs)
    frontier = materialize(
        sources.select(*CELL_COLUMNS, lit(0.0), lit(True)).toDF(
            *CELL_COLUMNS, "cost", "pending"
        )
    )
    visited = frontier.limit(0)

    def relax(tile_links: pa.Table, cells: pa.Table) -> pa.Table:
        return _relax_tile(tile_links, cells, tile_bits)

    while not frontier.isEmpty():
        active_tiles = broadcast_if_small(
            frontier.withColumns(tile_exprs).select(*TILE_COLUMNS)
        )
        cells = (
            visited.withColumns(tile_exprs)
            .join(active_tiles, TILE_COLUMNS, "semi")
            .unionByName(frontier.withColumns(tile_exprs))
        )
        tiles = (
            network.join(active_tiles, TILE_COLUMNS, "semi")
            .groupBy(*TILE_COLUMNS)
            .cogroup(cells.groupBy(*TILE_COLUMNS))
        )
        updates = materialize(tiles.applyInArrow(relax, REACHED_SCHEMA))
        visited = visited.unionByName(updates.where("NOT pending"))
        frontier = updates.where("pending")
    return visited.groupBy(*CELL_COLUMNS).agg(F.min("cost").alias("cost"))


def _relax_tile(links: pa.Table, cells: pa.Table, tile_bits: int) -> pa.Table:
    """Propagate pending costs through one tile and its one-cell halo, and return the cells whose cost decreased."""
    width = (1 << tile_bits) + 2
    origin = [
        (cells[name][0].as_py() >> tile_bits << tile_bits) - 1 for name in CELL_COLUMNS
    ]

    def to_flat_indices(table: pa.Table, prefix: str = "") -> np.ndarray:
        row, column = (
            table[prefix + name].to_numpy() - start
            for name, start in zip(CELL_COLUMNS, origin, strict=True)
        )
        return row * width + column

    offsets = np.array(
        [
            lat_delta * width + lon_delta
            for lat_delta in (-1, 0, 1)
            for lon_delta in (-1, 0, 1)
        ]
    )
    weights = np.full((width * width, len(offsets)), np.inf)
    directions = np.searchsorted(
        offsets, to_flat_indices(links, "to_") - to_flat_indices(links)
    )
    np.minimum.at(
        weights, (to_flat_indices(links), directions), links["cost"].to_numpy()
    )

    is_pending = cells["pending"].to_numpy()
    prev_costs = np.full(width * width, np.inf)
    np.minimum.at(
        prev_costs,
        to_flat_indices(cells)[~is_pending],
        cells["cost"].to_numpy()[~is_pending],
    )
    min_costs = prev_costs.copy()
    targets = to_flat_indices(cells)[is_pending]
    costs = cells["cost"].to_numpy()[is_pending]
    while (is_improved := costs < min_costs[targets]).any():
        np.minimum.at(min_costs, targets[is_improved], costs[is_improved])
        frontier = np.unique(targets[is_improved])
        index, direction = np.nonzero(np.isfinite(weights[frontier]))
        targets = frontier[index] + offsets[direction]
        costs = min_costs[frontier[index]] + weights[frontier[index], direction]

    updated = np.flatnonzero(min_costs < prev_costs)
    row, column = np.divmod(updated.astype(np.int32), width)
    in_halo = (row % (width - 1) == 0) | (column % (width - 1) == 0)
    return pa.table(
        [row + origin[0], column + origin[1], min_costs[updated], in_halo],
        [*CELL_COLUMNS, "cost", "pending"],
    )
