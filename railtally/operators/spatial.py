"""Exact nearest-neighbor search on the globe, without a cross join."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.geo import EARTH_RADIUS_KM, chord_distance, great_circle_km
from railtally.operators.summaries import summarize

# Cell edge length per grid level, in Earth radii: the first covers the globe, the last is 12 m.
_GRID_CELL_SIZES = tuple(4 / 8**level for level in range(8))

# Distances that round to the same meter tie, so candidates within this margin must not be pruned.
_TIE_TOLERANCE = 0.002 / EARTH_RADIUS_KM


def find_nearest_neighbors(places: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the nearest ``candidate`` and its ``distance_km`` for each ``place``.

    Both inputs have a unit vector ``position``. Distances are compared in whole meters, and ties go
    to the smallest candidate. The search descends through the occupied cells of a hierarchical 3D
    grid, pruning a cell for a place once nothing in it can beat a candidate found in another cell.
    """
    points = summarize(
        candidates, [F.col("position").alias("spot")], candidate=F.min("candidate")
    )
    frontier = places.select(
        "place", "position", _grid_cell("position", _GRID_CELL_SIZES[0]).alias("cube")
    )
    for parent_size, child_size in zip(_GRID_CELL_SIZES, _GRID_CELL_SIZES[1:]):
        occupied_cells = summarize(
            points,
            [
                _grid_cell("spot", parent_size).alias("cube"),
                _grid_cell("spot", child_size).alias("inner_cube"),
            ],
            sample=F.min("spot"),
        )
        distance = chord_distance(F.col("position"), F.col("sample"))
        min_distance = F.min(distance).over(Window.partitionBy("place"))
        frontier = (
            frontier.join(occupied_cells, "cube")
            .withColumn("excess", distance - min_distance)
            .filter(F.col("excess") <= child_size * math.sqrt(3) + _TIE_TOLERANCE)
            .select("place", "position", F.col("inner_cube").alias("cube"))
        )
    pairs = frontier.join(
        points.withColumn("cube", _grid_cell("spot", _GRID_CELL_SIZES[-1])), "cube"
    )
    distance_km = great_circle_km(F.col("position"), F.col("spot"))
    sort_key = F.struct(
        F.round(distance_km * 1000), "candidate", distance_km.alias("distance_km")
    )
    return summarize(pairs, ["place"], best=F.min(sort_key)).select(
        "place", "best.candidate", "best.distance_km"
    )


def _grid_cell(position_col: str, size: float) -> Column:
    return F.struct(
        *(F.floor((F.col(position_col)[axis] + 2) / size).alias(axis) for axis in "xyz")
    )
