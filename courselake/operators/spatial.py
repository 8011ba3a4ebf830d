"""Exact geospatial proximity queries without an all-pairs comparison.

Points are indexed in a grid of cubic cells in earth-centred coordinates, which avoids special cases at
the poles and the date line. Chord distance increases with great-circle distance, so cells can be pruned
by the bounding box of their points; exact distances are computed only for the remaining cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.geo import chord_to_arc_m, to_cartesian, arc_to_chord_m
from courselake.operators.graphs import connected_components
from courselake.operators.joins import skew_join, spread
from courselake.sources.scratch import stored

# A search starts on the finest grid with at most this many cells per kind, and ends on the
# coarsest one with at most this many sites per cell.
FAN_OUT = 32

_AXES = ("x", "y", "z")
# Cell edge lengths in metres, from a cell that covers an octant of the earth down to one metre.
_CELL_SIZES = [4.0**level for level in range(12, -1, -1)]
# Covers floating-point error and the rounding of distances to whole metres.
_TOLERANCE_M = 1.5


def cluster_by_distance(points: DataFrame, max_distance_m: float) -> DataFrame:
    """Add a ``cluster`` label using single-linkage clustering, linking points at most ``max_distance_m`` apart.

    ``points`` must have a ``position`` struct. Cells are small enough that all points within one are
    connected. Two neighbouring cells are connected as soon as one pair of their points is found in range.
    """
    max_chord_m = arc_to_chord_m(max_distance_m)
    indexed_points = stored(
        _with_cartesian_coordinates(points).withColumn(
            "cube", _cell_index(0.999 * max_chord_m / math.sqrt(3))
        )
    )
    locations = indexed_points.select("cube", *_AXES).distinct()
    bounding_boxes = locations.groupBy(F.col("cube").alias("other_cube")).agg(
        *_bounding_box()
    )

    offsets = F.array(
        *[
            F.array(*map(F.lit, offset))
            for offset in product(range(-2, 3), repeat=3)
            if offset > (0, 0, 0)
        ]
    )
    neighbour_index = [
        (F.col("other_cube")[axis] + F.col("step")[index]).alias(axis)
        for index, axis in enumerate(_AXES)
    ]
    neighbour_cells = bounding_boxes.withColumn("step", F.explode(offsets)).withColumn(
        "cube", F.struct(*neighbour_index)
    )
    probes = skew_join(
        locations,
        neighbour_cells,
        "cube",
        condition=_min_box_distance() <= max_chord_m + _TOLERANCE_M,
    )
    other_points = locations.select(
        F.col("cube").alias("other_cube"), *_as_other_point()
    )
    edges = skew_join(
        probes,
        other_points,
        "other_cube",
        "semi",
        condition=_distance_to_other_point() <= max_chord_m,
    )

    labels = connected_components(
        edges.select(F.col("cube").alias("first"), F.col("other_cube").alias("second"))
    )
    labelled = skew_join(
        indexed_points, labels.withColumnRenamed("node", "cube"), "cube", "left"
    )
    return labelled.select(
        *points.columns, F.coalesce("component", "cube").alias("cluster")
    )


def find_nearest_sites(
    queries: DataFrame, sites: DataFrame, radius_m: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """For each query, find the nearest site of its kind and the total weight of such sites within ``radius_m``.

    ``queries`` has ``origin``, ``kind`` and ``position``; ``sites`` has ``site``, ``kind``,
    ``position`` and ``weight``. The result has ``origin``, ``kind``, ``site``, ``distance_m`` and
    ``weight_nearby``. Distances are rounded to whole metres, and ties are broken by the smallest ``site``.

    Each query traverses progressively finer grids. At each level it prunes cells that can contain neither
    the nearest site nor an uncounted site within the radius. Cells entirely within the radius are counted
    using their pre-aggregated weight, so a query never scans every site in a dense cluster.
    """
    locations = sites.groupBy("kind", "position").agg(
        F.min("site").alias("site"), F.sum("weight").alias("weight")
    )
    locations = stored(_with_cartesian_coordinates(locations))

    frontier = spread(
        _with_cartesian_coordinates(queries).drop("position"), "origin", "kind"
    )
    frontier = frontier.withColumns({"counted": F.lit(False), "total": F.lit(0)})
    join_keys, parent_cell_size = ["kind"], None
    for cell_size in _select_cell_sizes(locations, fan_out):
        frontier = _prune_cells(
            skew_join(
                frontier, _build_grid(locations, cell_size, parent_cell_size), join_keys
            ),
            arc_to_chord_m(radius_m),
        )
        join_keys = ["kind", "outer"]
        parent_cell_size = cell_size

    leaves = locations.select(
        "kind",
        _cell_index(parent_cell_size).alias("outer"),
        "site",
        "weight",
        *_as_other_point(),
    )
    is_nearby = ~F.col("counted") & (F.col("distance_m") <= radius_m)
    return (
        skew_join(frontier, leaves, join_keys)
        .withColumn(
            "distance_m", F.floor(chord_to_arc_m(_distance_to_other_point()) + 0.5)
        )
        .groupBy("origin", "kind")
        .agg(
            F.min(F.struct("distance_m", "site")).alias("nearest"),
            (
                F.max("total") + F.sum(F.when(is_nearby, F.col("weight")).otherwise(0))
            ).alias("weight_nearby"),
        )
        .select("origin", "kind", "nearest.site", "nearest.distance_m", "weight_nearby")
    )


def _prune_cells(candidates: DataFrame, chord_radius_m: float) -> DataFrame:
    """Keep the cells a query still has to expand, and add the weight of those fully within its radius to ``total``.

    The distance to any cell's representative site is an upper bound on the distance to the nearest site.
    """
    query_window = Window.partitionBy("origin", "kind")
    is_inside = ~F.col("counted") & (F.col("far") <= chord_radius_m)
    may_be_nearest = F.col("near") <= F.col("bound") + _TOLERANCE_M
    may_be_nearby = ~F.col("counted") & (F.col("near") <= chord_radius_m + _TOLERANCE_M)
    return (
        candidates.withColumns(
            {"near": _min_box_distance(), "far": _max_box_distance()}
        )
        .withColumns(
            {
                "bound": F.min(_distance_to_other_point()).over(query_window),
                "total": F.col("total")
                + F.sum(F.when(is_inside, F.col("weight")).otherwise(0)).over(
                    query_window
                ),
                "counted": F.col("counted") | is_inside,
            }
        )
        .filter(may_be_nearest | may_be_nearby)
        .select(
            "origin", "kind", *_AXES, "counted", "total", F.col("cube").alias("outer")
        )
    )


def _build_grid(
    locations: DataFrame, cell_size: float, parent_cell_size: float | None
) -> DataFrame:
    """Compute the total weight, bounding box, representative site and parent cell (``outer``) per kind and cell."""
    representative_coords = [
        F.min_by(axis, F.xxhash64("site")).alias(f"other_{axis}") for axis in _AXES
    ]
    cells = locations.groupBy(
        "kind",
        _cell_index(cell_size).alias("cube"),
        _cell_index(parent_cell_size or cell_size).alias("outer"),
    )
    return stored(
        cells.agg(
            F.sum("weight").alias("weight"), *_bounding_box(), *representative_coords
        )
    )


def _select_cell_sizes(locations: DataFrame, fan_out: int) -> list[float]:
    """Select the grid levels to traverse, based on each level's maximum cells per kind and sites per cell."""
    grid_stats = (
        locations.withColumn("side", F.explode(F.lit(_CELL_SIZES)))
        .groupBy("side", "kind", _cell_index(F.col("side")))
        .agg(F.count("*").alias("sites"))
        .groupBy("side", "kind")
        .agg(F.count("*").alias("cubes"), F.max("sites").alias("sites"))
        .groupBy("side")
        .agg(F.max("cubes").alias("cubes"), F.max("sites").alias("sites"))
        .collect()
    )
    start_size = min(
        (grid.side for grid in grid_stats if grid.cubes <= fan_out),
        default=_CELL_SIZES[0],
    )
    end_size = max(
        (grid.side for grid in grid_stats if grid.sites <= fan_out),
        default=_CELL_SIZES[-1],
    )
    return (
        [
            size
            for size in _CELL_SIZES
            if min(start_size, end_size) <= size <= start_size
        ]
        if grid_stats
        else [start_size]
    )


def _with_cartesian_coordinates(points: DataFrame) -> DataFrame:
    return points.withColumns(to_cartesian(F.col("position")))


def _cell_index(cell_size: Column | float) -> Column:
    return F.struct(*[F.floor(F.col(axis) / cell_size).alias(axis) for axis in _AXES])


def _bounding_box() -> list[Column]:
    return [
        aggregate(axis).alias(f"{name}_{axis}")
        for axis in _AXES
        for name, aggregate in (("low", F.min), ("high", F.max))
    ]


def _min_box_distance() -> Column:
    """Return the minimum distance from a row's point to any point in the row's bounding box."""
    return _box_distance(
        lambda point, low, high: F.greatest(low - point, point - high, F.lit(0.0))
    )


def _max_box_distance() -> Column:
    """Return the maximum distance from a row's point to any point in the row's bounding box."""
    return _box_distance(lambda point, low, high: F.greatest(point - low, high - point))


def _box_distance(axis_distance: Callable[[Column, Column, Column], Column]) -> Column:
    return _euclidean_norm(
        *[
            axis_distance(F.col(axis), F.col(f"low_{axis}"), F.col(f"high_{axis}"))
            for axis in _AXES
        ]
    )


def _as_other_point() -> list[Column]:
    return [F.col(axis).alias(f"other_{axis}") for axis in _AXES]


def _distance_to_other_point() -> Column:
    return _euclidean_norm(*[F.col(axis) - F.col(f"other_{axis}") for axis in _AXES])


def _euclidean_norm(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)
