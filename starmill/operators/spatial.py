"""Exact geospatial radius searches that avoid all-pairs comparisons in dense areas.

Points are converted to 3D Cartesian coordinates, so the poles and the antimeridian need no special handling and
a great-circle radius becomes a chord length. Space is divided into a grid of cubic cells. Each point searches only
its neighbouring cells, and a dense cell is matched as a whole using its bounding box. Only a dense cell that
crosses the radius is subdivided, into cells a quarter as wide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cos, count, expr, radians, sin

from starmill.operators.frames import union_all, ensure_parallelism
from starmill.runtime import materialize, run_with_metrics

EARTH_RADIUS_METRES = 6_371_000

# A cell with more points than this is aggregated instead of being searched point by point.
DENSE_CELL_THRESHOLD = 32

# Coordinates are in units of level-0 cell widths. The radius is slightly more than a level-0 cell's diagonal,
# and less than half the width of a cell at level -1.
_RADIUS = 1.75
_MAX_LEVEL = 14
_AXES = "xyz"


def _within_radius(offset_sql: str) -> Column:
    """Check that a vector is no longer than the radius. `offset_sql` is a template for its component on axis `{0}`."""
    return expr(
        " + ".join(f"pow({offset_sql.format(axis)}, 2)" for axis in _AXES)
        + f" <= {_RADIUS**2}D"
    )


def _grid_cell(level: int) -> Column:
    return expr(
        "struct("
        + ", ".join(f"floor({axis} * {4.0**level}D) AS {axis}" for axis in _AXES)
        + ")"
    )


def with_position(df: DataFrame, radius_metres: float) -> DataFrame:
    """Add `x`, `y`, `z` and the grid `cell` from `latitude` and `longitude`, scaled for a `radius_metres` search.

    Any two points in the same cell are within that distance of each other.
    """
    sphere_radius = _RADIUS / (2 * math.sin(radius_metres / (2 * EARTH_RADIUS_METRES)))
    lat = radians("latitude")
    lon = radians("longitude")
    xy_radius = sphere_radius * cos(lat)
    position = {
        "x": xy_radius * cos(lon),
        "y": xy_radius * sin(lon),
        "z": sphere_radius * sin(lat),
    }
    return df.withColumns(position).withColumn("cell", _grid_cell(0))


def sum_within_radius(
    points: DataFrame,
    measures: Sequence[str],
    radius_metres: float,
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Sum `measures` within `radius_metres` of each distinct `latitude` and `longitude`, including its own values."""
    coords = ["latitude", "longitude"]
    box_inside = _within_radius("greatest({0} - low_{0}, high_{0} - {0})")
    matches = _search_radius(
        with_position(points, radius_metres),
        coords,
        measures,
        dense_threshold,
        box_inside,
    )
    return matches.groupBy(*coords).agg(*(F.sum(name).alias(name) for name in measures))


def find_linked_cells(
    points: DataFrame, radius_metres: float, dense_threshold: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Return pairs of different cells (`cell`, `other_cell`) with points within `radius_metres` of each other."""
    pair_keys = ["cell", "other_cell"]

    def get_links(matches: DataFrame) -> DataFrame:
        return matches.where("cell < other_cell").select(*pair_keys).distinct()

    def drop_linked(candidates: DataFrame, matches: DataFrame) -> DataFrame:
        return candidates.where("cell < other_cell").join(
            materialize(get_links(matches)), pair_keys, "left_anti"
        )

    witness_inside = _within_radius("{0} - witness.{0}")
    return get_links(
        _search_radius(
            with_position(points, radius_metres),
            ["cell"],
            [],
            dense_threshold,
            witness_inside,
            drop_linked,
        )
    )


def _search_radius(
    points: DataFrame,
    id_columns: Sequence[str],
    measures: Sequence[str],
    dense_threshold: int,
    is_match: Column,
    prune: Callable[
        [DataFrame, DataFrame], DataFrame
    ] = lambda candidates, matches: candidates,
) -> DataFrame:
    """Pair each point's `id_columns` with the individual points in its radius and the dense cells passing `is_match`.

    A dense cell that intersects the radius but fails `is_match` is subdivided for that point, unless `prune`
    drops the pair based on the matches at the current level.
    """
    points = materialize(points)
    probes = ensure_parallelism(points.select(*id_columns, *_AXES))
    for axis in _AXES:
        cell_range = f"sequence(floor(({axis} - {_RADIUS}D) / 4), floor(({axis} + {_RADIUS}D) / 4))"
        probes = probes.selectExpr("*", f"explode({cell_range}) AS near_{axis}")
    probes = probes.selectExpr(
        *id_columns, *_AXES, "struct(near_x AS x, near_y AS y, near_z AS z) AS parent"
    )

    box_intersects = _within_radius("greatest(low_{0} - {0}, {0} - high_{0}, 0)")
    matches = []
    for level in range(_MAX_LEVEL + 1):
        binned = points.withColumns(
            {"parent": _grid_cell(level - 1), "box": _grid_cell(level)}
        )
        dense_cells, metrics = run_with_metrics(
            _find_dense_cells(binned, measures, dense_threshold),
            materialize,
            cells=count("*"),
        )
        if not metrics["cells"] or level == _MAX_LEVEL:
            matches.append(
                probes.join(_points_as_cells(binned, measures), "parent").where(
                    is_match
                )
            )
            break

        sparse_points = _points_as_cells(
            binned.join(dense_cells, "box", "left_anti"), measures
        )
        matches.append(
            probes.join(
                sparse_points.unionByName(dense_cells.drop("box")), "parent"
            ).where(is_match)
        )
        candidates = prune(
            probes.join(dense_cells, "parent").where(box_intersects & ~is_match),
            matches[-1],
        )
        probes = materialize(
            candidates.selectExpr(*id_columns, *_AXES, "box AS parent")
        )
        if probes.isEmpty():
            break
        cells_to_split = materialize(probes.selectExpr("parent AS box").distinct())
        points = materialize(
            binned.join(cells_to_split, "box", "left_semi").drop("parent", "box")
        )
    return union_all(matches)


def _find_dense_cells(
    points: DataFrame, measures: Sequence[str], dense_threshold: int
) -> DataFrame:
    bounds = (
        f"{agg}({axis}) AS {bound}_{axis}"
        for axis in _AXES
        for agg, bound in (("min", "low"), ("max", "high"))
    )
    sums = (f"sum({name}) AS {name}" for name in measures)
    agg_exprs = (
        "count(*) AS _points",
        "min(struct(x, y, z)) AS witness",
        *bounds,
        *sums,
    )
    cells = points.groupBy("parent", "box", col("cell").alias("other_cell")).agg(
        *map(expr, agg_exprs)
    )
    return cells.where(col("_points") > dense_threshold).drop("_points")


def _points_as_cells(points: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Format points like `_find_dense_cells` rows, each its own bounding box and representative point (`witness`)."""
    bounds = (
        f"{axis} AS {bound}_{axis}" for axis in _AXES for bound in ("low", "high")
    )
    return points.selectExpr(
        "parent", "cell AS other_cell", "struct(x, y, z) AS witness", *bounds, *measures
    )
