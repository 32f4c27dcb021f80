"""Exact radius and nearest-neighbor searches on the sphere, implemented as equi-joins on a grid of cubes.

Positions are converted to 3D Cartesian coordinates, where chord length increases with great-circle distance and
the poles and antimeridian need no special handling. Cubes are twice as wide as the search radius, so all of a
point's neighbors lie in the eight cubes around its nearest grid corner.

Cubes with many points and targets are subdivided recursively to avoid an all-pairs comparison. A point probes
a subcube only if the subcube's bounding box is not enough to determine the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by, monotonically_increasing_id

from wardlake.functions.geo import chord_length_m, distance_m, to_cartesian_exprs
from wardlake.operators.combine import union_by_name
from wardlake.operators.lookup import LookupTable
from wardlake.operators.ranking import top_per_group
from wardlake.session import map_concurrently
from wardlake.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_measured,
)

POINT_COLUMNS = ["latitude", "longitude"]

CROWD_TARGETS = 256
CROWD_PAIRS = 1_000_000
"""A cube is dense if it has more than `CROWD_TARGETS` targets and more than `CROWD_PAIRS` candidate pairs."""

SPLITS_PER_AXIS = 4
"""A power of two, so that rounding cannot put a subcube outside its parent cube."""

MIN_CUBE_SIDE_M = 1e-3
"""Targets closer together than this are effectively coincident, so subdividing would not separate them."""

_MARGIN = 1.001
"""Cubes are slightly oversized, so that rounding cannot push a neighbor outside the probed cubes."""

_AXES = "xyz"
_CUBE_KEY = ["_cube"]

ProbePruner = Callable[[DataFrame, DataFrame], DataFrame]
"""Takes the probes and targets in the subcubes of dense cubes; returns the probes to search further."""


def _cube(indexes: Sequence[str]) -> str:
    return f"struct({', '.join(f'{index} AS {axis}' for index, axis in zip(indexes, _AXES))})"


def _target_cube(side_m: float) -> Column:
    return expr(_cube([f"floor(_target_{axis} / {side_m!r}D)" for axis in _AXES]))


def _vector_norm(component_template: str) -> Column:
    """Return the Euclidean norm of a vector whose components are given by a SQL template with an `{axis}` field."""
    components = [component_template.format(axis=axis) for axis in _AXES]
    return expr(
        f"sqrt({' + '.join(f'({component}) * ({component})' for component in components)})"
    )


def _probe_cubes(points: DataFrame, side_m: float) -> DataFrame:
    """Explode each point into one row per `_cube` around its nearest grid corner."""
    corner = [f"floor(_point_{axis} / {side_m!r}D + 0.5D)" for axis in _AXES]
    adjacent_cubes = [
        _cube(indexes)
        for indexes in product(*((f"{index} - 1", index) for index in corner))
    ]
    return points.selectExpr(
        "*", f"explode(array({', '.join(adjacent_cubes)})) AS _cube"
    )


def _probe_subcubes(
    probes: DataFrame, targets: DataFrame, parent_side_m: float
) -> DataFrame:
    """Return one row per probe and non-empty subcube of its cube, with distance bounds to that subcube's targets."""
    bounds = [
        expr(f"{agg}(_target_{axis}) AS _{agg}_{axis}")
        for agg in ("min", "max")
        for axis in _AXES
    ]
    bboxes = targets.groupBy(
        col("_cube").alias("_part"), _target_cube(parent_side_m).alias("_cube")
    ).agg(*bounds)
    return (
        LookupTable(bboxes, _CUBE_KEY)
        .join(probes, "inner")
        .select(
            *POINT_COLUMNS,
            *(f"_point_{axis}" for axis in _AXES),
            col("_part").alias("_cube"),
            _vector_norm(
                "greatest(_min_{axis} - _point_{axis}, _point_{axis} - _max_{axis}, 0)"
            ).alias("_at_least"),
            _vector_norm(
                "greatest(_point_{axis} - _min_{axis}, _max_{axis} - _point_{axis})"
            ).alias("_at_most"),
        )
    )


def _find_dense_cubes(probes: DataFrame, targets: DataFrame) -> MaterializedResult:
    combined = union_by_name(
        [
            probes.selectExpr("_cube", "1 AS probe"),
            targets.selectExpr("_cube", "1 AS target"),
        ]
    )
    counts = combined.groupBy("_cube").agg(
        count("probe").alias("probes"), count("target").alias("targets")
    )
    dense_cubes = counts.filter(
        f"targets > {CROWD_TARGETS} AND double(targets) * greatest(probes, 1) > {CROWD_PAIRS}"
    )
    return materialize_measured(dense_cubes.selectExpr("_cube", "true AS _crowded"))


def _find_pairs_within_radius(
    points: DataFrame, targets: DataFrame, chord_m: float, prune: ProbePruner
) -> DataFrame:
    """Pair each distinct position in `points` with the targets whose chord distance (`_gap`) is at most `chord_m`.

    Targets in subcubes discarded by `prune` are excluded.
    """
    side_m = 2 * chord_m * _MARGIN
    positions = (
        points.select(*POINT_COLUMNS)
        .distinct()
        .selectExpr("*", *to_cartesian_exprs("_point_"))
    )
    targets = targets.selectExpr("*", *to_cartesian_exprs("_target_")).drop(
        *POINT_COLUMNS
    )
    query_points, target_grid = map_concurrently(
        points.sparkSession,
        materialize_measured,
        [positions, targets.withColumn("_cube", _target_cube(side_m))],
    )
    probes = _probe_cubes(query_points.frame, side_m)
    pair_dfs = []
    while (
        side_m > MIN_CUBE_SIDE_M
        and (dense_cubes := _find_dense_cubes(probes, target_grid.frame)).rows
    ):
        flagged = LookupTable(dense_cubes, _CUBE_KEY).join(target_grid.frame)
        pair_dfs.append(
            LookupTable(flagged.filter("_crowded IS NULL"), _CUBE_KEY).join(
                probes, "inner"
            )
        )
        dense_targets = flagged.filter("_crowded").drop("_crowded")
        target_grid = materialize_measured(
            dense_targets.withColumn("_cube", _target_cube(side_m / SPLITS_PER_AXIS))
        )
        subcube_probes = _probe_subcubes(probes, target_grid.frame, side_m).filter(
            col("_at_least") <= chord_m
        )
        probes = prune(
            materialize(subcube_probes.repartition(*POINT_COLUMNS)), target_grid.frame
        )
        side_m /= SPLITS_PER_AXIS
    pair_dfs.append(LookupTable(target_grid, _CUBE_KEY).join(probes, "inner"))
    return (
        union_by_name(pair_dfs)
        .withColumn("_gap", _vector_norm("_target_{axis} - _point_{axis}"))
        .filter(col("_gap") <= chord_m)
    )


def count_within_radius(
    points: DataFrame, targets: DataFrame, radius_m: float, by: str
) -> DataFrame:
    """Return the `count` of targets within `radius_m` of each distinct position in `points`, grouped by `by`.

    Both inputs must have valid `latitude` and `longitude`. Positions with no target in range are omitted.
    Subcubes entirely within the radius are counted from pre-aggregated totals.
    """
    chord_m = chord_length_m(radius_m)
    partial_counts = []

    def count_contained_subcubes(
        probes: DataFrame, dense_targets: DataFrame
    ) -> DataFrame:
        totals = LookupTable(
            dense_targets.groupBy("_cube", by).agg(F.sum("count").alias("count")),
            _CUBE_KEY,
        )
        partial_counts.append(
            totals.join(probes.filter(col("_at_most") <= chord_m), "inner")
        )
        return probes.filter(col("_at_most") > chord_m)

    pairs = _find_pairs_within_radius(
        points,
        targets.groupBy(*POINT_COLUMNS, by).count(),
        chord_m,
        count_contained_subcubes,
    )
    return (
        union_by_name([pairs, *partial_counts])
        .groupBy(*POINT_COLUMNS, by)
        .agg(F.sum("count").alias("count"))
    )


def _prune_subcubes_for_nearest(probes: DataFrame, _: DataFrame) -> DataFrame:
    upper_bound = F.min("_at_most").over(Window.partitionBy(*POINT_COLUMNS))
    return materialize(
        probes.withColumn("_bound", upper_bound).filter("_at_least <= _bound")
    )


def find_nearest(
    points: DataFrame, targets: DataFrame, radius_m: float, tie_break: str
) -> DataFrame:
    """Return each distinct position in `points` with its nearest target's other columns and `distance_m`.

    Coincident targets are deduplicated by lowest `tie_break`. Positions with no target within `radius_m` are omitted.
    Candidate pairs are aggregated map-side, so they are neither sorted nor shuffled.
    """
    deduplicated_targets = top_per_group(targets, POINT_COLUMNS, [tie_break], 1).drop(
        "place"
    )
    lookup = LookupTable(
        deduplicated_targets.withColumn("_id", monotonically_increasing_id()), ["_id"]
    )
    nearest = (
        _find_pairs_within_radius(
            points,
            lookup.rows.select("_id", *POINT_COLUMNS),
            chord_length_m(radius_m),
            _prune_subcubes_for_nearest,
        )
        .groupBy(
            col("latitude").alias("_latitude"), col("longitude").alias("_longitude")
        )
        .agg(min_by("_id", "_gap").alias("_id"))
    )
    return lookup.join(nearest, "inner").select(
        col("_latitude").alias("latitude"),
        col("_longitude").alias("longitude"),
        *targets.drop(*POINT_COLUMNS).columns,
        distance_m("_latitude", "_longitude", *POINT_COLUMNS).alias("distance_m"),
    )
