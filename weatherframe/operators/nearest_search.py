"""Exact spatial joins between two tables that may both be large.

Locations are mapped to the unit sphere, and its bounding cube is divided into grid cells. Chord
distance increases monotonically with great-circle distance, so 3D bounding boxes give valid
distance bounds everywhere, including at the poles and the antimeridian.
"""

from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    min_by,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from weatherframe.functions.numbers import round_to_precision
from weatherframe.functions.sphere import EARTH_RADIUS_KM, haversine_km, to_unit_vector
from weatherframe.operators.keyed import broadcast_if_small, first_per_key, lookup_join
from weatherframe.storage.scratch import checkpoint

LOCATION_COLUMNS = ("latitude", "longitude")

# Unit-sphere tolerance, about 6 mm on Earth. Exceeds the 1 mm precision at which distances tie.
TIE_MARGIN = 1e-9

MAX_BROADCAST_CELLS = 100_000

_AXES = ("x", "y", "z")
_CUBE_SIDE = 2.001
_CELLS_PER_SIDE = 4
_FINEST_LEVEL = 16
_CELL_COUNT_PASSES = (range(1, 9), range(9, _FINEST_LEVEL + 1))
_MAX_TOP_CELLS = 64


def _wrap_angles(*angles: str) -> list[Column]:
    """Reduce angles modulo 360 degrees to avoid precision loss on large values."""
    return [col(angle) % 360 for angle in angles]


def _with_unit_vector(df: DataFrame, latitude: str, longitude: str) -> DataFrame:
    return df.withColumns(
        dict(zip(_AXES, to_unit_vector(*_wrap_angles(latitude, longitude))))
    )


def _cell(level: Column | int) -> Column:
    """Return a row's cell ID. Level 0 is the whole cube; each level splits every side into four."""
    cells_per_unit = F.pow(lit(_CELLS_PER_SIDE), lit(level)) / _CUBE_SIDE
    return xxhash64(*(floor((col(axis) + 1) * cells_per_unit) for axis in _AXES))


def _bounding_box(prefix: str) -> list[Column]:
    """Return aggregate expressions for the axis-aligned bounding box of a group's points."""
    agg_funcs = {"low": F.min, "high": F.max}
    return [
        agg_funcs[bound](axis).alias(f"{prefix}_{bound}_{axis}")
        for axis, bound in product(_AXES, agg_funcs)
    ]


def _vector_norm(part: str) -> Column:
    """Return a vector's Euclidean norm, given the SQL template ``part`` for each ``{axis}``."""
    return sqrt(expr(" + ".join(f"pow({part.format(axis=axis)}, 2)" for axis in _AXES)))


def _count_sites_per_cell(sites: DataFrame, levels: range) -> list[Row]:
    """Count sites per cell at the finest of ``levels`` and roll up to per-level statistics."""
    min_corner = (F.min(axis).alias(axis) for axis in _AXES)
    finest_counts = sites.groupBy(_cell(levels[-1])).agg(
        count("*").alias("n"), *min_corner
    )
    exploded = finest_counts.withColumn("level", explode(lit(list(levels))))
    cell_counts = exploded.groupBy("level", _cell(col("level"))).agg(
        F.sum("n").alias("n")
    )
    level_stats = cell_counts.groupBy("level").agg(
        count("*").alias("n_cells"),
        F.max("n").alias("fullest"),
        F.sum("n").alias("n_sites"),
    )
    return sorted(level_stats.collect())


def _select_search_levels(
    sites: DataFrame, leaf_size: int
) -> tuple[dict[int, int], int]:
    """Return the occupied cell count for each level to search, and the total number of sites.

    Levels run from the last with at most ``_MAX_TOP_CELLS`` cells to the first where no cell has
    more than ``leaf_size`` sites.
    """
    level_stats = []
    for levels in _CELL_COUNT_PASSES:
        level_stats += _count_sites_per_cell(sites, levels)
        if not level_stats or level_stats[-1].fullest <= leaf_size:
            break
    if not level_stats:
        return {1: 0}, 0
    leaf_level = min(
        (row.level for row in level_stats if row.fullest <= leaf_size),
        default=_FINEST_LEVEL,
    )
    top_level = max(
        row.level
        for row in level_stats
        if row.n_cells <= _MAX_TOP_CELLS and row.level <= leaf_level
    )
    return {
        row.level: row.n_cells
        for row in level_stats
        if top_level <= row.level <= leaf_level
    }, level_stats[0].n_sites


def _expand_frontier(
    frontier: DataFrame, children: DataFrame, n_children: int
) -> DataFrame:
    """Replace each area's candidate cells with the child cells that may contain a nearest site.

    ``reach`` is an upper bound on the nearest-site distance for every location in the area.
    Children whose bounding boxes lie beyond that bound are pruned.
    """
    frontier = frontier.withColumnRenamed("cell", "parent")
    if n_children <= MAX_BROADCAST_CELLS:
        pairs = frontier.join(broadcast(children), "parent")
    else:
        pairs = lookup_join(frontier, children, ["parent"], "inner")
    min_box_distance = _vector_norm(
        "greatest(site_low_{axis} - area_high_{axis}, area_low_{axis} - site_high_{axis}, 0)"
    )
    max_site_distance = _vector_norm(
        "greatest(one_site.{axis} - area_low_{axis}, area_high_{axis} - one_site.{axis})"
    )
    within_bound = min_box_distance <= col("reach") + TIE_MARGIN
    upper_bound = least(
        "reach", F.min(max_site_distance).over(Window.partitionBy("area"))
    )
    return (
        pairs.filter(within_bound).withColumn("reach", upper_bound).filter(within_bound)
    )


def _candidate_sites(
    locations: DataFrame, sites: DataFrame, leaf_size: int
) -> DataFrame:
    """Join each location to a small set of candidate nearest sites."""
    cells_per_level, n_sites = _select_search_levels(sites, leaf_size)
    leaf_level = max(cells_per_level)
    locations = locations.withColumn("area", _cell(leaf_level + 1))
    frontier = locations.groupBy("area").agg(
        *_bounding_box("area"),
        F.min(_cell(0)).alias("cell"),
        lit(float("inf")).alias("reach"),
    )
    site_aggs = [
        *_bounding_box("site"),
        min_by(struct(*_AXES), "site_ord").alias("one_site"),
    ]
    for parent_level, level in pairwise([0, *cells_per_level]):
        cells = sites.groupBy(
            _cell(parent_level).alias("parent"), _cell(level).alias("cell")
        )
        frontier = _expand_frontier(
            frontier, cells.agg(*site_aggs), cells_per_level[level]
        ).select(*frontier.columns)
    leaf_sites = sites.groupBy(
        _cell(leaf_level).alias("parent"), "site_ord", "site_lat", "site_lon"
    )
    candidates = _expand_frontier(frontier, leaf_sites.agg(*site_aggs), n_sites)
    candidates = candidates.select("area", "site_ord", "site_lat", "site_lon")
    return lookup_join(locations, candidates, ["area"], "inner")


def has_coordinates() -> Column:
    """Return whether both ``latitude`` and ``longitude`` are non-null."""
    return col("latitude").isNotNull() & col("longitude").isNotNull()


def distance_to_site() -> Column:
    """Return the distance in km from a row's location to its ``site_lat`` and ``site_lon``."""
    return haversine_km(*map(col, (*LOCATION_COLUMNS, "site_lat", "site_lon")))


def search_nearest(df: DataFrame, sites: DataFrame, leaf_size: int = 32) -> DataFrame:
    """Add the nearest site's ``site_ord`` and ``distance_km``, with no distance limit.

    Distances are compared to six decimals and ties go to the lowest ``site_ord``. Both columns
    are null for a row without coordinates, or if there are no sites.

    Locations are deduplicated, and nearby ones are grouped into areas that are searched together.
    The search descends from coarse to fine cells with one equi-join per level, pruning cells that
    cannot contain the nearest site. Its depth adapts to site density, so the cost per location is
    logarithmic in the number of sites.
    """
    distinct_sites = sites.groupBy("site_lat", "site_lon").agg(
        F.min("site_ord").alias("site_ord")
    )
    candidates = _candidate_sites(
        checkpoint(
            _with_unit_vector(
                df.select(*LOCATION_COLUMNS).filter(has_coordinates()).distinct(),
                *LOCATION_COLUMNS,
            )
        ),
        checkpoint(_with_unit_vector(distinct_sites, "site_lat", "site_lon")),
        leaf_size,
    )
    distance_km = haversine_km(
        *_wrap_angles(*LOCATION_COLUMNS), col("site_lat"), col("site_lon")
    )
    with_distances = candidates.select(
        *LOCATION_COLUMNS, "site_ord", distance_km.alias("distance_km")
    )
    rounded = with_distances.withColumn("_km", round_to_precision(col("distance_km")))
    nearest = first_per_key(rounded, LOCATION_COLUMNS, ["_km", "site_ord"]).drop("_km")
    return lookup_join(df, broadcast_if_small(nearest), LOCATION_COLUMNS)


def join_sites_within_radius(
    df: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Join each row to every site within a radius, adding ``distance_km`` to six decimals.

    The cell size matches the radius, so each site is compared only with rows in its 27-cell
    neighbourhood.
    """
    cell_size = radius_km / EARTH_RADIUS_KM + TIE_MARGIN
    cell_indices = {axis: floor(col(axis) / cell_size) for axis in _AXES}
    site_cells = _with_unit_vector(sites, "site_lat", "site_lon")
    for axis, index in cell_indices.items():
        site_cells = site_cells.withColumn(
            axis, explode(sequence(index - 1, index + 1))
        )
    candidates = lookup_join(
        _with_unit_vector(df, *LOCATION_COLUMNS).withColumns(cell_indices),
        site_cells,
        _AXES,
        "inner",
    )
    with_distances = candidates.drop(*_AXES).withColumn(
        "distance_km", round_to_precision(distance_to_site())
    )
    return with_distances.filter(col("distance_km") <= radius_km)
