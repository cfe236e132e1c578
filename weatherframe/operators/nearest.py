"""Match locations to the nearest province site or weather point."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    get,
    lit,
    struct,
    transform,
    when,
    width_bucket,
)

from weatherframe.functions.numbers import round_to_precision
from weatherframe.functions.sphere import haversine_km
from weatherframe.operators.frames import (
    literal_struct_array,
    literal_dataframe,
    with_column_evaluated_once,
)
from weatherframe.operators.keyed import lookup_join
from weatherframe.operators.nearest_search import (
    LOCATION_COLUMNS,
    TIE_MARGIN,
    distance_to_site,
    has_coordinates,
    search_nearest,
)
from weatherframe.sources.provinces import create_provinces_df
from weatherframe.sources.tables import SCHEMAS
from weatherframe.storage.scratch import checkpoint

MAX_BROADCAST_SITES = 512


def _unit_vectors(locations: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(locations).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


@dataclass(frozen=True)
class _Grid:
    """A ``side`` by ``side`` grid over a bounding box, with cell IDs starting at ``first_cell``."""

    low: np.ndarray
    high: np.ndarray
    side: int
    first_cell: int

    def cell(self) -> Column:
        """Return the cell ID for a row's location, or null if it is outside the grid."""
        row, column = (
            width_bucket(name, lit(float(low)), lit(float(high)), self.side) - 1
            for name, low, high in zip(LOCATION_COLUMNS, self.low, self.high)
        )
        in_bounds = row.between(0, self.side - 1) & column.between(0, self.side - 1)
        return when(in_bounds, self.first_cell + row * self.side + column)

    def shortlists(self, site_locations: np.ndarray) -> pa.Table:
        """Return the indices of the candidate nearest sites for each cell.

        A site is pruned if the entire cell lies beyond the bisecting plane between that site and
        the site nearest to the cell's centre.
        """
        cell_size = (self.high - self.low) / self.side
        cells = np.indices((self.side, self.side)).reshape(2, -1).T
        cell_radius = np.radians(np.hypot(*cell_size) / 2)
        site_vectors = _unit_vectors(site_locations)
        cosines = np.einsum(
            "ca,sa->cs",
            _unit_vectors(self.low + (cells + 0.5) * cell_size),
            site_vectors,
        )
        cosine_gaps = cosines.max(axis=1, keepdims=True) - cosines
        site_distances = np.linalg.norm(site_vectors[:, None] - site_vectors, axis=2)[
            cosines.argmax(axis=1)
        ]
        is_candidate = cosine_gaps <= site_distances * cell_radius + TIE_MARGIN
        offsets = np.concatenate([[0], is_candidate.sum(axis=1).cumsum()])
        candidates = pa.ListArray.from_arrays(
            offsets.astype("int32"), is_candidate.nonzero()[1].astype("int32")
        )
        return pa.table(
            {"_cell": self.first_cell + np.arange(len(cells)), "_shortlist": candidates}
        )


def _snap_by_grid(df: DataFrame, sites: list[dict]) -> DataFrame:
    """Find the nearest site by grid cell, comparing distances only if it has several candidates."""
    locations = np.array([(site["site_lat"], site["site_lon"]) for site in sites])
    local_grid = _Grid(
        locations.min(axis=0) - 1, locations.max(axis=0) + 1, side=96, first_cell=0
    )
    global_grid = _Grid(
        np.full(2, -180.0), np.full(2, 180.0), side=48, first_cell=local_grid.side**2
    )
    cell_candidates = pa.concat_tables(
        [local_grid.shortlists(locations), global_grid.shortlists(locations)]
    )
    with_candidates = df.withColumn(
        "_cell", coalesce(local_grid.cell(), global_grid.cell())
    ).join(broadcast(df.sparkSession.createDataFrame(cell_candidates)), "_cell", "left")

    def compute_distance_km(site: Column) -> Column:
        return haversine_km(
            *map(col, LOCATION_COLUMNS), site["site_lat"], site["site_lon"]
        )

    all_sites = literal_struct_array(sites, SCHEMAS["provinces"])
    candidates = coalesce(
        transform("_shortlist", lambda index: get(all_sites, index)), all_sites
    )
    with_distances = transform(
        candidates,
        lambda site: struct(
            round_to_precision(compute_distance_km(site)), site.alias("site")
        ),
    )
    nearest = when(
        array_size("_shortlist") == 1, get(all_sites, get("_shortlist", 0))
    ).when(has_coordinates(), array_min(with_distances)["site"])
    return with_column_evaluated_once(with_candidates, "_site", nearest).select(
        *df.columns,
        "_site.site_ord",
        "_site.province",
        compute_distance_km(col("_site")).alias("distance_km"),
    )


class SiteIndex:
    """A spatial index for nearest-site lookups.

    Up to ``max_broadcast`` sites are broadcast as a fixed-size grid, so the lookup needs no
    shuffle. Larger tables are searched with shuffle joins.
    """

    def __init__(
        self, sites: DataFrame, max_broadcast: int = MAX_BROADCAST_SITES
    ) -> None:
        sites = sites.select("site_ord", "province", "site_lat", "site_lon")
        first_sites = sites.orderBy("site_ord").take(max_broadcast + 1)
        if len(first_sites) <= max_broadcast:
            self._listed = [site.asDict() for site in first_sites]
            self.sites = literal_dataframe(
                sites.sparkSession, self._listed, SCHEMAS["provinces"]
            )
        else:
            self._listed = None
            self.sites = checkpoint(sites)

    def snap(self, df: DataFrame) -> DataFrame:
        """Add the nearest site's ``site_ord``, ``province`` and ``distance_km`` to each row.

        Distances are compared to six decimals and ties go to the lowest ``site_ord``. There is no
        distance limit. The added columns are null if ``latitude`` or ``longitude`` is null.
        """
        if self._listed:
            return _snap_by_grid(df, self._listed)
        if self._listed is not None:
            dtypes = {"site_ord": "long", "province": "string", "distance_km": "double"}
            return df.withColumns(
                {name: lit(None).cast(dtypes[name]) for name in dtypes}
            )
        province_names = self.sites.select("site_ord", "province")
        return lookup_join(search_nearest(df, self.sites), province_names, ["site_ord"])


def build_site_index(
    spark: SparkSession, sites: SiteIndex | DataFrame | None
) -> SiteIndex:
    """Return an index for ``sites``, defaulting to the built-in provinces."""
    if isinstance(sites, SiteIndex):
        return sites
    return SiteIndex(create_provinces_df(spark) if sites is None else sites)


def nearest_province(
    df: DataFrame, sites: SiteIndex | DataFrame | None = None
) -> DataFrame:
    """Add the nearest ``province`` and its ``distance_km``; see :func:`build_site_index`."""
    return build_site_index(df.sparkSession, sites).snap(df).drop("site_ord")


def with_nearest_point(df: DataFrame, points: DataFrame) -> DataFrame:
    """Add the nearest weather point's ``point_id`` and ``distance_km``; ties go to the lowest ID."""
    sites = points.select("point_id", "latitude", "longitude")
    nearest = search_nearest(df, sites.toDF("site_ord", "site_lat", "site_lon"))
    return nearest.withColumnRenamed("site_ord", "point_id")


def points_by_location(points: DataFrame) -> DataFrame:
    """Return the lowest ``point_id`` for each distinct ``latitude`` and ``longitude``."""
    return points.groupBy("latitude", "longitude").agg(
        F.min("point_id").alias("point_id")
    )


def compare_registered_provinces(points: DataFrame, sites: DataFrame) -> DataFrame:
    """Compare each point's registered province with its nearest province."""
    registered = lookup_join(points, sites.drop("site_ord"), ["province"]).select(
        "point_id",
        "latitude",
        "longitude",
        col("province").alias("registered_province"),
        distance_to_site().alias("registered_km"),
    )
    provinces_match = col("registered_province") == col("province")
    return nearest_province(registered, sites).select(
        "point_id",
        "registered_province",
        "registered_km",
        col("province").alias("nearest_province"),
        col("distance_km").alias("nearest_km"),
        when(col("registered_km").isNotNull(), provinces_match).alias("agrees"),
    )
