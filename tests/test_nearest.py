"""Tests that spatial lookups match a brute-force search over all location-site pairs."""

import random

import pytest

from tests.helpers import (
    create_df,
    reference_distance_km,
    collect_rows,
    run_reference_sql,
)
from weatherframe.operators import nearest_search
from weatherframe.operators.nearest import SiteIndex, nearest_province
from weatherframe.operators.nearest_search import (
    search_nearest,
    join_sites_within_radius,
)
from weatherframe.plans.request_cleaning import nearest_builtin_province
from weatherframe.sources.provinces import create_provinces_df

LOCATIONS_SCHEMA = "id bigint, latitude double, longitude double"


def random_locations(rng, n, include_global):
    """Generate locations in one country, in a dense cluster and, if ``include_global``, worldwide."""
    country_points = [(rng.uniform(8, 23), rng.uniform(104, 109)) for _ in range(n)]
    cluster_points = [
        (rng.gauss(10.76, 1e-4), rng.gauss(106.66, 1e-4)) for _ in range(n)
    ]
    global_points = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n // 4)
    ]
    edge_cases = [(90.0, 0.0), (-90.0, 10.0), (5.0, 179.99), (5.0, -180.0)]
    return (
        country_points
        + cluster_points
        + country_points[:5]
        + (global_points + edge_cases if include_global else [])
    )


def generate_sites(rng, n, include_global):
    locations = random_locations(rng, n, include_global)
    rng.shuffle(locations)
    return [
        (site_ord, f"site {site_ord}", lat, lon)
        for site_ord, (lat, lon) in enumerate(locations)
    ]


def generate_query_locations(rng, sites):
    midpoints = [
        ((a[2] + b[2]) / 2, (a[3] + b[3]) / 2) for a, b in zip(sites, sites[1:20])
    ]
    out_of_range = [(106.0, 10.0), (370.0, -614.0), (-200.0, 180.0), (180.0, 180.0)]
    return [
        (n, *coords)
        for n, coords in enumerate(
            random_locations(rng, 200, True) + midpoints + out_of_range
        )
    ]


def assert_nearest(actual, sites):
    for row in actual:
        distances = {
            s[0]: reference_distance_km(row["latitude"], row["longitude"], s[2], s[3])
            for s in sites
        }
        assert row["site_ord"] == min(
            distances, key=lambda site: (round(distances[site], 6), site)
        )
        assert row["distance_km"] == pytest.approx(distances[row["site_ord"]], abs=1e-7)


@pytest.mark.parametrize("spread", [False, True])
@pytest.mark.parametrize("max_broadcast", [512, 10])
def test_snap_with_broadcast_and_join_strategies(spark, spread, max_broadcast):
    rng = random.Random(1)
    sites = generate_sites(rng, 100, spread)
    locations = generate_query_locations(rng, sites)
    index = SiteIndex(create_df(spark, "provinces", sites), max_broadcast)
    actual = collect_rows(index.snap(create_df(spark, LOCATIONS_SCHEMA, locations)))
    assert sorted(row["id"] for row in actual) == list(range(len(locations)))
    assert all(row["province"] == f"site {row['site_ord']}" for row in actual)
    assert_nearest(actual, sites)


@pytest.mark.parametrize("max_broadcast_cells", [100_000, 0])
def test_search_nearest_with_many_index_levels(spark, monkeypatch, max_broadcast_cells):
    monkeypatch.setattr(nearest_search, "MAX_BROADCAST_CELLS", max_broadcast_cells)
    rng = random.Random(2)
    sites = generate_sites(rng, 1000, False)
    locations = create_df(spark, LOCATIONS_SCHEMA, generate_query_locations(rng, sites))
    actual = search_nearest(
        locations, create_df(spark, "provinces", sites), leaf_size=2
    )
    assert_nearest(collect_rows(actual), sites)


@pytest.mark.parametrize("max_broadcast", [512, 1])
def test_snap_breaks_ties_by_site_order_and_leaves_null_locations_unmatched(
    spark, max_broadcast
):
    sites = create_df(
        spark, "provinces", [(2, "A", 10.0, 106.0), (1, "Z", 10.0, 107.0 + 1e-12)]
    )
    locations = create_df(
        spark,
        LOCATIONS_SCHEMA,
        [(1, 10.0, 106.5), (2, None, 106.0), (3, 1e300, -1e300)],
    )
    rows_by_id = {
        row["id"]: row
        for row in collect_rows(SiteIndex(sites, max_broadcast).snap(locations))
    }
    assert rows_by_id[1]["province"] == "Z"
    assert (rows_by_id[2]["province"], rows_by_id[2]["distance_km"]) == (None, None)
    assert rows_by_id[3]["province"] is not None


def test_builtin_provinces(spark):
    expected = {
        (10.7626, 106.6602): ("Hồ Chí Minh", 0.0),
        (21.03, 105.85): ("Hà Nội", 0.467),
        (15.88, 108.33): ("Đà Nẵng", 23.722),
        (10.22, 103.96): ("Kiên Giang", 124.851),
        (48.8566, 2.3522): ("Lai Châu", 8921.351),
        (0.0, 0.0): ("Điện Biên", 11353.73),
    }
    snapped = nearest_province(
        create_df(spark, "latitude double, longitude double", expected)
    )
    assert {
        row[:2]: (row[2], round(row[3], 3)) for row in snapped.collect()
    } == expected


def test_every_builtin_site_snaps_to_itself(spark):
    builtin_sites = create_provinces_df(spark).toDF(
        "own_ord", "own_name", "latitude", "longitude"
    )
    for row in nearest_province(builtin_sites).collect():
        assert (row.province, row.distance_km) == (row.own_name, 0)


def test_every_request_gets_its_nearest_builtin_province(spark, awkward_dir):
    sites = create_provinces_df(spark).collect()
    assert len({site.province for site in sites}) == 63
    actual = dict(
        nearest_builtin_province(spark, awkward_dir).drop("distance_km").collect()
    )
    for request in run_reference_sql(awkward_dir, "request_locations"):
        request_id, *location = request.values()
        nearest = None
        if None not in location:
            nearest = min(
                sites, key=lambda s: round(reference_distance_km(*location, *s[2:]), 6)
            ).province
        assert actual[request_id] == nearest


def test_join_sites_within_radius(spark):
    rng = random.Random(3)
    sites = generate_sites(rng, 40, True)
    locations = generate_query_locations(rng, sites)
    pairs = join_sites_within_radius(
        create_df(spark, LOCATIONS_SCHEMA, locations),
        create_df(spark, "provinces", sites),
        100,
    )
    expected = [
        (location[0], site[0])
        for location in locations
        for site in sites
        if reference_distance_km(*location[1:], *site[2:]) <= 100
    ]
    assert sorted(pairs.select("id", "site_ord").collect()) == sorted(expected)
