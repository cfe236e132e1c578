"""Sketches stay within their error bounds, and iterative jobs match a reference implementation."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from tests.helpers import (
    assert_same_rows,
    collect_rows,
    settings,
    run_reference_sql,
    read_table_rows,
)
from weatherframe.catalog import VARIABLES
from weatherframe.operators.demand import popular_locations
from weatherframe.plans import climate, service_reports


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(actual, values_by_group):
    assert {row[:3] for row in actual} == set(values_by_group)
    for row in actual:
        values = sorted(values_by_group[row[:3]])
        assert row[3] == len(values)
        assert list(row[4:]) == sorted(row[4:])
        for column in row.__fields__[4:]:
            quantile = int(column[1:]) / 100
            min_rank = max(math.floor((quantile - 0.001) * len(values)) - 1, 0)
            max_rank = min(math.ceil((quantile + 0.001) * len(values)), len(values) - 1)
            assert values[min_rank] - 1e-9 <= row[column] <= values[max_rank] + 1e-9


def test_weather_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for reading in run_reference_sql(data_dir, "settled_readings"):
        for variable in VARIABLES:
            if None not in (reading["province"], reading[variable]):
                month = reading["local_date"].replace(day=1)
                groups[reading["province"], month, variable].append(reading[variable])
    assert_quantiles(
        climate.approx_weather_quantiles(spark, data_dir).collect(), groups
    )


def test_distinct_demand(spark, data_dir):
    provinces = {
        r["request_id"]: r["province"]
        for r in run_reference_sql(data_dir, "nearest_province")
    }
    location_rows = run_reference_sql(data_dir, "request_locations")
    locations = {
        r["request_id"]: (r["latitude"], r["longitude"]) for r in location_rows
    }
    groups = defaultdict(list)
    for request in read_table_rows(data_dir, "prediction_requests"):
        province = provinces[request["request_id"]]
        day = request["received_at"].date()
        grains = [("province_day", province, day), ("province", province, None)]
        for grain in [*grains, ("total", None, None)] if province else []:
            groups[grain].append(
                (request["caller_id"], locations[request["request_id"]])
            )

    actual = service_reports.approx_distinct_demand(spark, data_dir).collect()
    assert {row[:3]: row.n_requests for row in actual} == {
        g: len(groups[g]) for g in groups
    }
    for row in actual:
        distinct_callers, distinct_locations = map(set, zip(*groups[row[:3]]))
        assert row.n_callers == pytest.approx(len(distinct_callers - {None}), rel=0.03)
        assert row.n_locations == pytest.approx(len(distinct_locations), rel=0.03)


def assert_heavy_hitters(actual, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {row[:2]: row.n_requests for row in actual}
    assert {row.n_total for row in actual} == {total}
    assert {
        location for location in exact_counts if exact_counts[location] >= 0.002 * total
    } <= set(estimated_counts)
    for location, estimate in estimated_counts.items():
        assert exact_counts[location] >= 0.001 * total
        assert abs(estimate - exact_counts[location]) <= 0.0004 * total


def test_popular_locations(spark, data_dir):
    rows = run_reference_sql(data_dir, "default_request_coordinates")
    locations = [(row["latitude"], row["longitude"]) for row in rows]
    actual = service_reports.approx_popular_locations(spark, data_dir).collect()
    assert_heavy_hitters(
        actual, Counter(location for location in locations if None not in location)
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_popular_locations_when_cardinality_exceeds_sketch_capacity(spark, adaptive):
    row_id = col("id")
    latitude = when(row_id % 3 == 0, floor(sqrt(row_id % 90_001))).otherwise(row_id) / 7
    locations_df = (
        spark.range(400_000).select(latitude, lit(1e-7)).toDF("latitude", "longitude")
    )
    exact_counts = {
        row[:2]: row[2]
        for row in locations_df.groupBy(*locations_df.columns).count().collect()
    }
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert_heavy_hitters(popular_locations(locations_df).collect(), exact_counts)


def to_unit_vectors(locations):
    lat, lon = np.radians(locations).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def test_relocated_sites(spark, data_dir):
    provinces = sorted(
        read_table_rows(data_dir, "provinces"), key=lambda site: site["site_ord"]
    )
    site_vectors = to_unit_vectors(
        [(site["site_lat"], site["site_lon"]) for site in provinces]
    )
    locations = [
        (r["latitude"], r["longitude"])
        for r in run_reference_sql(data_dir, "request_locations")
    ]
    request_vectors = to_unit_vectors(
        [location for location in locations if None not in location]
    )

    def assign_nearest_sites():
        distances_km = (
            2
            * 6371
            * np.arcsin(
                np.linalg.norm(request_vectors[:, None] - site_vectors, axis=2).clip(
                    0, 2
                )
                / 2
            )
        )
        nearest = distances_km.round(6).argmin(axis=1)
        return nearest, distances_km[np.arange(len(request_vectors)), nearest]

    request_vectors = request_vectors[assign_nearest_sites()[1] <= 200]
    for _ in range(10):
        nearest, _ = assign_nearest_sites()
        for site in set(nearest):
            vector_sum = request_vectors[nearest == site].sum(axis=0)
            site_vectors[site] = vector_sum / np.linalg.norm(vector_sum)
    nearest, distances_km = assign_nearest_sites()
    expected = [
        {
            "site_ord": province["site_ord"],
            "province": province["province"],
            "new_lat": math.degrees(math.asin(z)),
            "new_lon": math.degrees(math.atan2(y, x)),
            "n_requests": int((nearest == n).sum()),
            "mean_distance_km": (
                round(float(distances_km[nearest == n].mean()), 6)
                if n in nearest
                else None
            ),
        }
        for n, (province, (x, y, z)) in enumerate(zip(provinces, site_vectors))
    ]
    assert_same_rows(
        collect_rows(service_reports.relocate_sites_to_demand(spark, data_dir)),
        expected,
    )
