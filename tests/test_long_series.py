"""Tests that partitioning large groups into slices and blocks does not change results."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, last, when

from tests.helpers import (
    assert_same_rows,
    time_at,
    create_df,
    collect_rows,
    run_reference_sql,
    read_table_rows,
)
from weatherframe.catalog import VARIABLES
from weatherframe.operators import quality
from weatherframe.operators.fetch_plan import plan_fetches
from weatherframe.operators.ordered import with_last_preceding_value
from weatherframe.operators.prediction_audits import compute_revisions
from weatherframe.operators.rain_systems import find_rain_systems
from weatherframe.operators.reply_cache import (
    get_landed_responses,
    match_responses_as_of,
)
from weatherframe.operators.requests import build_fetch_specs
from weatherframe.operators.timeline import Recurrence, find_runs, with_last_and_mean
from weatherframe.plans.climate import track_rain_systems
from weatherframe.plans.inputs import settled_readings
from weatherframe.sources.tables import read_table

SERIES_SCHEMA = "key string, position bigint, value double"
CELL_HOURS_SCHEMA = "local_ts timestamp_ntz, cell_y int, cell_x int, mean_mm double"


def random_series(seed, density):
    rng = random.Random(seed)
    spans = {"long": range(-300, 300), "short": range(5), "single": range(1)}
    return [
        (key, position, float(rng.randrange(10)))
        for key, span in spans.items()
        for position in span
        if position == 0 or rng.random() < density
    ]


@pytest.mark.parametrize("slice_rows", [1, 20, 100_000])
def test_last_preceding_value(spark, slice_rows):
    rows = [
        (key, p, value if value > 8 else None)
        for key, p, value in random_series(1, 0.9)
    ]
    expected, last_by_key = [], {}
    for key, position, value in rows:
        expected.append((key, position, value, last_by_key.get(key)))
        last_by_key[key] = last_by_key.get(key) if value is None else position
    value = when(col("value").isNotNull(), col("position"))
    series = create_df(spark, SERIES_SCHEMA, rows)
    actual = with_last_preceding_value(
        series, ["key"], ["position"], value, "last", slice_rows
    )
    assert sorted(actual.collect()) == sorted(expected)


@pytest.mark.parametrize(
    "oldest, newest, block_size, n_tasks",
    [(7, 1, 1024, 1), (7, 1, 3, 5), (40, 7, 16, 1)],
)
def test_last_and_mean_match_range_window(spark, oldest, newest, block_size, n_tasks):
    rows = [
        (key, part, position, (value + (part or 0)) / 7 if value > 2 else None)
        for key, position, value in random_series(4, 0.5)
        for part in (None, 1)
    ]
    rows += [
        (key, 1, p, 0.1) for key in (None, *map(str, range(99))) for p in (0, 0, 7)
    ]
    series = create_df(
        spark, "key string, part int, position bigint, value double", rows
    )
    window = (
        Window.partitionBy("key", "part")
        .orderBy("position")
        .rangeBetween(-oldest, -newest)
    )
    expected = series.select(
        "*", last("value", True).over(window), avg("value").over(window)
    )
    values = {("last", "mean"): col("value")}
    actual = with_last_and_mean(
        series, ["key", "part"], "position", values, oldest, newest, n_tasks, block_size
    )
    assert Counter(actual.collect()) == Counter(expected.collect())


@pytest.mark.parametrize(
    "max_step, block_size", [(1, 1), (1, 4), (3, 2), (3, 16), (3, 1024)]
)
def test_find_runs(spark, max_step, block_size):
    rows = random_series(2, 0.8 if max_step == 1 else 0.4)
    expected = []
    for key, position, value in rows:
        if (
            expected
            and expected[-1][0] == key
            and position - expected[-1][2] <= max_step
        ):
            expected[-1] = (key, expected[-1][1], position, expected[-1][3] + value)
        else:
            expected.append((key, position, position, value))
    aggregations = {"total": (F.sum, col("value"))}
    actual = find_runs(
        create_df(spark, SERIES_SCHEMA, rows),
        ["key"],
        "position",
        aggregations,
        max_step,
        block_size,
    )
    assert sorted(actual.collect()) == sorted(expected)


@pytest.mark.parametrize("block_size", [1, 7, 1024])
def test_recurrence(spark, block_size):
    rows = random_series(3, 0.3)
    expected, totals = [], defaultdict(lambda: 5.0)
    for key, position, value in rows:
        expected.append((key, position, value, totals[key]))
        totals[key] += value
    running_sum = Recurrence(5.0, lambda acc, x: acc + x, lambda a, b: a + b)
    series = create_df(spark, SERIES_SCHEMA, rows)
    actual = running_sum.with_state_before(
        series, ["key"], "position", col("value"), "sum", block_size
    )
    assert sorted(actual.collect()) == sorted(expected)


def test_quality_flags_and_gap_filling_with_small_blocks(spark, awkward_dir):
    readings = settled_readings(spark, awkward_dir, *VARIABLES)
    flags_df = quality.with_quality_flags(readings, block_size=3).select(
        "point_id", "local_ts", explode("flaws").alias("flaw"), "reading_id"
    )
    assert_same_rows(
        collect_rows(flags_df), run_reference_sql(awkward_dir, "flag_suspect_readings")
    )
    filled_df = quality.regularize_series(readings, block_size=3)
    assert_same_rows(
        collect_rows(filled_df), run_reference_sql(awkward_dir, "fill_hourly_gaps")
    )


def test_revisions_with_small_slices(spark, awkward_dir):
    actual = compute_revisions(
        read_table(spark, awkward_dir, "predictions_raw"), slice_rows=2
    )
    assert_same_rows(
        collect_rows(actual), run_reference_sql(awkward_dir, "prediction_revisions")
    )


def test_response_as_of_join_with_small_slices(spark, awkward_dir):
    specs = build_fetch_specs(read_table(spark, awkward_dir, "weather_requests"))
    responses = get_landed_responses(read_table(spark, awkward_dir, "weather_payloads"))
    actual = match_responses_as_of(specs, responses, slice_rows=3).select(
        "request_id", "fetch_id"
    )
    expected = [
        (r["request_id"], r["fetch_id"])
        for r in run_reference_sql(awkward_dir, "weather_outcomes")
    ]
    assert sorted(actual.collect()) == sorted(expected)


@pytest.mark.parametrize("max_walk", [0, 5])
def test_fetch_chains_with_pointer_doubling(spark, awkward_dir, max_walk):
    specs = build_fetch_specs(read_table(spark, awkward_dir, "weather_requests"))
    actual = plan_fetches(specs, max_walk=max_walk)
    assert_same_rows(
        collect_rows(actual), run_reference_sql(awkward_dir, "plan_cached_fetches")
    )


def test_long_fetch_chain_with_pointer_doubling(spark):
    rng = random.Random(4)
    seconds = sorted(rng.randrange(100 * 3600) for _ in range(1500))
    expected, fetch_request_id = [], 0
    for request_id, second in enumerate(seconds):
        fetch_request_id = (
            request_id
            if second - seconds[fetch_request_id] >= 3600
            else fetch_request_id
        )
        expected.append(
            (
                request_id,
                request_id == fetch_request_id,
                fetch_request_id,
                float(second - seconds[fetch_request_id]),
            )
        )
    requests = create_df(
        spark,
        "weather_requests",
        [(n, time_at(seconds=s)) for n, s in enumerate(seconds)],
    )
    assert (
        sorted(plan_fetches(build_fetch_specs(requests), max_walk=10).collect())
        == expected
    )


def flood_fill(rainfall_by_cell):
    """Summarize the connected components (rain systems) in a map of (hour, y, x) to millimetres."""
    systems, unvisited = [], set(rainfall_by_cell)
    while unvisited:
        members = [unvisited.pop()]
        for hour, y, x in members:
            neighbors = {
                (hour + dt, y + dy, x + dx)
                for dt, dy, dx in product((-1, 0, 1), repeat=3)
            }
            members += neighbors & unvisited
            unvisited -= neighbors
        (first_hour, y, x), last_hour = min(members), max(members)[0]
        n_cells = len({member[1:] for member in members})
        peak_mm = max(map(rainfall_by_cell.get, members))
        systems.append(
            (
                time_at(first_hour),
                y,
                x,
                time_at(last_hour),
                len(members),
                n_cells,
                peak_mm,
            )
        )
    return sorted(systems)


@pytest.mark.parametrize("period_hours, fan_in", [(24, 128), (2, 4)])
def test_rain_systems_match_flood_fill(spark, period_hours, fan_in):
    rng = random.Random(5)
    cells = product(range(-40, 120), range(-3, 3), [-360, -359, -1, 0, 1, 2, 360])
    rainfall_by_cell = {
        cell: float(rng.randrange(1, 9)) for cell in cells if rng.random() < 0.15
    }
    rainfall_by_cell |= {(hour, 180, hour % 2): 1.0 for hour in range(-40, 120)}
    rows = [(time_at(hour), y, x, mm) for (hour, y, x), mm in rainfall_by_cell.items()]
    cell_hours = create_df(spark, CELL_HOURS_SCHEMA, rows)
    assert sorted(
        find_rain_systems(cell_hours, period_hours, fan_in).collect()
    ) == flood_fill(rainfall_by_cell)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_historical_rain_systems_match_flood_fill(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cell_by_point = {
        point["point_id"]: (
            int(point["latitude"] * 2 // 1),
            int(point["longitude"] * 2 // 1),
        )
        for point in read_table_rows(data_dir, "weather_points")
    }
    amounts = defaultdict(list)
    for reading in run_reference_sql(data_dir, "settled_readings"):
        if (
            reading["point_id"] in cell_by_point
            and reading["precipitation"] is not None
        ):
            hour = (reading["local_ts"] - time_at()).total_seconds() // 3600
            amounts[(hour, *cell_by_point[reading["point_id"]])].append(
                reading["precipitation"]
            )
    means = {
        cell: round(sum(values) / len(values), 6) for cell, values in amounts.items()
    }
    expected = flood_fill({cell: mean for cell, mean in means.items() if mean >= 1})
    actual = sorted(track_rain_systems(spark, data_dir).collect())
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-6
    )
