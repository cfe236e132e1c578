"""Test jobs against hand-calculated results for small synthetic inputs, mostly boundary cases."""

import json
from datetime import date
from itertools import count

import pytest

from tests.awkward_tables import make_payload_document
from tests.helpers import time_at, append_input_file, write_tables
from weatherframe.cli import discover_jobs
from weatherframe.storage.snapshots import Output

SITES = [(0, "A", 10.0, 106.0), (1, "B", 20.0, 106.0)]
DAY_1, DAY_2 = date(2026, 3, 8), date(2026, 3, 9)

_id_counter = count(1)


def make_reading(hour, point_id=1, **overrides):
    base_row = {"reading_id": next(_id_counter), "point_id": point_id, "province": "A"}
    return base_row | {"local_ts": time_at(hour), "landed_at": time_at(999)} | overrides


def make_prediction(hour, **overrides):
    base_row = {"src_ord": next(_id_counter), "run_id": 1, "issued_at": time_at()}
    return base_row | {"province": "A", "datetime": str(time_at(hour))} | overrides


def make_payload_row(interval, document, fetched_at=time_at(), fetch_id=1):
    fetch_spec = ("forecast", interval, 10.0, 106.0, None, None, None, None)
    return (fetch_id, fetched_at, *fetch_spec, 1, 200, None, json.dumps(document))


def make_weather_request(request_id, **overrides):
    base_row = {
        "request_id": request_id,
        "received_at": time_at(),
        "latitude": "10",
        "longitude": "106",
    }
    return base_row | overrides


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that returns the selected columns as sorted tuples with rounded floats."""

    def run_job(name, columns, **tables):
        result_df = discover_jobs()[name](
            spark, write_tables(tmp_path, provinces=SITES, **tables)
        )
        rows = result_df.select(*columns.split()).collect()
        return sorted(
            tuple(round(v, 6) if type(v) is float else v for v in row) for row in rows
        )

    return run_job


def test_soil_water_balance(run):
    fluxes_by_hour = {
        0: (20.0, None),
        1: (3.0, 1.0),
        2: (None, 10.0),
        30: (0.0, 35.0),
        31: (4.0, 0.0),
    }
    rows = [
        make_reading(hour, precipitation=precipitation, et0_fao_evapotranspiration=et0)
        for hour, (precipitation, et0) in fluxes_by_hour.items()
    ]
    actual = run("soil_water_balance", "*", hourly_readings=rows)
    assert actual == [(1, DAY_1, 30, 2, 0), (1, DAY_2, 4, 0, 5)]


def test_bias_correction(run):
    actual = run(
        "adaptive_bias_correction",
        "local_ts bias corrected",
        hourly_readings=[
            make_reading(hour, temperature_2m=20.0) for hour in (0, 1, 500)
        ],
        predictions_raw=[
            make_prediction(hour, temperature_2m_gbt=30.0) for hour in (0, 1, 2, 500)
        ],
    )
    assert actual == [
        (time_at(0), 0, 30),
        (time_at(1), 1, 29),
        (time_at(500), 1.9, 28.1),
    ]


def test_rolling_rain_totals(run):
    rain = [(0, 99.0), (0, 1.0), (23, 2.0), (24, -4.0), (71, None), (72, 8.0)]
    rows = [make_reading(hour, precipitation=mm) for hour, mm in rain]
    actual = run("rolling_rain_totals", "*", hourly_readings=rows)
    expected = [
        (1, 1, 1, 1),
        (3, 2, 3, 2),
        (-2, 2, -1, 3),
        (None, 0, -1, 3),
        (8, 1, 6, 3),
    ]
    assert [row[2:] for row in actual] == expected


def test_temperature_anomalies(run):
    temperatures = {0: 10.0, 1: 5.0, 2: 7.0, 24: 20.0, 25: 5.0, 48: 30.0, 72: None}
    rows = [
        make_reading(hour, temperature_2m=value) for hour, value in temperatures.items()
    ]
    actual = run(
        "temperature_anomalies",
        "local_ts n_peers anomaly z_score",
        hourly_readings=rows,
    )
    expected = [
        (3, -10, -1),
        (2, 0, None),
        (1, 0, None),
        (3, 0, 0),
        (2, 0, None),
        (3, 10, 1),
    ]
    assert [row[1:] for row in actual] == expected


def test_wind_rose(run):
    winds = [(1.99, 90.0), (2.0, 337.5), (4.0, 360.0), (6.0, 22.5), (9.0, None)]
    rows = [
        make_reading(h, wind_speed_10m=s, wind_direction_10m=d)
        for h, (s, d) in enumerate(winds)
    ]
    actual = run("wind_rose", "sector share mean_speed max_speed", hourly_readings=rows)
    assert actual == [("N", 0.5, 3, 4), ("NE", 0.25, 6, 6), ("calm", 0.25, 1.99, 1.99)]


def test_site_temperature_interpolation(run):
    latitudes = {1: 10.1, 2: 10.2, 3: 10.9, 4: 20.0, 5: 20.001}
    actual = run(
        "interpolate_to_province_sites",
        "province n_used nearest_km temperature_2m",
        weather_points=[
            (point_id, None, latitude, 106.0)
            for point_id, latitude in latitudes.items()
        ],
        hourly_readings=[
            make_reading(0, point_id, temperature_2m=10.0 * point_id)
            for point_id in latitudes
        ],
    )
    assert actual == [("A", 2, 11.119493, 12), ("B", 2, 0, 45)]


def test_accuracy_by_lead_time(run):
    predicted = {-1: 99.0, 0: 21.0, 11: 13.0, 12: 22.0}
    actual = run(
        "accuracy_by_lead_time",
        "lead_hours n_pairs bias mae rmse",
        hourly_readings=[make_reading(hour, temperature_2m=20.0) for hour in predicted],
        predictions_raw=[
            make_prediction(h, temperature_2m_gbt=value)
            for h, value in predicted.items()
        ],
    )
    assert actual == [(0, 2, -3, 4, 5), (12, 1, 2, 2, 2)]


def test_rain_detection_skill(run):
    pairs = [
        (0.1, 0.1),
        (0.09, 0.1),
        (0.0, 5.0),
        (0.0, 2.0),
        (0.0999999, 0.09),
        (0.0, 0.0),
    ]
    actual = run(
        "rain_detection_skill",
        "hits misses false_alarms correct_dry detection_rate false_alarm_ratio threat_score",
        hourly_readings=[
            make_reading(h, precipitation=pair[1]) for h, pair in enumerate(pairs)
        ],
        predictions_raw=[
            make_prediction(h, precipitation_gbt=pair[0])
            for h, pair in enumerate(pairs)
        ],
    )
    assert actual == [(1, 3, 1, 1, 0.25, 0.5, 0.2)]


def test_reported_versus_measured_error(run):
    reported_metrics = {
        "GBT": {"RMSE": 2},
        "Linear_Regression": {"RMSE": "2"},
        "Random_Forest": {"RMSE": 0},
    }
    report_json = json.dumps(
        {"temperature_2m": reported_metrics, "precipitation": {"GBT": {"rmse": 1}}}
    )
    actual = run(
        "reported_versus_measured_error",
        "model n_pairs measured_rmse ratio",
        model_reports=[(1, 1, time_at(), report_json)],
        hourly_readings=[make_reading(0, temperature_2m=20.0)],
        predictions_raw=[
            make_prediction(0, temperature_2m_gbt=value) for value in (23.0, 99.0)
        ],
    )
    assert actual == [("GBT", 1, 3, 1.5), ("Random_Forest", 0, None, None)]


def test_provider_forecast_errors(run):
    actual = run(
        "provider_forecast_errors",
        "lead_days n_pairs mae",
        weather_payloads=[
            make_payload_row("hourly", make_payload_document("hourly", time_at(), 25))
        ],
        weather_points=[(1, None, 10.0, 106.0)],
        hourly_readings=[
            make_reading(hour, temperature_2m=0.0) for hour in (0, 1, 23, 24)
        ],
    )
    assert actual == [(0, 2, 1.5), (1, 1, 3)]


def test_compare_models_with_provider(run):
    older, newer = (
        make_payload_document("hourly", time_at(), 9, base=base)
        for base in (50.0, 20.0)
    )
    actual = run(
        "compare_models_with_provider",
        "province n_pairs model_mean provider_mean mean_abs_difference",
        weather_payloads=[
            make_payload_row("hourly", older, time_at(-1), 2),
            make_payload_row("hourly", newer),
        ],
        predictions_raw=[
            make_prediction(h, temperature_2m_gbt=v) for h, v in ((0, 23.0), (8, 20.0))
        ],
    )
    assert actual == [("A", 2, 21.5, 20.5, 2)]


def test_prediction_run_audit(run):
    rows = [
        make_prediction(
            0, relative_humidity_2m_gbt=100, precipitation_gbt=0, temperature_2m_gbt=-5
        ),
        make_prediction(
            0, run_id=2, relative_humidity_2m_gbt=100.1, precipitation_gbt=float("-inf")
        ),
        make_prediction(0, run_id=2, province="a", datetime="2026-03-08 24:00:00"),
    ]
    actual = run("audit_prediction_runs", "*", predictions_raw=rows)
    assert actual == [(1, 1, 0, 0, 0, 9, 0), (2, 2, 1, 1, 1, 23, 1)]


def test_coverage_gaps(run):
    rows = [
        make_prediction(0),
        make_prediction(1),
        make_prediction(4),
        make_prediction(9, province="Unknown"),
    ]
    actual = run("prediction_coverage_gaps", "*", predictions_raw=rows)
    assert actual == [
        ("A", time_at(2), time_at(3), 2),
        ("B", time_at(0), time_at(4), 5),
    ]


def test_ensemble_spread(run):
    values = {"temperature_2m_random_forest": 1.0, "precipitation_gbt": 2.0}
    values |= {"temperature_2m_linear_regression": 7.0, "temperature_2m_gbt": 7.0}
    columns = "variable n_models ensemble_mean ensemble_median spread highest_model"
    assert run(
        "model_ensemble_spread", columns, predictions_raw=[make_prediction(0, **values)]
    ) == [
        ("precipitation", 1, 2, 2, 0, "GBT"),
        ("relative_humidity_2m", 0, None, None, None, None),
        ("temperature_2m", 3, 5, 7, 6, "Linear_Regression"),
        ("wind_speed_10m", 0, None, None, None, None),
    ]


def test_quarter_hour_to_hourly_rollup(run):
    payloads = [
        make_payload_row(
            "minutely_15",
            make_payload_document("minutely_15", time_at(0.5), 3, step_s=900),
        )
    ]
    columns = "hour_start n_steps temperature_2m precipitation solar_wh_m2"
    actual = run("quarter_hour_to_hourly", columns, weather_payloads=payloads)
    assert actual == [
        (time_at(0), 2, 0.0625, 8.125, 2.53125),
        (time_at(1), 1, 0.25, 4.25, 1.3125),
    ]


def test_requested_field_projection(run):
    actual = run(
        "project_requested_fields",
        "*",
        weather_payloads=[
            make_payload_row("hourly", make_payload_document("hourly", time_at(), 2))
        ],
        weather_requests=[
            make_weather_request(1, fields_input="rain,rain, showers,Snowfall"),
            make_weather_request(2),
        ],
    )
    assert actual == [(1, time_at(0), "rain", 6), (1, time_at(1), "rain", 6.125)]


@pytest.mark.parametrize(
    "name, ranges",
    [
        (
            "serve_history_requests",
            [
                {"start_date": "2026-03-08", "end_date": f"2026-03-0{day}"}
                for day in (8, 9, 7)
            ],
        ),
        (
            "serve_day_count_requests",
            [
                {"past_days": p, "forecast_days": f}
                for p, f in (("", "1"), ("1", "1"), ("", "0"))
            ],
        ),
    ],
)
def test_history_request_record_counts(run, name, ranges):
    actual = run(
        name,
        "request_id point_id n_records n_missing",
        weather_requests=[
            make_weather_request(n, **range_params)
            for n, range_params in enumerate(ranges)
        ],
        weather_points=[(2, None, 10.0, 106.0), (1, None, 10.0, 106.0)],
        hourly_readings=[make_reading(hour) for hour in (-1, 0, 23, 23, 24)],
    )
    assert actual == [(0, 1, 2, 22), (1, 1, 3, 45), (2, 1, 0, 0)]


def test_backfill(spark, tmp_path):
    def make_archive_row(fetch_id, base):
        half_hourly = make_payload_document(
            "hourly", time_at(), 52, step_s=1800, base=base
        )
        _, fetched_at, _, *rest = make_payload_row("hourly", half_hourly)
        return fetch_id, fetched_at, "archive", *rest

    data_dir = write_tables(
        tmp_path / "tables",
        weather_points=[
            (1, None, 10.0, 106.0),
            (2, None, 10.0, 106.0),
            (3, None, 0.0, 0.0),
        ],
        hourly_readings=[make_reading(1), make_reading(50)],
        weather_payloads=[make_archive_row(1, 50.0), make_archive_row(2, 20.0)],
    )
    output = Output(spark, str(tmp_path / "out"))
    day_3 = date(2026, 3, 10)
    for _ in range(2):
        result_df = discover_jobs()["backfill_hourly_history"](
            spark, data_dir, output.root, DAY_1, day_3
        )
    assert sorted(result_df.collect()) == [
        (1, DAY_1, DAY_1, True, 1, 23, 0),
        (1, DAY_2, day_3, False, 1, 2, 45),
        (2, DAY_1, DAY_1, True, 0, 24, 0),
        (2, DAY_2, day_3, False, 0, 2, 46),
        (3, DAY_1, day_3, False, 0, 0, 72),
    ]
    history_df = (
        output.table("completed_history")
        .read()
        .filter("point_id = 1")
        .orderBy("local_ts")
    )
    assert history_df.select("is_filled", "temperature_2m").take(2) == [
        (True, 20.0),
        (False, None),
    ]
    calls = (
        output.table("archive_calls")
        .read()
        .drop("spec_key")
        .orderBy("point_id")
        .collect()
    )
    assert len(calls) == 3
    assert calls[2] == (
        3,
        "archive",
        "hourly",
        0.0,
        0.0,
        "2026-03-08",
        "2026-03-10",
        None,
        None,
    )


FILES = [
    (1, "a.csv", time_at(), "province,datetime\nA,x\nB,y"),
    (2, "b.csv", time_at(), "province\nA"),
]
PAYLOADS = [
    make_payload_row("current", make_payload_document("current", time_at(), 1)),
    make_payload_row("current", {}, time_at(), 2),
]


@pytest.mark.parametrize(
    "name, table, columns, expected",
    [
        (
            "publish_prediction_store",
            "keyless_predictions",
            "src_ord province",
            (2, "A"),
        ),
        (
            "decode_weather_blocks",
            "blocks_quarantine",
            "fetch_id verdict",
            (2, "no_block"),
        ),
        (
            "extract_current_snapshots",
            "snapshots_quarantine",
            "fetch_id payload",
            (2, "{}"),
        ),
        (
            "load_prediction_files",
            "rejected_files",
            "file_id problem",
            (2, "no_datetime_column"),
        ),
        ("merge_prediction_deliveries", "rejected_files", "file_id", (2,)),
    ],
)
def test_rerun_does_not_duplicate_quarantined_records(
    spark, tmp_path, name, table, columns, expected
):
    prediction_rows = [(1, 1, time_at(), "A", "x"), (2, 1, time_at(), "A", None)]
    data_dir = write_tables(
        tmp_path,
        predictions_raw=prediction_rows,
        prediction_files=FILES,
        weather_payloads=PAYLOADS * 2,
    )
    output = Output(spark, str(tmp_path / "out"))
    for _ in range(2):
        discover_jobs()[name](spark, data_dir, output.root)
    assert output.table(table).read().select(*columns.split()).collect() == [expected]


def test_streams_append_lines_and_rejects_exactly_once(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    output_dir = tmp_path / "out"
    for file, payload in zip(FILES, PAYLOADS):
        append_input_file(data_dir, "prediction_files", [file])
        append_input_file(data_dir, "weather_payloads", [payload])
        for name in ("stream_prediction_deliveries", "stream_current_conditions"):
            discover_jobs()[name](spark, data_dir, str(output_dir), n_batches=1)

    def read_sink(name, *columns):
        return sorted(
            spark.read.parquet(str(output_dir / name)).select(*columns).collect()
        )

    assert read_sink("delivered_lines", "line_no", "province") == [(1, "A"), (2, "B")]
    assert read_sink("rejected_deliveries", "file_id", "problem") == [
        (2, "no_datetime_column")
    ]
    assert read_sink("rejected_snapshots", "fetch_id", "verdict") == [(2, "no_block")]


def test_append_batch_is_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1):
        Output(spark, str(tmp_path)).append_batch("log", spark.range(2), batch_id)
    assert spark.read.parquet(str(tmp_path / "log")).count() == 4
