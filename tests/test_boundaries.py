"""Test boundary conditions."""

import json

import pytest

from tests.awkward_tables import SITE_ROWS, make_payload_document
from tests.helpers import time_at, create_df, append_input_file, write_tables
from weatherframe.catalog import MEASURES, VARIABLES
from weatherframe.operators.quality import with_quality_flags
from weatherframe.operators.reply_cache import match_cached_responses
from weatherframe.operators.requests import distinct_calls
from weatherframe.operators.rollups import daily_weather
from weatherframe.operators.verification import compute_accuracy, rank_models
from weatherframe.plans.prediction_service import reanswer_after_reload
from weatherframe.plans.streams import stream_weather_answers
from weatherframe.sources.tables import double_columns_ddl


def make_payload_row(fetch_id, fetched_at, latitude=10.7626, payload="{}"):
    call_key = ("forecast", "hourly", latitude, 106.6602, None, None, None, None)
    return (fetch_id, fetched_at, *call_key, 1, 200, None, payload)


def test_cached_response_is_fresh_from_fetch_time_and_expires_at_one_hour(spark):
    state_by_age = {
        -0.000001: "missing",
        0: "fresh",
        3599.999999: "fresh",
        3600: "expired",
    }
    requests = [{"request_id": n, "latitude": str(n)} for n in range(len(state_by_age))]
    responses = [
        make_payload_row(n, time_at(seconds=-age), float(n))
        for n, age in enumerate(state_by_age)
    ]
    calls_df = distinct_calls(create_df(spark, "weather_requests", requests))
    actual_df = match_cached_responses(
        calls_df, create_df(spark, "weather_payloads", responses), time_at()
    )
    assert [row.cache_state for row in actual_df.orderBy("latitude").collect()] == [
        *state_by_age.values()
    ]


def test_spike_must_exceed_8_degrees_ignoring_floating_point_error(spark):
    assert 32.2 - 24.2 > 8
    temperatures = [
        24.2,
        32.2,
        24.2,
        24.2,
        32.21,
        24.2,
        24.2,
        16.1,
        24.2,
        None,
        50.0,
        24.2,
    ]
    rows = [
        (hour, 1, None, time_at(hour), time_at(), value)
        for hour, value in enumerate(temperatures)
    ]
    actual = with_quality_flags(create_df(spark, "hourly_readings", rows)).collect()
    assert {row.temperature_2m for row in actual if row.flaws} == {32.21, 16.1}


def test_streaming_request_uses_response_cached_before_midnight(spark, tmp_path):
    payload = json.dumps(make_payload_document("hourly", time_at(), 2))
    data_dir = write_tables(
        tmp_path, weather_payloads=[make_payload_row(1, time_at(-0.5), payload=payload)]
    )

    def run_stream():
        responses_df = stream_weather_answers(spark, data_dir, str(tmp_path / "out"))
        return responses_df.select("reason", "fetch_id").collect()

    assert run_stream() == []
    append_input_file(data_dir, "weather_requests", [(1, time_at(0.25))])
    assert run_stream() == [("ok", 1)]
    append_input_file(
        data_dir, "weather_payloads", [make_payload_row(2, time_at(-0.25))]
    )
    assert run_stream() == [("bad_block", 2)]


def test_dominant_wind_wraps_at_north_and_is_null_when_winds_cancel(spark):
    expected = dict.fromkeys([(360.0,), (359.9999999,), (350.0, 10.0)], 0.0)
    expected |= {(90.0, 270.0): None, (180.0, 270.0): 225.0}
    rows = [
        {
            "point_id": point_id,
            "local_ts": time_at(),
            "wind_speed_10m": 5.0,
            "wind_direction_10m": bearing,
        }
        for point_id, bearings in enumerate(expected)
        for bearing in bearings
    ]
    days = (
        daily_weather(create_df(spark, "hourly_readings", rows))
        .orderBy("point_id")
        .collect()
    )
    assert [day.wind_direction_10m_dominant for day in days] == [*expected.values()]


def matches(spark, *rows):
    numeric_ddl = double_columns_ddl((*VARIABLES, *MEASURES))
    return create_df(
        spark,
        f"province string, {numeric_ddl}",
        [{"province": "A", **row} for row in rows],
    )


def test_models_tied_to_six_decimals_rank_in_default_order(spark):
    errors = {"random_forest": 2.0, "linear_regression": 1.0000001, "gbt": 1.0}
    row = {"precipitation": 0.0} | {
        f"precipitation_{model}": errors[model] for model in errors
    }
    (ranking,) = rank_models(matches(spark, row)).collect()
    assert (ranking.best_model, ranking.second_model) == ("Linear_Regression", "GBT")


def test_r2_is_null_for_constant_observations(spark):
    rows = [
        {"precipitation": value, "precipitation_gbt": 1.3} for value in (0.3, 0.1 + 0.2)
    ]
    (metrics,) = compute_accuracy(matches(spark, *rows)).filter("n_pairs > 0").collect()
    assert (metrics.rmse, metrics.r2) == (1.0, None)


@pytest.mark.parametrize(
    "line, reason", [("Elsewhere,never", "not_found"), (",", "not_ready")]
)
def test_response_after_reload_is_not_ready_only_when_no_row_has_a_key(
    spark, tmp_path, line, reason
):
    data_dir = write_tables(
        tmp_path,
        provinces=SITE_ROWS,
        prediction_requests=[(1, time_at(), None, None, None, "2026-03-08", "2")],
        predictions_raw=[(1, 1, time_at())],
        prediction_files=[(1, "a.csv", time_at(), f"province,datetime\n{line}")],
    )
    assert [row.reason for row in reanswer_after_reload(spark, data_dir).collect()] == [
        reason
    ]
