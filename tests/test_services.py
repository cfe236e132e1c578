"""Test the output and rerun behavior of the service jobs."""

import json
from pathlib import Path

import pytest

from tests.awkward_tables import SITE_ROWS, to_epoch_seconds, make_payload_document
from tests.helpers import (
    assert_same_rows,
    time_at,
    create_df,
    append_input_file,
    collect_rows,
    run_reference_sql,
    write_tables,
)
from weatherframe.catalog import FIELDS, MODELS, VARIABLES
from weatherframe.cli import discover_jobs
from weatherframe.operators.predictions import nest_predictions
from weatherframe.operators.weather_answers import answer_weather
from weatherframe.plans import prediction_quality, prediction_service, weather_service
from weatherframe.plans.stored_history import flag_suspect_readings
from weatherframe.sources.model_reports import read_model_reports
from weatherframe.sources.tables import read_table, table_path
from weatherframe.storage.snapshots import Output


def read_json_lines(spark, output_dir, table_name):
    (folder,) = Output(spark, str(output_dir)).table(table_name).folders()
    files = Path(folder).glob("part-*")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def sort_by_request_id(documents):
    return sorted(documents, key=lambda document: document["request_id"])


def test_prediction_responses(spark, tmp_path):
    key = {"province": "North", "datetime": "2026-03-08 02:00:00"}
    data_dir = write_tables(
        tmp_path / "tables",
        provinces=SITE_ROWS,
        prediction_requests=[
            (1, time_at(), None, "10.9", "106.5", "8/3/2026", "2h", None),
            (2, time_at(), None, "inf", None, None, None, "rain"),
        ],
        predictions_raw=[
            {"src_ord": 2, **key, "precipitation_gbt": 9.0, "temperature_2m_gbt": 9.0},
            {
                "src_ord": 1,
                **key,
                "precipitation_gbt": -0.5,
                "temperature_2m_gbt": float("nan"),
            },
        ],
    )
    for _ in range(2):
        prediction_service.answer_prediction_requests(
            spark, data_dir, str(tmp_path / "out")
        )
    success_response, error_response = sort_by_request_id(
        read_json_lines(spark, tmp_path / "out", "responses")
    )

    data = {"datetime": key["datetime"], "province": "North"}
    data |= {variable: dict.fromkeys(MODELS) for variable in VARIABLES}
    data["precipitation"]["GBT"] = -0.5
    client_request = {
        "latitude": 10.9,
        "longitude": 106.5,
        "date_input": "8/3/2026",
        "hour_input": "2h",
    }
    client_request |= {"fields_requested": "all", "province_matched": "North"}
    envelope = {"request_id": 1, "status": "success", "code": 200, "reason": "ok"}
    expected = envelope | {
        "data": data,
        "meta": {"client_request": client_request, "looked_up": key},
    }
    assert json.dumps(success_response) == json.dumps(expected)
    assert list(error_response.values())[1:5] == ["error", 500, "bad_coordinate", None]


@pytest.mark.parametrize(
    "date_style, expected",
    [
        ("standard", ["2026-04-05 02:00:00", None]),
        ("year_day_month", ["2026-05-04 02:00:00", None]),
        ("free_text", ["2026-04-05 02:00:00", "2026-04-05 02:00:00"]),
    ],
)
@pytest.mark.parametrize(
    "name",
    [
        "answer_prediction_requests",
        "answer_from_prediction_files",
        "answer_from_prediction_store",
        "reanswer_after_reload",
        "stream_prediction_answers",
    ],
)
def test_date_styles(spark, tmp_path, name, date_style, expected):
    date_inputs = ["2026-04-05", "April 5th, 2026"]
    requests = [
        (n, time_at(), None, None, None, text, "2")
        for n, text in enumerate(date_inputs)
    ]
    data_dir = write_tables(tmp_path, provinces=SITE_ROWS, prediction_requests=requests)
    responses_df = discover_jobs()[name](spark, data_dir, date_style=date_style)
    # Only valid requests are reprocessed after a reload.
    expected = (
        list(filter(None, expected)) if name == "reanswer_after_reload" else expected
    )
    assert [
        row.datetime for row in responses_df.orderBy("request_id").collect()
    ] == expected


def test_not_found_response_includes_lookup_key(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        provinces=SITE_ROWS,
        prediction_requests=[
            (1, time_at(), None, "10.9", "106.5", "the 5th of April", "2h")
        ],
        predictions_raw=[(1, 1, time_at(), "North", "never")],
    )
    responses_df = prediction_service.export_prediction_responses(
        spark, data_dir, None, "free_text"
    )
    assert responses_df.select("code", "meta.looked_up.*").first() == (
        404,
        "North",
        str(time_at(674)),
    )


def test_prediction_store_serves_multiple_sources_across_runs(spark, tmp_path):
    def make_request(request_id, date_input, hour):
        return request_id, time_at(), None, "10.9", "106.5", date_input, hour

    data_dir = write_tables(
        tmp_path / "tables",
        provinces=SITE_ROWS,
        prediction_requests=[
            make_request(1, "8/3/2026", "2"),
            make_request(2, "8/3/2026", "3"),
        ],
        worded_requests=[
            make_request(1, "hôm nay", "2"),
            make_request(2, "someday", "2"),
        ],
        predictions_raw=[(1, 1, time_at(), "North", str(time_at(2)), 20.0)],
    )

    def run_job():
        responses_df = discover_jobs()["answer_from_prediction_store"](
            spark, data_dir, str(tmp_path / "out")
        )
        sorted_df = responses_df.orderBy("source", "request_id")
        return sorted_df.select(
            "reason", "file_id", "temperature_2m_random_forest"
        ).collect()

    error_rows = [("not_found", None, None), ("bad_date", None, None)]
    assert run_job() == [
        ("ok", None, 20.0),
        error_rows[0],
        ("ok", None, 20.0),
        error_rows[1],
    ]
    append_input_file(
        data_dir,
        "prediction_files",
        [(9, "new.csv", time_at(), f"province,datetime\nNorth,{time_at(2)}")],
    )
    assert run_job() == [("ok", 9, None), error_rows[0], ("ok", 9, None), error_rows[1]]
    assert (
        len(read_json_lines(spark, tmp_path / "out" / "worded_requests", "responses"))
        == 2
    )


def test_downstream_jobs_read_upstream_output(spark, awkward_dir, tmp_path):
    discover_jobs()["upsert_hourly_readings"](spark, awkward_dir, str(tmp_path))
    totals_df = discover_jobs()["rolling_rain_totals"](spark, str(tmp_path))
    assert_same_rows(
        collect_rows(totals_df), run_reference_sql(awkward_dir, "rolling_rain_totals")
    )

    discover_jobs()["fetch_weather_with_retries"](spark, awkward_dir, str(tmp_path))
    hourly_df = discover_jobs()["expand_hourly_series"](spark, str(tmp_path))
    ingested = run_reference_sql(awkward_dir, "ingest_fetched_weather")
    assert (
        hourly_df.count()
        == sum(row["interval_name"] == "hourly" for row in ingested)
        > 0
    )


def test_incremental_ingestion_parses_only_new_payloads(spark, tmp_path):
    def make_payload_row(fetch_id, interval, payload):
        fetch_spec = ("forecast", interval, 10.7626, 106.6602, None, None, None, None)
        return (fetch_id, time_at(), *fetch_spec, 1, 200, None, payload)

    valid_payloads = {
        name: json.dumps(make_payload_document(name, time_at(), 2))
        for name in ("daily", "hourly")
    }
    data_dir = write_tables(
        tmp_path / "tables",
        weather_requests=[
            (n, time_at(), None, None, name) for n, name in enumerate(FIELDS)
        ],
        weather_payloads=[
            make_payload_row(7, "daily", valid_payloads["daily"]),
            make_payload_row(8, "current", "<html>"),
        ],
    )
    output = Output(spark, str(tmp_path / "out"))

    def run_job():
        series_df = weather_service.ingest_fetched_weather(spark, data_dir, output.root)
        failed_calls = (
            output.table("failed_calls").read().select("interval_name").collect()
        )
        return sorted(row.fetch_id for row in series_df.collect()), sorted(
            name for (name,) in failed_calls
        )

    assert run_job() == ([7, 7], ["hourly", "minutely_15"])
    daily_folders = output.table("daily_series").folders()
    append_input_file(
        data_dir,
        "weather_payloads",
        [make_payload_row(9, "hourly", valid_payloads["hourly"])] * 2,
    )
    assert run_job() == ([7, 7, 9, 9], ["minutely_15"])
    assert output.table("daily_series").folders() == daily_folders
    quarantine_df = output.table("replies_quarantine").read()
    assert quarantine_df.select("fetch_id", "verdict").collect() == [(8, "unreadable")]


def test_nest_predictions_fills_missing_columns_with_null(spark):
    (row,) = nest_predictions(
        create_df(spark, "precipitation_GBT double", [(1.5,)])
    ).collect()
    assert row == ((None, None, None),) * 3 + ((None, None, 1.5),)


def test_restart_loads_new_files(spark, tmp_path):
    request = (1, time_at(), None, None, None, "2026-03-08", "2")
    data_dir = write_tables(tmp_path / "tables", prediction_requests=[request])
    predictions_dir = tmp_path / "csv"
    reports_dir = tmp_path / "json"
    output_dir = tmp_path / "out"

    def run_job():
        paths = (
            table_path(data_dir, "prediction_requests"),
            predictions_dir,
            reports_dir,
            output_dir,
        )
        prediction_service.answer_from_folders(spark, *map(str, paths))
        (response,) = read_json_lines(spark, output_dir, "responses")
        return response

    def read_load_summary():
        return {
            tuple(record.values())
            for record in read_json_lines(spark, output_dir, "load_summary")
        }

    assert run_job()["reason"] == "not_ready"
    assert read_load_summary() == {("predictions", 0, 0), ("reports", 0, 0)}

    predictions_dir.mkdir()
    reports_dir.mkdir()
    (predictions_dir / "c.csv").write_text(
        "province,datetime\nElsewhere,2026-03-08 02:00:00"
    )
    (predictions_dir / "d.csv").write_text("no,key\n1,2")
    (reports_dir / "good.json").write_text("{}")
    (reports_dir / "cut.json").write_text("{")
    assert run_job()["reason"] == "not_found"

    for name, value in (("b.csv", 2), ("a.csv", 1)):
        text = f"datetime,precipitation_GBT,province\n2026-03-08 02:00:00,{value},Hồ Chí Minh"
        (predictions_dir / name).write_text(text, encoding="utf-8")
    assert run_job()["data"]["precipitation"]["GBT"] == 1
    assert read_load_summary() == {("predictions", 3, 1), ("reports", 1, 1)}


def test_weather_responses(spark, tmp_path):
    document = make_payload_document("daily", time_at(), 2, step_s=86400)
    document["daily"]["variables"][0] = {}
    fetch_spec = ("forecast", "daily", 10.7626, 106.6602, None, None, None, None)
    data_dir = write_tables(
        tmp_path / "tables",
        weather_payloads=[
            (5, time_at(), *fetch_spec, 1, 200, None, json.dumps(document))
        ],
        weather_requests=[
            (1, time_at(0, 3599), None, "other", "daily", 'rain_sum,"x"}'),
            (2, time_at(1), None, None, "daily"),
            (3, time_at(), None, None, "weekly"),
        ],
    )
    for _ in range(2):
        weather_service.answer_weather_requests(spark, data_dir, str(tmp_path / "out"))
    fresh, expired, invalid = sort_by_request_id(
        read_json_lines(spark, tmp_path / "out", "responses")
    )

    assert list(fresh) == ["request_id", "status", "code", "reason", "data", "meta"]
    first, second = fresh["data"]
    assert list(first) == ["date", *FIELDS["daily"]]
    assert (first["date"], first["weather_code"]) == ("2026-03-08 00:00:00+00:00", None)
    assert (second["temperature_2m_max"], second["sunset"]) == (
        1.125,
        to_epoch_seconds(time_at()) + 6,
    )
    assert fresh["meta"] == {
        "latitude": 10.7626,
        "longitude": 106.6602,
        "api_used": "other",
        "interval": "daily",
        "client_requested_fields": ["rain_sum", '"x"}'],
    }
    assert (expired["reason"], expired["data"]) == ("fetch_failed", None)
    assert (invalid["code"], invalid["meta"]["client_requested_fields"]) == (400, None)


def test_serialized_weather_records_match_typed_records(spark, awkward_dir, tmp_path):
    weather_service.answer_weather_requests(spark, awkward_dir, str(tmp_path))
    input_dfs = (
        read_table(spark, awkward_dir, f"weather_{n}") for n in ("requests", "payloads")
    )
    typed_rows = sort_by_request_id(collect_rows(answer_weather(*input_dfs)))
    json_responses = sort_by_request_id(read_json_lines(spark, tmp_path, "responses"))
    for row, response in zip(typed_rows, json_responses, strict=True):
        records = [
            [record["date"], *record["field_values"]] for record in row["records"] or []
        ]
        assert [list(record.values()) for record in response["data"] or []] == records
        assert (response["data"] is None) == (row["records"] is None)


def test_each_call_is_either_cached_or_queued_for_fetch(spark, awkward_dir, tmp_path):
    output = Output(spark, str(tmp_path))
    states = weather_service.refresh_weather_cache(
        spark, awkward_dir, output.root, time_at()
    ).collect()
    assert {row.cache_state for row in states} == {"fresh", "expired", "missing"}
    cached_ids = [row.fetch_id for row in output.table("cache").read().collect()]
    assert sorted(cached_ids) == sorted(
        row.fetch_id for row in states if row.cache_state == "fresh"
    )
    assert output.table("calls_to_fetch").read().count() == len(states) - len(
        cached_ids
    )


def test_history_is_split_into_quarantined_and_clean_readings(
    spark, awkward_dir, tmp_path
):
    violations_df = flag_suspect_readings(spark, awkward_dir, str(tmp_path))
    flagged_ids = {row.reading_id for row in violations_df.collect()}
    latest_readings = run_reference_sql(awkward_dir, "settled_readings")
    for name, is_flagged in (("quarantined_readings", True), ("clean_readings", False)):
        stored_df = Output(spark, str(tmp_path)).table(name).read().drop("flaws")
        expected = [
            row
            for row in latest_readings
            if (row["reading_id"] in flagged_ids) == is_flagged
        ]
        assert_same_rows(
            collect_rows(stored_df),
            [{c: row[c] for c in stored_df.columns} for row in expected],
        )


def test_accuracy_report_round_trips(spark, awkward_dir, tmp_path):
    metrics = prediction_quality.model_accuracy_report(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    (folder,) = Output(spark, str(tmp_path)).table("accuracy_report").folders()
    (loaded,) = read_model_reports(spark, folder).collect()
    for row in metrics:
        reported_metrics = json.loads(loaded.report)[row.variable][row.model]
        assert reported_metrics == {
            "RMSE": row.rmse,
            "MSE": row.mse,
            "MAE": row.mae,
            "R2": row.r2,
        }
