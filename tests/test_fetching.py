"""Tests for fetching with retries. The provider is stubbed; no test uses the network."""

import io
import json
import sys
import time
from functools import partial
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import array_size, lit

from tests.awkward_tables import to_epoch_seconds
from tests.helpers import (
    SimulatedCrash,
    time_at,
    create_df,
    append_input_file,
    collect_rows,
    crash_after_writes,
    write_tables,
)
from weatherframe.catalog import FIELDS, CALL_SPEC_COLUMNS
from weatherframe.operators.blocks import decode_blocks
from weatherframe.operators.requests import distinct_calls
from weatherframe.operators.series import expand_series
from weatherframe.plans import weather_service
from weatherframe.sources.live_provider import (
    LiveProvider,
    Reply,
    http_transport,
    build_request_url,
)
from weatherframe.sources.replies import RetryPolicy, fetch_weather
from weatherframe.storage.snapshots import SnapshotTable

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALL_SPEC = dict(
    zip(
        CALL_SPEC_COLUMNS,
        ("archive", "daily", 10.5, 106.0, "2026-03-08", "2026-03-09", 0, None),
    )
)


def make_http_response(body):
    response = io.BytesIO(body.encode())
    response.status = 200
    return response


def open_stand_in(url, timeout):
    """Return a stub provider response, or raise HTTP 400 for the air-quality endpoint."""
    if "air-quality" in url:
        raise HTTPError(url, 400, "Bad Request", None, io.BytesIO(b"unknown variable"))
    query = parse_qs(urlsplit(url).query)
    (interval,) = query.keys() & FIELDS.keys()
    values = {
        name: position for position, name in enumerate(query[interval][0].split(","))
    }
    values["time"] = 1772902800
    if interval != "current":
        values = {name: [value, value + 900] for name, value in values.items()}
    return make_http_response(
        json.dumps({"utc_offset_seconds": 25200, interval: values})
    )


def stand_in(call):
    return http_transport(call, open_stand_in)


def unreachable(call):
    raise OSError("no route to host")


def no_wait(seconds):
    return None


def test_request_url_includes_all_catalog_fields():
    parsed_url = urlsplit(build_request_url(CALL_SPEC))
    assert parsed_url.path == "/v1/archive"
    assert {name: value for name, (value,) in parse_qs(parsed_url.query).items()} == {
        "latitude": "10.5",
        "longitude": "106.0",
        "start_date": "2026-03-08",
        "end_date": "2026-03-09",
        "forecast_days": "0",
        "timezone": "Asia/Bangkok",
        "timeformat": "unixtime",
        "daily": ",".join(FIELDS["daily"]),
    }


@pytest.mark.parametrize(
    "body", ["<html>Back soon</html>", "{}", "[]", '{"daily": null}']
)
def test_unexpected_response_body_is_preserved(body):
    assert http_transport(
        CALL_SPEC, lambda url, timeout: make_http_response(body)
    ) == Reply(200, None, body)


@pytest.mark.parametrize(
    "script, n_tries",
    [
        ([Reply(200, None, "")], 1),
        ([Reply(500), Reply(), Reply(200, None, "{}")], 3),
        ([Reply(502), Reply(404)], 2),
        ([Reply(500)] * 9, 6),
    ],
)
def test_retry_stop_conditions_and_exponential_backoff(script, n_tries):
    responses = iter([*script, Reply(500)])
    delays = []
    provider = LiveProvider(lambda call: next(responses), sleep=delays.append)
    assert provider.tries(CALL_SPEC, RetryPolicy()) == script[:n_tries]
    assert delays == [0.2, 0.4, 0.8, 1.6, 3.2][: n_tries - 1]


def test_live_responses_are_stored_as_decodable_payloads(spark, tmp_path):
    requests = [
        (n, time_at(), None, None, interval)
        for n, interval in enumerate([*FIELDS, "daily"])
    ]
    requests.append((9, time_at(), None, "air_quality"))
    calls = distinct_calls(create_df(spark, "weather_requests", requests))
    results_df = fetch_weather(calls, LiveProvider(stand_in), str(tmp_path))
    outcomes = sorted(results_df.select("n_tries", "outcome").collect())
    assert outcomes == [(1, "fetch_failed")] + [(1, "fetched")] * 4

    blocks = decode_blocks(SnapshotTable(spark, str(tmp_path)).read())
    for interval, names in FIELDS.items():
        first_row = collect_rows(expand_series(blocks, interval))[0]
        assert to_epoch_seconds(first_row["local_ts"]) == 1772902800
        assert [first_row[name] for name in names] == list(range(len(names)))


def test_live_responses_match_originating_requests(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(weather_service, "LiveProvider", lambda: LiveProvider(stand_in))
    requests = [
        (1, time_at(), None, None, "current"),
        (2, time_at()),
        (3, time_at(), None, "air_quality"),
    ]
    data_dir = write_tables(tmp_path, weather_requests=requests)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        answers = weather_service.fetch_and_answer_weather(
            spark, data_dir, output_dir, live=True
        )
    actual = sorted(
        answers.select("request_id", "reason", array_size("records")).collect()
    )
    assert actual == [(1, "ok", 1), (2, "ok", 2), (3, "fetch_failed", None)]
    refetched_df = SnapshotTable(spark, f"{output_dir}/attempts").read(["2"])
    assert [row.endpoint for row in refetched_df.collect()] == ["air_quality"]


def test_expired_responses_are_refetched(spark, tmp_path):
    calls = distinct_calls(create_df(spark, "weather_requests", [(1, time_at())]))
    for expired in (False, False, True):
        fetch_weather(
            calls, LiveProvider(stand_in), str(tmp_path), expired=lit(expired)
        )
    attempts_df = SnapshotTable(spark, str(tmp_path)).read()
    assert sorted(row.fetch_run for row in attempts_df.collect()) == [1, 3]


def make_distinct_location_requests(n):
    return [{"request_id": i, "latitude": str(i / 10)} for i in range(n)]


def patch_provider(monkeypatch, transport, **provider_kwargs):
    provider = partial(LiveProvider, transport, sleep=no_wait, **provider_kwargs)
    monkeypatch.setattr(weather_service, "LiveProvider", provider)


def test_unreachable_provider_fails_calls_without_failing_job(
    spark, tmp_path, monkeypatch
):
    patch_provider(monkeypatch, unreachable)
    data_dir = write_tables(
        tmp_path, weather_requests=make_distinct_location_requests(5)
    )
    results_df = weather_service.fetch_live_weather(spark, data_dir, connections=1)
    assert (
        results_df.select("outcome", "n_tries").collect() == [("fetch_failed", 6)] * 5
    )


def test_all_calls_are_sent_after_outage(spark, tmp_path, monkeypatch):
    attempts = []

    def flaky_transport(call):
        attempts.append(call)
        return unreachable(call) if len(attempts) <= 12 else stand_in(call)

    patch_provider(monkeypatch, flaky_transport)
    data_dir = write_tables(
        tmp_path, weather_requests=make_distinct_location_requests(200)
    )
    output_dir = tmp_path / "out"
    results = weather_service.fetch_live_weather(
        spark, data_dir, str(output_dir), connections=1
    ).collect()
    failed = [row.n_tries for row in results if row.outcome == "fetch_failed"]
    assert len(results) == 200 and failed in ([], [6], [6, 6])
    assert SnapshotTable(
        spark, str(output_dir / "attempts")
    ).read().count() == 12 + 200 - len(failed)


def test_backoffs_overlap_while_connections_stay_bounded(spark, tmp_path):
    in_flight, in_backoff = [], []

    def tracking_transport(call):
        in_flight.append(call)
        time.sleep(0.002)
        concurrency_counts = f"{len(in_flight)} {len(in_backoff)}"
        in_flight.pop()
        return Reply(500, concurrency_counts)

    def tracking_sleep(seconds):
        in_backoff.append(seconds)
        time.sleep(seconds)
        in_backoff.pop()

    calls = distinct_calls(
        create_df(spark, "weather_requests", make_distinct_location_requests(8))
    )
    provider = LiveProvider(tracking_transport, connections=1, sleep=tracking_sleep)
    fetch_weather(calls, provider, str(tmp_path), RetryPolicy(retries=1))
    attempts = SnapshotTable(spark, str(tmp_path)).read().collect()
    n_in_flight, n_in_backoff = zip(
        *(map(int, row.error_text.split()) for row in attempts)
    )
    assert max(n_in_flight) == 1 and max(n_in_backoff) > 1


def test_interrupted_fetch_preserves_committed_responses(spark, tmp_path, monkeypatch):
    patch_provider(monkeypatch, stand_in, calls_per_landing=10)
    data_dir = write_tables(
        tmp_path, weather_requests=make_distinct_location_requests(40)
    )
    output_dir = str(tmp_path / "out")
    with crash_after_writes(2), pytest.raises(SimulatedCrash):
        weather_service.fetch_live_weather(spark, data_dir, output_dir)
    attempts = SnapshotTable(spark, f"{output_dir}/attempts")
    assert 0 < attempts.read().count() < 40
    results_df = weather_service.fetch_live_weather(spark, data_dir, output_dir)
    assert (
        results_df.filter("outcome = 'fetched'").count()
        == attempts.read().count()
        == 40
    )


def test_restart_refetches_only_failed_calls(spark, tmp_path):
    def make_payload_row(fetch_id, interval):
        call = ("forecast", interval, 10.7626, 106.6602, None, None, None, None)
        return (fetch_id, time_at(), *call, 1, 200, None, "{}")

    requests = [
        (1, time_at(), None, None, "daily"),
        (2, time_at(), None, None, "hourly"),
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        weather_requests=requests,
        weather_payloads=[make_payload_row(7, "daily")],
    )

    def run_fetch():
        results_df = weather_service.fetch_weather_with_retries(
            spark, data_dir, str(tmp_path / "out")
        )
        return sorted(
            results_df.select("first_request_id", "n_tries", "fetch_id").collect()
        )

    assert run_fetch() == [(1, 1, 7), (2, 6, None)]
    append_input_file(data_dir, "weather_payloads", [make_payload_row(8, "hourly")])
    assert run_fetch() == [(1, 1, 7), (2, 1, 8)]
    second_run = SnapshotTable(spark, str(tmp_path / "out" / "attempts")).read(["2"])
    assert [row.interval_name for row in second_run.collect()] == ["hourly"]


def test_backoff_count_during_outage_does_not_scale_with_call_count(spark, tmp_path):
    delays = []

    def record_delay(seconds):
        delays.append(seconds)

    provider = LiveProvider(
        lambda call: Reply(500, str(len(delays))), connections=1, sleep=record_delay
    )
    calls = distinct_calls(
        create_df(spark, "weather_requests", make_distinct_location_requests(200))
    )
    fetch_weather(calls, provider, str(tmp_path))
    attempts = SnapshotTable(spark, str(tmp_path)).read().collect()
    assert len(attempts) == 200 * 6
    assert 5 <= max(int(row.error_text) for row in attempts) <= 16 * 5
