"""Tests for payload validation and decoding. All payloads are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests.awkward_tables import to_epoch_seconds, make_payload_document
from tests.helpers import (
    assert_same_rows,
    time_at,
    create_df,
    collect_rows,
    run_reference_sql,
)
from weatherframe.catalog import FIELDS, SUN_TIME_FIELDS
from weatherframe.functions.clock import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from weatherframe.operators.blocks import block_summaries, decode_blocks
from weatherframe.operators.series import current_snapshots, expand_series
from weatherframe.operators.weather_answers import answer_weather
from weatherframe.plans.payload_tables import expand_hourly_series
from weatherframe.storage.snapshots import Output


def decode_payload_texts(spark, interval, texts):
    rows = [
        {"fetch_id": n, "interval_name": interval, "payload": t}
        for n, t in enumerate(texts)
    ]
    return decode_blocks(create_df(spark, "weather_payloads", rows))


def make_hourly_payload(first_variable=None, utc_offset_s=25200, **block_overrides):
    document = make_payload_document("hourly", time_at(), 2) | {
        "utc_offset_s": utc_offset_s
    }
    if first_variable is not None:
        document["hourly"]["variables"][0] = first_variable
    document["hourly"] |= block_overrides
    return json.dumps(document)


def test_payload_validation_verdicts(spark):
    max_long = 2**63 - 1
    empty_variables = [{}] * len(FIELDS["hourly"])
    cases = {
        "ok": [
            make_hourly_payload(),
            make_hourly_payload({}),
            make_hourly_payload({"floats": [None, 1]}),
            make_hourly_payload(end_s=to_epoch_seconds(time_at(1, 1))),
            make_hourly_payload(end_s=0, variables=empty_variables),
            make_hourly_payload(step_s=max_long, variables=empty_variables),
            make_hourly_payload()[:-1] + ', "daily": "ignored"}\n',
        ],
        "unreadable": [
            *[
                "",
                "null",
                "<html></html>",
                f"[{make_hourly_payload()}]",
                make_hourly_payload()[:-1],
                make_hourly_payload() + "{}",
            ],
            *[
                make_hourly_payload() + '],"x":[1',
                make_hourly_payload() + "]} junk",
                f'1],"enclosed":[{{}},{make_hourly_payload()}',
            ],
            make_hourly_payload({"floats": ["1", 2]}),
            make_hourly_payload({"floats": [float("nan"), 2]}),
            make_hourly_payload([1, 2]),
            make_hourly_payload(step_s=3600.5),
            make_hourly_payload(utc_offset_s="25200"),
        ],
        "no_block": [
            "{}",
            make_hourly_payload(start_s=None),
            make_hourly_payload(utc_offset_s=None),
        ],
        "bad_axis": [
            *[
                make_hourly_payload(step_s=0),
                make_hourly_payload(step_s=None),
                make_hourly_payload(end_s=None),
            ],
            make_hourly_payload(utc_offset_s=max_long),
            make_hourly_payload(end_s=max_long, variables=empty_variables),
            *[
                make_hourly_payload(end_s=max_long),
                make_hourly_payload(start_s=-max_long),
                make_hourly_payload(step_s=0, variables=[]),
            ],
        ],
        "few_variables": [
            make_hourly_payload(variables=empty_variables[1:]),
            make_hourly_payload(variables=None),
        ],
        "bad_length": [
            make_hourly_payload({"floats": []}),
            make_hourly_payload({"floats": [1, 2, 3]}),
            make_hourly_payload(end_s=0),
        ],
    }
    expected = {text: verdict for verdict, texts in cases.items() for text in texts}
    blocks = decode_payload_texts(spark, "hourly", expected)
    verdicts = [
        row.verdict for row in block_summaries(blocks).orderBy("fetch_id").collect()
    ]
    assert verdicts == list(expected.values())
    assert expand_series(blocks, "hourly").count() == 2 + 2 + 2 + 2 + 0 + 1 + 2


def make_payload_without_vectors(start_s, end_s):
    empty_variables = [{}] * len(FIELDS["hourly"])
    return make_hourly_payload(
        utc_offset_s=0,
        start_s=start_s,
        end_s=end_s,
        step_s=1,
        variables=empty_variables,
    )


def test_time_axis_must_fit_supported_timestamp_range(spark):
    axes = [
        (MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS + 1),
        (MIN_EPOCH_SECONDS - 1, 0),
        (0, MAX_EPOCH_SECONDS + 2),
    ]
    summaries = block_summaries(
        decode_payload_texts(
            spark, "hourly", [make_payload_without_vectors(*axis) for axis in axes]
        )
    )
    actual = summaries.orderBy("fetch_id").select("verdict", "n_steps").collect()
    assert actual == [("ok", 315_537_897_600), ("bad_axis", None), ("bad_axis", None)]


def test_long_time_axis_is_expanded_across_partitions(spark):
    series_df = expand_series(
        decode_payload_texts(
            spark, "hourly", [make_payload_without_vectors(0, 1_000_001)]
        ),
        "hourly",
    )
    partition_ids_df = series_df.select("local_ts", spark_partition_id().alias("task"))
    aggregations = count("*"), count_distinct("local_ts"), count_distinct("task") > 2
    assert partition_ids_df.agg(*aggregations).first() == (1_000_001, 1_000_001, True)


def test_chunked_expansion_preserves_values(spark):
    blocks = decode_payload_texts(
        spark, "daily", [json.dumps(make_payload_document("daily", time_at(), 7))]
    )
    unchunked, chunked = (
        collect_rows(expand_series(blocks, "daily", chunk_steps=n)) for n in (7, 3)
    )
    assert_same_rows(chunked, unchunked)


def test_oversized_response_fails_only_matching_requests(spark):
    call = ("forecast", "hourly", 10.7626, 106.6602, None, None, None, None)
    response = (
        1,
        time_at(),
        *call,
        1,
        200,
        None,
        make_payload_without_vectors(0, 10**10),
    )
    requests = create_df(spark, "weather_requests", [(1, time_at())])
    answers = answer_weather(requests, create_df(spark, "weather_payloads", [response]))
    assert answers.select("code", "reason").collect() == [(500, "too_large")]


def make_corrupted_payload(rng, interval):
    """Build a valid payload, then replace or remove up to two values at any depth."""
    document = make_payload_document(interval, time_at(), 2)
    for _ in range(rng.randrange(1, 3)):
        parent = document
        while parent:
            key = rng.choice(
                list(parent) if isinstance(parent, dict) else range(len(parent))[:8]
            )
            if isinstance(parent[key], (dict, list)) and rng.random() < 0.9:
                parent = parent[key]
                continue
            parent[key] = rng.choice(
                [None, 0, -1, 1800, 1.5, "1", "", True, [], {}, [1], [[1, 2]]]
            )
            if rng.random() < 0.2:
                del parent[key]
            break
    return document


def has_type(value, schema):
    if value is None:
        return True
    if isinstance(schema, dict):
        return type(value) is dict and all(
            has_type(value.get(k), schema[k]) for k in schema
        )
    if isinstance(schema, list):
        return type(value) is list and all(has_type(item, schema[0]) for item in value)
    return type(value) in (schema, int)


def reference_verdict(document, interval):
    variable_schema = {"value": float, "floats": [float], "longs": [int]}
    block_schema = {
        "start_s": int,
        "end_s": int,
        "step_s": int,
        "variables": [variable_schema],
    }
    if not has_type(document, {"utc_offset_s": int, interval: block_schema}):
        return "unreadable"
    start, end, step, variables = map((document.get(interval) or {}).get, block_schema)
    if start is None or document.get("utc_offset_s") is None:
        return "no_block"
    if interval != "current" and (end is None or (step or 0) <= 0):
        return "bad_axis"
    if len(variables or []) < len(FIELDS[interval]):
        return "few_variables"
    for name, variable in zip(FIELDS[interval], variables):
        vector = (variable or {}).get("longs" if name in SUN_TIME_FIELDS else "floats")
        if vector is not None and len(vector) != len(range(start, end, step)):
            return "bad_length"
    return "ok"


@pytest.mark.parametrize("interval", FIELDS)
def test_validation_matches_reference_on_fuzzed_payloads(spark, interval):
    rng = random.Random(1)
    documents = [make_corrupted_payload(rng, interval) for _ in range(3000)]
    summaries = block_summaries(
        decode_payload_texts(spark, interval, map(json.dumps, documents))
    )
    actual = [row.verdict for row in summaries.orderBy("fetch_id").collect()]
    assert actual == [reference_verdict(document, interval) for document in documents]


def test_expand_series_uses_block_step_and_selected_fields(spark):
    text = json.dumps(
        make_payload_document("hourly", time_at(1), 3, step_s=1800, offset_s=-3600)
    )
    series_df = expand_series(
        decode_payload_texts(spark, "hourly", [text]), "hourly", ["rain"], keep=[]
    )
    assert series_df.columns == ["fetch_id", "local_ts", "local_date", "rain"]
    actual = [(row.local_ts, row.rain) for row in series_df.collect()]
    assert actual == [(time_at(1), 6.0), (time_at(1.5), 6.125), (time_at(2), 6.25)]


def test_sun_times_stay_epoch_seconds_with_sunset_first(spark):
    text = json.dumps(make_payload_document("daily", time_at(), 1, step_s=86400))
    (day,) = expand_series(
        decode_payload_texts(spark, "daily", [text]), "daily"
    ).collect()
    assert (day.sunset, day.sunrise) == (
        to_epoch_seconds(time_at()) + 5,
        to_epoch_seconds(time_at()) + 6,
    )


def test_current_snapshot_decodes_humidity_before_temperature(spark):
    text = json.dumps(make_payload_document("current", time_at(2.25), 1))
    (snapshot,) = current_snapshots(
        decode_payload_texts(spark, "current", [text])
    ).collect()
    assert snapshot.date_text == "2026-03-08 02:15:00"
    assert (snapshot.relative_humidity_2m, snapshot.temperature_2m) == (0.0, 1.0)


def test_invalid_payloads_are_quarantined_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path
):
    counts = [
        expand_hourly_series(spark, awkward_dir, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert counts[0] == counts[1]
    quarantine = collect_rows(
        Output(spark, str(tmp_path)).table("hourly_series_quarantine").read()
    )
    expected = [
        (block["fetch_id"], block["verdict"])
        for block in run_reference_sql(awkward_dir, "decode_weather_blocks")
        if block["interval_name"] == "hourly" and block["verdict"] != "ok"
    ]
    assert sorted((row["fetch_id"], row["verdict"]) for row in quarantine) == sorted(
        expected
    )
