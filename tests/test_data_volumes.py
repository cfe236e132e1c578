"""Test that jobs do not shuffle or write more data than necessary."""

import gzip
import json
from pathlib import Path

from pyspark.sql.functions import spark_partition_id

from tests.helpers import time_at, get_final_plan, create_df
from weatherframe.operators import rollups
from weatherframe.operators.upserts import history_table, merge_readings
from weatherframe.plans import weather_service
from weatherframe.storage.snapshots import Output, SnapshotTable


def capture_write_plans(monkeypatch, table_name):
    """Return a list that records the query plan of each subsequent write to the given table."""
    original_write, plans = SnapshotTable._write, []

    def write_spy(table, df, *args):
        if table.root.endswith(f"/{table_name}"):
            plans.append(get_final_plan(df))
        return original_write(table, df, *args)

    monkeypatch.setattr(SnapshotTable, "_write", write_spy)
    return plans


def test_merge_shuffles_batch_once_without_shuffling_existing_values(
    spark, tmp_path, monkeypatch
):
    history = history_table(Output(spark, str(tmp_path)))
    plans = capture_write_plans(monkeypatch, "history")
    for version in (1, 3, 2):
        rows = [
            (version, 1, "A", time_at(hour), time_at(version), float(version))
            for hour in (0, version)
        ]
        merge_readings(history, create_df(spark, "hourly_readings", rows))
    assert [plan.count("Exchange ") for plan in plans] == [1, 1, 1]
    merged_rows = history.read().orderBy("local_ts").collect()
    assert [row.temperature_2m for row in merged_rows] == [3.0, 1.0, 2.0, 3.0]


def assert_large_responses_are_compressed(spark, job, data_dir, tmp_path, monkeypatch):
    def run_and_read_responses(decode, **options):
        job(spark, data_dir, str(tmp_path), **options)
        (responses_dir,) = Output(spark, str(tmp_path)).table("responses").folders()
        texts = (
            decode(file.read_bytes()) for file in Path(responses_dir).glob("part-*")
        )
        return sorted(line for text in texts for line in text.splitlines())

    monkeypatch.setattr(weather_service, "MAX_PLAIN_RESPONSE_BYTES", 100)
    uncompressed = run_and_read_responses(bytes, compression="none")
    assert any(json.loads(line)["data"] for line in uncompressed)
    assert run_and_read_responses(gzip.decompress) == uncompressed
    assert Output(spark, str(tmp_path)).table("responses").read().count() == len(
        uncompressed
    )


def test_compresses_large_responses_from_landed_payloads(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = weather_service.answer_weather_requests
    assert_large_responses_are_compressed(
        spark, job, awkward_dir, tmp_path, monkeypatch
    )


def test_compresses_large_responses_from_fetched_payloads(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = weather_service.fetch_and_answer_weather
    assert_large_responses_are_compressed(
        spark, job, awkward_dir, tmp_path, monkeypatch
    )


def test_site_interpolation_limits_candidates_per_partition(spark, monkeypatch):
    original_top_per_key = rollups.top_per_key
    partition_sizes = []

    def top_per_key_spy(candidates_df, *args):
        partition_sizes.extend(
            row[1]
            for row in candidates_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_top_per_key(candidates_df, *args)

    monkeypatch.setattr(rollups, "TASK_CANDIDATES", 100)
    monkeypatch.setattr(rollups, "top_per_key", top_per_key_spy)
    estimates_df = rollups.interpolate_site_temperatures(
        create_df(
            spark,
            "hourly_readings",
            [(n, n, None, time_at(), time_at(), 20.0) for n in range(2000)],
        ),
        create_df(
            spark,
            "weather_points",
            [(n, None, 10 + n / 1e4, 106.0) for n in range(2000)],
        ),
        create_df(spark, "provinces", [(0, "A", 10.0, 106.0), (1, "B", 10.1, 106.0)]),
    )
    assert [(row.n_used, row.temperature_2m) for row in estimates_df.collect()] == [
        (4, 20.0)
    ] * 2
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 200
