"""Test that stored tables stay consistent after failures and that jobs resume on restart."""

import json
import os
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, col, to_date

from tests.awkward_tables import to_epoch_seconds, make_payload_document
from tests.helpers import (
    SimulatedCrash,
    time_at,
    create_df,
)
from weatherframe.cli import discover_jobs
from weatherframe.operators.upserts import (
    history_table,
    upsert,
    merge_hourly_payloads,
    merge_readings,
)
from weatherframe.sources.tables import SCHEMAS, table_path
from weatherframe.storage.snapshots import MAX_LAYERS, Output, SnapshotTable

STREAMING_JOBS = sorted(name for name in discover_jobs() if name.startswith("stream_"))


def create_daily_df(spark, *rows):
    df = create_df(spark, "day string, id bigint, value bigint", rows)
    return df.withColumn("day", to_date("day"))


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 3


def test_readers_have_snapshot_isolation(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path)).replace(spark.range(3))
    previous_df = table.read()
    previous_folders = table.folders()
    table.replace(spark.range(5))
    assert (previous_df.count(), table.read().count()) == (3, 5)
    assert table.superseded_folders() == previous_folders


def test_put_partition_overwrites_only_target_partition(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), partition_by="number")
    for partition_value, n_rows in ((1, 3), (2, 3), (3, 1), (1, 2), (2, 0)):
        table.put_partition(spark.range(n_rows), partition_value)
    assert sorted(table.read().collect()) == [(0, 1), (0, 3), (1, 1)]
    assert len(table.superseded_folders()) == 2


def test_upserts_supersede_older_rows_and_trigger_compaction(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), partition_by="day", key=["id"])
    edge_case_rows = [("0001-01-01", -1, 0), (None, -2, 0)]
    table.upsert(
        lambda: create_daily_df(
            spark, *edge_case_rows, *(("2026-03-01", n, 0) for n in range(9000))
        )
    )
    initial_folders = set(table.folders())
    for value in range(1, MAX_LAYERS + 3):
        table.upsert(
            lambda: create_daily_df(spark, ("2026-03-01", 7, value), (None, -2, value)),
            step=value,
        )
    reader = SnapshotTable(spark, str(tmp_path))
    assert len(reader.folders()) < MAX_LAYERS + 2
    assert len(initial_folders & set(reader.folders())) == 2
    updated_rows = [(None, -2, MAX_LAYERS + 2), (date(2026, 3, 1), 7, MAX_LAYERS + 2)]
    assert reader.read().filter("value > 0").orderBy("id").collect() == updated_rows
    assert reader.read(["0001-01-01"]).collect() == [(date(1, 1, 1), -1, 0)]

    arrow_tables = [pq.read_table(folder) for folder in reader.compact().folders()]
    assert sum(map(len, arrow_tables)) == reader.read().count() == 9002
    assert reader.note == {"step": MAX_LAYERS + 2}


def test_write_conflict_raises_without_data_loss(spark, tmp_path):
    table, concurrent_writer = (
        SnapshotTable(spark, str(tmp_path), "day", key=["id"]) for _ in range(2)
    )
    table.replace(create_daily_df(spark, (None, 1)))

    def merge_with_concurrent_write(df):
        upsert(concurrent_writer, create_daily_df(spark, (None, 2)), DataFrame.distinct)
        return df

    with pytest.raises(FileExistsError):
        upsert(table, create_daily_df(spark, (None, 3)), merge_with_concurrent_write)
    assert sorted(row.id for row in table.read().collect()) == [1, 2]


def test_late_correction_replaces_entire_row_and_stale_update_is_ignored(
    spark, tmp_path
):
    history = history_table(Output(spark, str(tmp_path)))
    initial_rows = [
        (1, 1, "A", time_at(1), time_at(30), 20.0),
        (2, 1, "A", time_at(25), time_at(30), 21.0),
    ]
    updates = [
        (3, 1, "A", time_at(1), time_at(900), None),
        (4, 1, "A", time_at(25), time_at(2), 99.0),
    ]
    for rows in (initial_rows, updates):
        merge_readings(history, create_df(spark, "hourly_readings", rows))
    stored_rows = history.read().select("reading_id", "temperature_2m").collect()
    assert sorted(stored_rows) == [(2, 21.0), (3, None)]


LATE_READING = (10**6, 1, "An, Bình", time_at(2), time_at(9000), 50.0, 50.0, 50.0, 50.0)
LATE_SNAPSHOT = {
    "fetch_id": 10**6,
    "fetched_at": time_at(900),
    "interval_name": "current",
    "latitude": 10.0,
    "longitude": 106.0,
    "payload": json.dumps(make_payload_document("current", time_at(900), 1)),
}
LATE_FILE = (
    10**6,
    "late.csv",
    time_at(900),
    f"province,datetime\nNorth,{time_at(901)}",
)


def test_retry_after_interrupted_merge_applies_fetches_once(spark, tmp_path):
    key = ["latitude", "longitude", "local_ts"]
    series = SnapshotTable(spark, str(tmp_path / "series"), "local_date", key=key)
    merge_log = SnapshotTable(spark, str(tmp_path / "ledger"), "series_version")
    payload = json.dumps(make_payload_document("hourly", time_at(), 1))
    base_row = {"endpoint": "forecast", "interval_name": "hourly", "payload": payload}
    base_row |= {"latitude": 10.0, "longitude": 106.0}
    first_df, second_df = (
        create_df(spark, "weather_payloads", [base_row | {"fetch_id": n}])
        for n in (1, 2)
    )

    merge_hourly_payloads(series, merge_log, first_df)
    with patch.object(series, "upsert", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        merge_hourly_payloads(series, merge_log, second_df)
    for _ in range(2):
        merge_hourly_payloads(series, merge_log, second_df)
        assert series.read().select("fetch_id", "n_versions").collect() == [(2, 2)]


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_starts_with_empty_source_dir(spark, tmp_path, name):
    for table in SCHEMAS:
        Path(table_path(str(tmp_path), table)).mkdir()
    assert discover_jobs()[name](spark, str(tmp_path)).isEmpty()


def test_inbox_csv_files_are_ingested_once(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_and_ingest(file_name, *hours):
        lines = ["province,datetime", *(f"Hà Nội,{time_at(hour)}" for hour in hours)]
        (inbox / file_name).write_text("\n".join(lines), encoding="utf-8")
        os.utime(inbox / file_name, (0, to_epoch_seconds(time_at(hours[0]))))
        return discover_jobs()["watch_prediction_inbox"](
            spark, str(inbox), str(tmp_path / "out")
        ).collect()

    assert write_and_ingest("unfinished.tmp", 9) == []
    assert write_and_ingest("a.csv", 1, 2) == [
        ("Hà Nội", 1, 2, time_at(1), time_at(2), time_at(1))
    ]
    assert write_and_ingest("b.csv", 2, 5) == [
        ("Hà Nội", 2, 3, time_at(1), time_at(5), time_at(2))
    ]
