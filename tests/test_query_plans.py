"""Test that physical plans have the properties the jobs rely on at scale."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when, xxhash64

from tests.helpers import time_at, get_final_plan, create_df, settings
from weatherframe.cli import discover_jobs
from weatherframe.operators.history import date_window, get_skew_safe_versions
from weatherframe.operators.keyed import (
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
)
from weatherframe.operators.weather_answers import decode_matched_blocks
from weatherframe.sources.tables import read_table
from weatherframe.storage.snapshots import SnapshotTable

# These settings make Spark plan the small test tables as if they were very large.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "64",
}


def capture_job_plans(spark, data_dir, name):
    """Return the physical plans of a job's result, checkpoints and table overwrites."""
    df_class, plans = type(spark.range(0)), []
    checkpoint = df_class.checkpoint
    replace = SnapshotTable.replace

    def record_plan(df):
        plans.append(get_final_plan(df))
        return df

    with (
        settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}),
        patch.object(df_class, "checkpoint", lambda df: checkpoint(record_plan(df))),
        patch.object(
            SnapshotTable, "replace", lambda table, df: replace(table, record_plan(df))
        ),
    ):
        record_plan(discover_jobs()[name](spark, data_dir))
    return "\n".join(plans)


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_uses_skew_join_between_aggregations(spark, hot_key):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 5000).alias("key")
    skewed_df = spark.range(0, 300_000, numPartitions=16).select(
        key, xxhash64("id").alias("filler")
    )
    lookup_df = spark.range(20_000).groupBy((col("id") % 5000).alias("key")).count()
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = (
            lookup_join(skewed_df, lookup_df, ["key"])
            .groupBy("key")
            .max("filler", "count")
        )
        assert "SortMergeJoin(skew=true)" in get_final_plan(joined_df)


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_lookup_join_spreads_hot_key_across_partitions(spark, hot_key):
    id_col = col("id")
    key = when(id_col % 3 == 0, hot_key).otherwise(id_col % 5000).alias("key")
    requests_df = spark.range(300_000).select(id_col.alias("request_id"), key)
    lookup_df = spark.range(4000).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )
    joined_df = salted_lookup_join(requests_df, lookup_df, ["key"]).select(
        "request_id", "value"
    )
    partition_sizes = [
        row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 60_000
    expected_df = requests_df.join(lookup_df, "key", "left").select(*joined_df.columns)
    assert joined_df.exceptAll(expected_df).isEmpty()


@pytest.mark.parametrize("text_length, broadcast", [(10, True), (10_000, False)])
def test_broadcasts_only_tables_within_size_limit(spark, text_length, broadcast):
    lookup_df = spark.range(10).withColumn("text", repeat(lit("x"), text_length))
    with settings(spark, LARGE_INPUT_CONF):
        joined_df = lookup_join(
            spark.range(100), broadcast_if_small(lookup_df, max_bytes=1000), ["id"]
        )
        assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == broadcast


@pytest.mark.parametrize(
    "name",
    [
        "nearest_province",
        "build_target_datetimes",
        "build_fetch_specs",
        "parse_free_text_dates",
    ],
)
def test_request_cleaning_avoids_shuffles_and_python_udfs(spark, small_dir, name):
    assert not re.search(
        r"\bExchange|Python", capture_job_plans(spark, small_dir, name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "nearest_weather_point",
        "interpolate_to_province_sites",
        "serve_history_requests",
        "project_requested_fields",
        "plan_cached_fetches",
        "prediction_coverage_gaps",
    ],
)
def test_spatial_and_range_joins_are_equi_joins(spark, small_dir, name):
    with settings(spark, LARGE_INPUT_CONF):
        assert not re.search(
            "Cartesian|NestedLoop", capture_job_plans(spark, small_dir, name)
        )


@pytest.mark.parametrize(
    "name, pattern",
    [
        (
            "filter_predictions",
            r"PushedFilters: .*EqualTo\(province.*EqualTo\(datetime",
        ),
        ("select_date_window", r"PushedFilters: .*GreaterThanOrEqual\(local_ts"),
        ("rain_spells", r"ReadSchema: .*landed_at:timestamp_ntz,precipitation:double>"),
        (
            "missing_prediction_demand",
            r"ReadSchema: struct<province:string,datetime:string>",
        ),
        (
            "rain_detection_skill",
            r"ReadSchema: .*datetime:string,precipitation_random_forest",
        ),
        (
            "daily_request_outcomes",
            r"ReadSchema: .*interval_name:string,latitude:string",
        ),
        ("wind_rose", r"partial_max\(struct\(landed_at"),
        ("daily_wettest_points", r"WindowGroupLimit .*Partial"),
        ("interpolate_to_province_sites", r"WindowGroupLimit .*Partial"),
    ],
)
def test_data_is_reduced_before_shuffle(spark, small_dir, name, pattern):
    assert re.search(pattern, capture_job_plans(spark, small_dir, name))


def test_date_window_prunes_history_partitions(spark, awkward_dir):
    history_df = discover_jobs()["upsert_hourly_readings"](spark, awkward_dir)
    day = date(2026, 3, 8)
    filtered_df = history_df.filter(
        date_window(day, day, past_days=5, column="local_date")
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*local_date", get_final_plan(filtered_df)
    )
    assert {row.local_ts.date() for row in filtered_df.collect()} == {day}


@pytest.mark.parametrize(
    "name, n_intervals", [("quarter_hour_to_hourly", 1), ("answer_weather_requests", 4)]
)
def test_payload_is_parsed_once(spark, small_dir, name, n_intervals):
    assert capture_job_plans(spark, small_dir, name).count("from_json(") == n_intervals


def test_unmatched_payloads_are_filtered_before_shuffle(spark, small_dir):
    fetch_ids_df = spark.range(3).withColumnRenamed("id", "fetch_id")
    with settings(spark, LARGE_INPUT_CONF | {"spark.sql.adaptive.enabled": "false"}):
        plan = get_final_plan(
            decode_matched_blocks(
                fetch_ids_df, read_table(spark, small_dir, "weather_payloads")
            )
        )
    assert "Exchange hash" not in plan[plan.index("LeftSemi") :]


@pytest.mark.parametrize(
    "name", ["rolling_rain_totals", "collect_history_records", "hourly_to_daily_rollup"]
)
def test_readings_are_shuffled_once(spark, small_dir, name):
    assert capture_job_plans(spark, small_dir, name).count("Exchange ") == 1


@pytest.mark.parametrize("crowded_rows, n_versions", [(3, 3), (2, 1)])
def test_skewed_point_is_deduplicated_before_shuffle(spark, crowded_rows, n_versions):
    readings_df = create_df(
        spark, "hourly_readings", [(1, 1, None, time_at(), time_at())] * 3
    )
    assert (
        get_skew_safe_versions(readings_df, crowded_rows=crowded_rows).count()
        == n_versions
    )


def test_reported_errors_are_parsed_without_python_udfs(spark, small_dir):
    assert "Python" not in capture_job_plans(
        spark, small_dir, "reported_versus_measured_error"
    )
