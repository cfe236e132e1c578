"""Backfill the hourly history from the provider's archive and detect remaining gaps."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    explode,
    lit,
    minute,
    second,
    sequence,
    unix_date,
)

from weatherframe.catalog import READING_FIELDS, CALL_SPEC_COLUMNS
from weatherframe.functions import clock
from weatherframe.operators.blocks import decode_blocks
from weatherframe.operators.history import (
    READING_KEY,
    date_window,
    local_date,
    keep_latest_version,
    select_reading_versions,
)
from weatherframe.operators.keyed import broadcast_if_small, last_per_key, lookup_join
from weatherframe.operators.nearest_search import LOCATION_COLUMNS
from weatherframe.operators.requests import spec_key
from weatherframe.operators.series import expand_series
from weatherframe.operators.timeline import find_runs

_HOURS_PER_DAY = 24


def extract_archive_rows(payloads: DataFrame, points: DataFrame) -> DataFrame:
    """Return the latest archive values per point and whole hour, joined on exact coordinates."""
    points = broadcast_if_small(points.select("point_id", *LOCATION_COLUMNS))
    matched_payloads = lookup_join(
        payloads.filter(col("endpoint") == "archive"), points, LOCATION_COLUMNS, "semi"
    )
    blocks = decode_blocks(matched_payloads, ["hourly"])
    steps = expand_series(
        blocks, "hourly", READING_FIELDS, [*LOCATION_COLUMNS, "fetched_at"]
    )
    hourly_rows = steps.filter((minute("local_ts") == 0) & (second("local_ts") == 0))
    latest = last_per_key(
        hourly_rows, [*LOCATION_COLUMNS, "local_ts"], ["fetched_at", "fetch_id"]
    )
    joined = lookup_join(latest, points, LOCATION_COLUMNS, "inner")
    return joined.select(*READING_KEY, "fetch_id", *READING_FIELDS)


def backfill_history(raw_readings: DataFrame, archive: DataFrame) -> DataFrame:
    """Deduplicate readings and fill missing hours with archive rows, flagged as ``is_filled``."""
    readings = select_reading_versions(raw_readings, "province", *READING_FIELDS)
    # Archive rows have no ingestion timestamp, so any version of a reading takes precedence.
    latest = keep_latest_version(
        readings.unionByName(archive, allowMissingColumns=True)
    )
    is_filled = col("fetch_id").isNotNull()
    return latest.withColumns({"local_date": local_date(), "is_filled": is_filled})


def coverage_runs(
    history: DataFrame, points: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Group each point's dates into maximal complete or incomplete runs, with hour counts."""
    in_range = history.filter(date_window(start_date, end_date, column="local_date"))
    daily_counts = in_range.groupBy(
        "point_id", clock.to_epoch_day(col("local_date")).alias("day")
    ).agg(
        count_if(~col("is_filled")).alias("n_stored"),
        count_if("is_filled").alias("n_filled"),
    )
    date_spine = sequence(unix_date(lit(start_date)), unix_date(lit(end_date)), lit(1))
    n_missing = _HOURS_PER_DAY - col("n_stored") - col("n_filled")
    daily_coverage = (
        points.select("point_id", explode(date_spine).alias("day"))
        .join(daily_counts, ["point_id", "day"], "left")
        .fillna(0)
        .withColumns({"n_missing": n_missing, "is_complete": n_missing == 0})
    )
    aggregations = {
        name: (F.sum, col(name)) for name in ("n_stored", "n_filled", "n_missing")
    }
    return find_runs(
        daily_coverage, ["point_id", "is_complete"], "day", aggregations
    ).select(
        "point_id",
        date_from_unix_date("first").alias("start_date"),
        date_from_unix_date("last").alias("end_date"),
        "is_complete",
        *(col(name).cast("int") for name in aggregations),
    )


def archive_calls(coverage: DataFrame, points: DataFrame) -> DataFrame:
    """Return the point and hourly archive call spec needed to backfill each incomplete run."""
    gaps = lookup_join(
        coverage.filter(~col("is_complete")), points, ["point_id"], "inner"
    )
    calls = gaps.withColumns(
        {
            "endpoint": lit("archive"),
            "interval_name": lit("hourly"),
            **{name: col(name).cast("string") for name in ("start_date", "end_date")},
            **dict.fromkeys(("forecast_days", "past_days"), lit(None).cast("int")),
        }
    )
    return calls.select("point_id", spec_key().alias("spec_key"), *CALL_SPEC_COLUMNS)
