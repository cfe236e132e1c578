"""Jobs that maintain, validate and serve the hourly history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size

from weatherframe.catalog import READING_FIELDS, VARIABLES
from weatherframe.operators import backfill, history, quality
from weatherframe.operators.history import READING_KEY
from weatherframe.operators.upserts import (
    split_by_arrival_time,
    history_table,
    merge_readings,
)
from weatherframe.plans.inputs import load_reading_versions, settled_readings
from weatherframe.sources.tables import read_table
from weatherframe.storage.scratch import cached
from weatherframe.storage.snapshots import Output


def upsert_hourly_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert raw readings into ``history``, handling duplicates, late data and corrections.

    Returns the latest version of the whole row for each point and hour, by arrival time. Each batch
    writes only new or updated rows. The merge is idempotent and independent of batch order.
    """
    target_table = history_table(Output(spark, output_dir))
    readings_df = read_table(spark, data_dir, "hourly_readings")
    for batch_df in split_by_arrival_time(readings_df, "landed_at", n_batches):
        merge_readings(target_table, batch_df)
    return target_table.read().select(
        *READING_KEY,
        "local_date",
        "reading_id",
        "province",
        "landed_at",
        *READING_FIELDS
    )


def backfill_hourly_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date = date(2026, 3, 1),
    end_date: date = date(2026, 5, 9),
) -> DataFrame:
    """Backfill each point's history from stored archive responses and plan the remaining calls.

    Returns one row per point and run of consecutive dates that are all complete (24 hours) or all
    incomplete, with counts of stored, backfilled and missing hours. The date range is inclusive.

    Writes the backfilled data to ``completed_history``, leaving existing readings unchanged, the
    runs to ``coverage``, and one call per incomplete run to ``archive_calls``.
    """
    output = Output(spark, output_dir)
    points_df = read_table(spark, data_dir, "weather_points")
    archive_df = backfill.extract_archive_rows(
        read_table(spark, data_dir, "weather_payloads"), points_df
    )
    backfilled_df = backfill.backfill_history(
        read_table(spark, data_dir, "hourly_readings"), archive_df
    )
    target_table = output.table("completed_history", partition_by="local_date").replace(
        backfilled_df
    )
    runs_df = backfill.coverage_runs(
        target_table.read(), points_df, start_date, end_date
    )
    coverage_df = output.table("coverage").replace(runs_df).read()
    output.table("archive_calls").replace(
        backfill.archive_calls(coverage_df, points_df)
    )
    return coverage_df


def select_date_window(
    spark: SparkSession,
    data_dir: str,
    today: date = date(2026, 5, 6),
    start_date: date = date(2026, 4, 29),
    end_date: date = date(2026, 5, 4),
    past_days: int = 2,
    forecast_days: int = 1,
) -> DataFrame:
    """Filter the history to three date windows: absolute, relative to today, and today onward.

    Returns one row per window and matching reading. The absolute window includes both dates; the
    relative window has an exclusive end, ``forecast_days`` after ``today``.
    """
    windows = {
        "absolute": history.date_window(start_date, end_date),
        "relative": history.date_window(None, None, past_days, forecast_days, today),
        "open_ended": history.date_window(past_days=0, today=today),
    }
    windowed_df = history.select_windows(
        settled_readings(spark, data_dir, *VARIABLES), windows
    )
    return windowed_df.select("window_name", *READING_KEY, *VARIABLES)


def serve_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve hourly requests with absolute date ranges from history, without calling the provider.

    Returns one row per valid hourly request with two ISO dates. ``records`` lists the readings of
    the point whose coordinates match exactly, and ``n_missing`` counts the hours left to fetch.
    """
    return history.answer_from_history(
        history.absolute_date_ranges(read_table(spark, data_dir, "weather_requests")),
        read_table(spark, data_dir, "weather_points"),
        read_table(spark, data_dir, "hourly_readings"),
    )


def serve_day_count_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve hourly requests with relative date ranges from history.

    The range runs from ``past_days`` (default 0) before the request date up to, but excluding,
    ``forecast_days`` (default 7) after it. The output has the same format as
    ``serve_history_requests``.
    """
    return history.answer_from_history(
        history.relative_date_ranges(read_table(spark, data_dir, "weather_requests")),
        read_table(spark, data_dir, "weather_points"),
        read_table(spark, data_dir, "hourly_readings"),
    )


def collect_history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each point's readings into one time-ordered array per day.

    Returns one row per point and date, in the serving format. Missing hours are omitted.
    """
    versions_df = load_reading_versions(spark, data_dir, *VARIABLES)
    return history.collect_records(history.deduplicate_by_day(versions_df))


def fill_hourly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each point's history to a regular hourly series, interpolating short gaps.

    Returns one row per hour from a point's first reading to its last. Temperature, humidity and
    wind are interpolated between values at most 6 hours apart. Precipitation is never interpolated.
    """
    return quality.regularize_series(settled_readings(spark, data_dir, *VARIABLES))


def flag_suspect_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks on the readings and return one row per violation.

    ``flaw`` is ``humidity_range``, ``negative_precipitation``, ``temperature_spike`` (over 8
    degrees from both adjacent hours) or ``temperature_stuck`` (constant for 6 or more hours).

    Splits the history into ``quarantined_readings`` and ``clean_readings``.
    """
    output = Output(spark, output_dir)
    readings_df = settled_readings(spark, data_dir, "province", *READING_FIELDS)
    has_violations = size("flaws") > 0
    with cached(quality.with_quality_flags(readings_df)) as checked_df:
        output.table("clean_readings").replace(
            checked_df.filter(~has_violations).drop("flaws")
        )
        quarantine_table = output.table("quarantined_readings").replace(
            checked_df.filter(has_violations)
        )
    return quarantine_table.read().select(
        *READING_KEY, explode("flaws").alias("flaw"), "reading_id"
    )
