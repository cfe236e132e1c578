"""Deduplicate hourly readings, filter them by date and serve history requests."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    flatten,
    greatest,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    unix_date,
    when,
)

from weatherframe.catalog import READING_FIELDS, VARIABLES
from weatherframe.functions import clock
from weatherframe.functions.dates import parse_iso_date
from weatherframe.functions.numbers import clamp, finite
from weatherframe.operators.keyed import (
    broadcast_if_small,
    last_per_key,
    lookup_join,
    salted_lookup_join,
)
from weatherframe.operators.nearest import points_by_location
from weatherframe.operators.nearest_search import LOCATION_COLUMNS
from weatherframe.operators.requests import build_fetch_specs
from weatherframe.storage.scratch import checkpoint

READING_KEY = ("point_id", "local_ts")
POINT_DAY_KEY = ("point_id", "local_date")
VERSION_ORDER = ("landed_at", "reading_id")

# Over 500 years of hourly readings, so a point above this threshold is mostly duplicates.
SKEWED_POINT_ROWS = 5_000_000

# The provider's defaults for day counts omitted from an API call.
DEFAULT_PAST_DAYS = 0
DEFAULT_FORECAST_DAYS = 7


def local_date() -> Column:
    """Return the date part of ``local_ts``."""
    return to_date("local_ts").alias("local_date")


def select_reading_versions(raw_readings: DataFrame, *columns: str) -> DataFrame:
    """Select the key, version and given columns, replacing non-finite readings with null."""
    value_cols = (
        finite(name).alias(name) if name in READING_FIELDS else name for name in columns
    )
    return raw_readings.select(*READING_KEY, *VERSION_ORDER, *value_cols)


def keep_latest_version(versions: DataFrame) -> DataFrame:
    """Keep the latest row per point and hour by ``landed_at``, then by highest ``reading_id``."""
    return last_per_key(versions, READING_KEY, VERSION_ORDER)


def get_latest_readings(raw_readings: DataFrame, *columns: str) -> DataFrame:
    """Drop duplicate and superseded readings, projecting to ``columns`` before the shuffle."""
    return keep_latest_version(select_reading_versions(raw_readings, *columns))


def get_skew_safe_versions(
    raw_readings: DataFrame,
    *columns: str,
    crowded_rows: int = SKEWED_POINT_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return reading versions that can be shuffled by point and time bucket without skew.

    Deduplicating within those buckets saves a shuffle but loses map-side deduplication. If any
    point has more than ``crowded_rows`` rows, the versions are therefore deduplicated up front.
    Pass raw row ``counts``, per point or at a finer grain, to avoid a scan for the skew check.
    """
    if counts is None:
        point_counts = raw_readings.groupBy("point_id").count()
    else:
        point_counts = counts.groupBy("point_id").agg(F.sum("count").alias("count"))
    skewed_points = point_counts.filter(col("count") > crowded_rows)
    versions = select_reading_versions(raw_readings, *columns)
    return keep_latest_version(versions) if skewed_points.count() else versions


def deduplicate_within_buckets(
    versions: DataFrame, bucket_window: WindowSpec, time_col: str = "local_ts"
) -> DataFrame:
    """Deduplicate like :func:`keep_latest_version`, using a window by point and time bucket."""
    next_time = lead(time_col).over(bucket_window.orderBy(time_col, *VERSION_ORDER))
    flagged = versions.withColumn("_is_replaced", next_time.eqNullSafe(col(time_col)))
    return flagged.filter(~col("_is_replaced")).drop("_is_replaced")


def deduplicate_by_day(versions: DataFrame) -> DataFrame:
    """Deduplicate readings, partitioning them so :func:`group_by_day` needs no extra shuffle."""
    with_date = versions.withColumn("local_date", local_date())
    return deduplicate_within_buckets(with_date, Window.partitionBy(*POINT_DAY_KEY))


def group_by_day(readings: DataFrame) -> GroupedData:
    """Group readings by point and date."""
    date_col = "local_date" if "local_date" in readings.columns else local_date()
    return readings.groupBy("point_id", date_col)


def date_window(
    start_date: date | None = None,
    end_date: date | None = None,
    past_days: int | None = None,
    forecast_days: int | None = None,
    today: date | None = None,
    column: str = "local_ts",
) -> Column:
    """Build a predicate on a timestamp or date column for an absolute or relative date range.

    If both dates are given, they define an inclusive range and override the day counts. Otherwise
    the range runs from ``past_days`` before ``today`` up to, but excluding, ``forecast_days``
    after it, and a missing count leaves that side unbounded. Filtering a stored table on
    ``local_date`` enables partition pruning.
    """
    if start_date and end_date:
        start = lit(start_date)
        end_exclusive = date_add(lit(end_date), 1)
    elif today is None and (past_days, forecast_days) != (None, None):
        raise ValueError("A window of day counts needs today's date.")
    else:
        start = None if past_days is None else today - timedelta(past_days)
        end_exclusive = (
            None if forecast_days is None else today + timedelta(forecast_days)
        )
    predicates = [lit(True)]
    if start is not None:
        predicates.append(col(column) >= clock.start_of_day(start))
    if end_exclusive is not None:
        predicates.append(col(column) < clock.start_of_day(end_exclusive))
    return reduce(and_, predicates)


def select_windows(series: DataFrame, windows: Mapping[str, Column]) -> DataFrame:
    """Emit each row once per named :func:`date_window` it matches, in a single filtered scan."""
    window_names = array(
        *(when(predicate, name) for name, predicate in windows.items())
    )
    exploded = series.filter(reduce(or_, windows.values())).withColumn(
        "window_name", explode(window_names)
    )
    return exploded.filter(col("window_name").isNotNull())


def _collect_daily_records(readings: DataFrame, time_col: Column) -> DataFrame:
    """Collect a time-ordered array of at most 24 ``records`` per point and day."""
    records = sort_array(collect_list(struct(time_col, *VARIABLES)))
    return group_by_day(readings).agg(records.alias("records"))


def collect_records(readings: DataFrame) -> DataFrame:
    """Collect one array of records per point and day, with timestamps formatted for serving."""
    daily_records = _collect_daily_records(
        readings, clock.format_timestamp(col("local_ts")).alias("date")
    )
    return daily_records.select(
        "point_id", "local_date", size("records").alias("n_records"), "records"
    )


def _collect_range_records(ranges: DataFrame, raw_readings: DataFrame) -> DataFrame:
    """Collect deduplicated readings for each distinct range with an equi-join on point and date.

    Ranges are first clamped to their point's available dates, so even a very long range costs no
    more than the history it returns. Unrequested days are filtered out before deduplication.
    """
    date_bounds = raw_readings.groupBy("point_id").agg(
        F.min("local_ts").cast("date").alias("oldest"),
        F.max("local_ts").cast("date").alias("newest"),
    )
    first_day = unix_date(greatest("first_day", "oldest"))
    last_day = unix_date(least("last_day", "newest"))
    range_days = checkpoint(
        lookup_join(ranges, date_bounds, ["point_id"], "inner")
        .withColumn(
            "day", explode(when(first_day <= last_day, sequence(first_day, last_day)))
        )
        .select(*ranges.columns, date_from_unix_date("day").alias("local_date"))
    )
    join_keys = ["point_id", "local_date"]
    requested_days = broadcast_if_small(range_days.select(*join_keys).distinct())
    requested_readings = lookup_join(
        raw_readings.withColumn("local_date", local_date()),
        requested_days,
        join_keys,
        "semi",
    )
    daily_records = _collect_daily_records(
        get_latest_readings(requested_readings, *VARIABLES), col("local_ts")
    )
    sorted_days = sort_array(collect_list(struct("local_date", "records")))
    joined = lookup_join(range_days, daily_records, join_keys, "inner")
    return joined.groupBy(*ranges.columns).agg(
        flatten(sorted_days["records"]).alias("records")
    )


def _hourly_ranges(
    requests: DataFrame, first_day: Column, last_day: Column
) -> DataFrame:
    is_valid_hourly = col("problem").isNull() & (col("interval_name") == "hourly")
    range_cols = (first_day.alias("first_day"), last_day.alias("last_day"))
    ranges = (
        build_fetch_specs(requests)
        .filter(is_valid_hourly)
        .select("request_id", *LOCATION_COLUMNS, *range_cols)
    )
    return ranges.dropna(subset=["first_day", "last_day"])


def absolute_date_ranges(requests: DataFrame) -> DataFrame:
    """Return ``first_day`` and ``last_day`` for valid hourly requests with two ISO dates."""
    return _hourly_ranges(
        requests, *(parse_iso_date(col(c)) for c in ("start_date", "end_date"))
    )


def relative_date_ranges(requests: DataFrame) -> DataFrame:
    """Return date ranges for valid hourly requests that use day offsets from the request date."""
    has_day_count = coalesce("past_days", "forecast_days").isNotNull()
    is_relative = has_day_count & col("start_date").isNull()
    today = when(is_relative, clock.to_epoch_day(col("received_at")).cast("long"))
    first_day = today - coalesce("past_days", lit(DEFAULT_PAST_DAYS))
    last_day = today + coalesce("forecast_days", lit(DEFAULT_FORECAST_DAYS)) - 1
    epoch_day_bounds = (
        clock.MIN_EPOCH_SECONDS // clock.SECONDS_PER_DAY,
        clock.MAX_EPOCH_SECONDS // clock.SECONDS_PER_DAY,
    )
    range_cols = (
        date_from_unix_date(clamp(day, *epoch_day_bounds).cast("int"))
        for day in (first_day, last_day)
    )
    return _hourly_ranges(requests, *range_cols)


def answer_from_history(
    ranges: DataFrame, points: DataFrame, raw_readings: DataFrame
) -> DataFrame:
    """Return the historical readings for each request's point and inclusive date range.

    A request's coordinates must match a point exactly. ``n_missing`` counts the hours in the
    range that have no reading.
    """
    point_ranges = checkpoint(
        lookup_join(ranges, points_by_location(points), LOCATION_COLUMNS)
    )
    range_key = ["point_id", "first_day", "last_day"]
    range_records = _collect_range_records(
        point_ranges.select(*range_key).distinct(), raw_readings
    )
    records = coalesce("records", array())
    n_days = greatest(datediff("last_day", "first_day") + 1, lit(0))
    return salted_lookup_join(point_ranges, range_records, range_key).select(
        "request_id",
        "point_id",
        size(records).alias("n_records"),
        (24 * n_days - size(records)).alias("n_missing"),
        records.alias("records"),
    )
