"""Parse request strings into typed columns, recording errors in ``problem`` instead of raising."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    sha2,
    split,
    to_json,
    try_element_at,
    when,
)

from weatherframe.catalog import FIELDS, INTERVALS, CALL_SPEC_COLUMNS
from weatherframe.functions import dates
from weatherframe.functions.numbers import finite, parse_float, parse_int
from weatherframe.operators.frames import named_struct, with_column_evaluated_once

# Defaults for omitted request parameters. The default location is Ho Chi Minh City.
DEFAULT_LATITUDE = 10.7626
DEFAULT_LONGITUDE = 106.6602
DEFAULT_INTERVAL = "hourly"
DEFAULT_ENDPOINT = "forecast"

# The provider's endpoints and the time zone requested for its responses.
ENDPOINTS = ("forecast", "archive", "air_quality")
TIME_ZONE = "Asia/Bangkok"


def is_provided(name: str) -> Column:
    """Check that a parameter is neither null nor empty. The result is never null."""
    return col(name).isNotNull() & (col(name) != "")


def default_coordinates(
    requests: DataFrame,
    latitude: float = DEFAULT_LATITUDE,
    longitude: float = DEFAULT_LONGITUDE,
) -> DataFrame:
    """Parse ``latitude`` and ``longitude`` independently, without range validation.

    Missing or unparseable values fall back to the defaults, flagged by ``latitude_defaulted`` and
    ``longitude_defaulted``. NaN and infinity become null.
    """
    defaults = {"latitude": latitude, "longitude": longitude}
    parsed = named_struct(**{name: parse_float(col(name)) for name in defaults})
    columns = {}
    for name, default in defaults.items():
        coordinate = col("_typed")[name]
        # Adding zero normalizes -0.0 to 0.0, so equal locations serialize and hash identically.
        columns[name] = finite(coalesce(coordinate, lit(default))) + 0.0
        columns[f"{name}_defaulted"] = coordinate.isNull()
    return (
        with_column_evaluated_once(requests, "_typed", parsed)
        .withColumns(columns)
        .drop("_typed")
    )


def normalize_dates(
    requests: DataFrame, output: str = "target_date", year_day_month: bool = False
) -> DataFrame:
    """Add the date parsed from ``date_input``, or null if invalid; see :func:`dates.parse_date`."""
    normalized = requests.withColumn(
        "_tidy", dates.normalize_date_text(col("date_input"))
    )
    parsed = dates.parse_date(col("_tidy"), year_day_month)
    return with_column_evaluated_once(normalized, output, parsed).drop("_tidy")


def normalize_hours(requests: DataFrame) -> DataFrame:
    """Parse the first number in ``hour_input`` into ``target_hour``, or set ``hour_problem``."""
    digits = col("_digits")
    hour = dates.parse_hour_of_day(digits)
    error_code = when(digits == "", "bad_hour").when(hour.isNull(), "hour_out_of_range")
    extracted = with_column_evaluated_once(
        requests, "_digits", dates.extract_first_number(col("hour_input"))
    )
    return extracted.withColumns(
        {"target_hour": hour, "hour_problem": error_code}
    ).drop("_digits")


def with_target_datetime(
    requests: DataFrame, read_dates: Callable[[DataFrame], DataFrame] = normalize_dates
) -> DataFrame:
    """Add ``target_date``, ``target_hour`` and either a ``datetime`` key or a ``problem`` code."""
    error_code = (
        when(~is_provided("date_input") | col("hour_input").isNull(), "missing_param")
        .when(col("target_date").isNull(), "bad_date")
        .otherwise(col("hour_problem"))
    )
    hour_key = dates.format_hour_key(col("target_date"), col("target_hour"))
    normalized = normalize_hours(read_dates(requests))
    return normalized.withColumns({"datetime": hour_key, "problem": error_code}).drop(
        "hour_problem"
    )


def _interval() -> Column:
    return coalesce("interval_name", lit(DEFAULT_INTERVAL))


def catalog_fields(interval: Column) -> Column:
    """Return an interval's field names in catalog order, or null for an unknown interval."""
    field_lists = array(
        *(split(lit(",".join(fields)), ",") for fields in FIELDS.values())
    )
    return try_element_at(map_from_arrays(lit(list(FIELDS)), field_lists), interval)


def resolve_fields(requests: DataFrame) -> DataFrame:
    """Apply the default ``interval_name`` and add ``catalog`` and ``requested_fields``.

    ``fields_input`` is split on commas with no further normalization; if omitted, all catalog
    fields are requested. Both arrays are null for an unknown interval.
    """
    catalog = catalog_fields(_interval())
    requested = when(is_provided("fields_input"), split("fields_input", ",")).otherwise(
        catalog
    )
    return requests.withColumns(
        {
            "interval_name": _interval(),
            "catalog": catalog,
            "requested_fields": when(catalog.isNotNull(), requested),
        }
    )


def spec_key() -> Column:
    """Hash the call spec into a key that uniquely identifies it across request and payload rows."""
    columns = {name: col(name) for name in CALL_SPEC_COLUMNS}
    columns.update(latitude=col("latitude") + 0.0, longitude=col("longitude") + 0.0)
    return sha2(to_json(named_struct(**columns)), 256)


def build_fetch_specs(requests: DataFrame) -> DataFrame:
    """Build the API call spec for each weather request, identified by ``spec_key``.

    An unknown ``api_type`` falls back to the forecast endpoint but is preserved in ``api_used``.
    Dates are passed through unparsed, and only if both are provided. ``fields_input`` is excluded
    from the spec: every call fetches all catalog fields, so it can serve any request for the same
    location and date range.
    """
    api_used = coalesce("api_type", lit(DEFAULT_ENDPOINT))
    has_range = is_provided("start_date") & is_provided("end_date")
    forecast_days = parse_int(col("forecast_days"))
    past_days = parse_int(col("past_days"))
    error_code = (
        when(~_interval().isin(*INTERVALS), "bad_interval")
        .when(is_provided("forecast_days") & forecast_days.isNull(), "bad_day_count")
        .when(is_provided("past_days") & past_days.isNull(), "bad_day_count")
    )
    with_coordinates = default_coordinates(requests).drop(
        "latitude_defaulted", "longitude_defaulted"
    )
    specs = with_coordinates.withColumns(
        {
            "api_used": api_used,
            "endpoint": when(api_used.isin(*ENDPOINTS), api_used).otherwise(
                DEFAULT_ENDPOINT
            ),
            "interval_name": _interval(),
            "start_date": when(has_range, col("start_date")),
            "end_date": when(has_range, col("end_date")),
            "forecast_days": forecast_days,
            "past_days": past_days,
            "time_zone": lit(TIME_ZONE),
            "problem": error_code,
        }
    )
    return specs.withColumn("spec_key", spec_key())


def distinct_calls(requests: DataFrame) -> DataFrame:
    """Deduplicate valid requests into API calls, with ``first_request_id`` and ``n_requests``."""
    valid_specs = build_fetch_specs(requests).filter(col("problem").isNull())
    calls = valid_specs.groupBy(*CALL_SPEC_COLUMNS).agg(
        F.min("request_id").alias("first_request_id"), count("*").alias("n_requests")
    )
    return with_column_evaluated_once(calls, "spec_key", spec_key())
