"""Jobs that expose the per-request output of each parsing and normalization step."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_size, col, lit

from weatherframe.catalog import CALL_SPEC_COLUMNS
from weatherframe.operators import nearest, requests
from weatherframe.operators.free_text_dates import read_free_text_dates
from weatherframe.plans.inputs import load_located_requests
from weatherframe.sources.tables import read_table


def default_request_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse request coordinates for both routes, using the default point for unparseable values.

    Returns one row per ``route`` and request. Each coordinate is parsed independently, without a
    range check. NaN and infinite values become null.
    """

    def load_raw_coordinates(route: str, table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return df.select(
            lit(route).alias("route"), "request_id", "latitude", "longitude"
        )

    all_requests = load_raw_coordinates("predict", "prediction_requests").union(
        load_raw_coordinates("weather", "weather_requests")
    )
    return requests.default_coordinates(all_requests)


def nearest_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each prediction request to the nearest site in the provinces table.

    Uses great-circle distance with no maximum radius. Ties are broken by the site listed first.
    """
    sites = read_table(spark, data_dir, "provinces")
    snapped = nearest.nearest_province(load_located_requests(spark, data_dir), sites)
    return snapped.select("request_id", "province", "distance_km")


def nearest_builtin_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each prediction request to the nearest of Vietnam's 63 built-in provinces.

    The service defaults to these sites when none are provided.
    """
    snapped = nearest.nearest_province(load_located_requests(spark, data_dir))
    return snapped.select("request_id", "province", "distance_km")


def nearest_weather_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snap each prediction request to the nearest weather point.

    The nearest-neighbor search is exact for any number of points and uses great-circle distance
    with no maximum radius. Ties are broken by the lowest ``point_id``.
    """
    points = read_table(spark, data_dir, "weather_points")
    snapped = nearest.with_nearest_point(load_located_requests(spark, data_dir), points)
    return snapped.select("request_id", "point_id", "distance_km")


def normalize_request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize mixed-format request dates, parsing year-first dates in both day/month orders.

    Ambiguous dates are otherwise parsed day-first. ``2026-04-05`` is 5 April in ``target_date``,
    which the service uses, and 4 May in ``day_first_date``.
    """
    raw_requests = read_table(spark, data_dir, "prediction_requests")
    with_iso_date = requests.normalize_dates(raw_requests)
    normalized = requests.normalize_dates(
        with_iso_date, "day_first_date", year_day_month=True
    )
    return normalized.select("request_id", "target_date", "day_first_date")


def parse_free_text_dates(
    spark: SparkSession, data_dir: str, table: str = "prediction_requests"
) -> DataFrame:
    """Parse natural-language request dates: weekdays, ordinals, partial and relative dates.

    Returns one row per request, with the matched format in ``wording``. This identifies requests
    with unambiguous dates that the service's stricter formats reject. ``table`` may also be
    ``worded_requests``.
    """
    parsed = read_free_text_dates(read_table(spark, data_dir, table))
    return parsed.select("request_id", "date_input", "target_date", "wording")


def build_target_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's lookup key from its normalized date and hour, or report an error.

    The hour is the first number in the hour string. Exactly one of ``datetime`` and ``problem`` is
    null.
    """
    keyed = requests.with_target_datetime(
        read_table(spark, data_dir, "prediction_requests")
    )
    return keyed.select("request_id", "target_hour", "datetime", "problem")


def resolve_requested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each weather request's interval and fields against the catalog.

    The interval defaults to ``hourly``, and a request without fields selects all of them.
    ``n_unknown`` counts the requested fields that are not in the catalog.
    """
    resolved = requests.resolve_fields(read_table(spark, data_dir, "weather_requests"))
    unknown_fields = F.filter(
        "requested_fields", lambda name: ~array_contains("catalog", name)
    )
    return resolved.select(
        "request_id",
        "interval_name",
        col("catalog").isNotNull().alias("known_interval"),
        array_size("catalog").alias("n_catalog"),
        "requested_fields",
        array_size(unknown_fields).alias("n_unknown"),
    )


def build_fetch_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider API call specification for each weather request.

    Returns one row per request, with its endpoint, interval, location and range, or a ``problem``.
    Requests with the same ``spec_key`` can share a response.
    """
    specs = requests.build_fetch_specs(read_table(spark, data_dir, "weather_requests"))
    return specs.select(
        "request_id", "api_used", *CALL_SPEC_COLUMNS, "time_zone", "problem", "spec_key"
    )
