"""Jobs that compute weather statistics from the hourly history."""

from pyspark.sql import DataFrame, SparkSession

from weatherframe.catalog import READING_FIELDS, VARIABLES
from weatherframe.operators import heat, rain, rain_systems, rollups
from weatherframe.operators.history import deduplicate_by_day
from weatherframe.plans.inputs import (
    load_reading_versions,
    load_observed_weather,
    settled_readings,
)
from weatherframe.sources.tables import read_table
from weatherframe.storage.snapshots import Output

_EXTRA_QUANTILE_VARIABLES = (
    "relative_humidity_2m",
    "dew_point_2m",
    "cloud_cover",
    "pressure_msl",
)


def province_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the readings to one observed value per province and hour.

    All points are weighted equally. The rows share their key with the predictions, which are
    scored against them.
    """
    return load_observed_weather(spark, data_dir)


def hourly_to_daily_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each point's daily extremes, sums and dominant wind to the ``daily`` table.

    Returns one row per point and date, with columns named after the provider's daily fields.
    ``n_hours`` shows how complete the day is, and the dominant wind is the bearing of the summed
    wind vectors.
    """
    fields = (name for name in READING_FIELDS if name not in _EXTRA_QUANTILE_VARIABLES)
    daily_df = rollups.daily_weather(
        deduplicate_by_day(load_reading_versions(spark, data_dir, *fields))
    )
    return Output(spark, output_dir).table("daily").replace(daily_df).read()


def interpolate_to_province_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly temperature at each province's site from the nearest reporting points.

    Returns one row per province and hour with a reading within 100 km. Uses the four nearest
    points, weighted by inverse squared distance.
    """
    return rollups.interpolate_site_temperatures(
        settled_readings(spark, data_dir, "temperature_2m"),
        read_table(spark, data_dir, "weather_points"),
        read_table(spark, data_dir, "provinces"),
    )


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly distribution of each variable in each province.

    Returns one row per province, month and variable, with an exact count and the 5th, 50th, 95th
    and 99th percentiles, each with a rank error of at most 0.1%.
    """
    return rollups.monthly_quantiles(
        settled_readings(spark, data_dir, "province", *VARIABLES)
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed by direction for each province.

    Returns one row per province and 45-degree compass sector, or ``calm`` below 2 km/h, with its
    share of the province's readings.
    """
    readings = settled_readings(
        spark, data_dir, "province", "wind_speed_10m", "wind_direction_10m"
    )
    return rollups.wind_sectors(readings)


def heat_waves(
    spark: SparkSession, data_dir: str, hot_degrees: float = 35.0, min_days: int = 3
) -> DataFrame:
    """Find the runs of hot days at each point.

    Returns one row per run of at least ``min_days`` consecutive days that reach ``hot_degrees``,
    with its peak. A day without a temperature ends a run.
    """
    return heat.find_heat_waves(
        settled_readings(spark, data_dir, "temperature_2m"), hot_degrees, min_days
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every reading with its point's normal temperature for that hour of the day.

    The normal is the mean over the point's whole history. ``z_score`` gives the anomaly in sample
    standard deviations, and is null where that hour has no variance.
    """
    return heat.compute_temperature_anomalies(
        settled_readings(spark, data_dir, "temperature_2m")
    )


def rolling_rain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour and 72-hour rainfall totals per point, for flood monitoring.

    Returns one row per reading. Windows are time-based, and the counts give the number of values
    in each.
    """
    return rain.rolling_totals(load_reading_versions(spark, data_dir, "precipitation"))


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each point's wet hours into spells, with their length, total and peak.

    Returns one row per spell. An hour is wet at 0.1 mm or more, and a spell continues while wet
    hours are at most 3 hours apart.
    """
    return rain.find_wet_spells(settled_readings(spark, data_dir, "precipitation"))


def daily_wettest_points(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Rank the wettest points of each province for each day.

    Returns up to ``n`` rows per province and date, for points with any rain. Ties are broken by
    the lowest id.
    """
    return rain.wettest_points(
        settled_readings(spark, data_dir, "province", "precipitation"), n
    )


def track_rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track areas of rain through space and time, returning one row per system.

    A half-degree cell is wet in an hour if its points average at least 1 mm. A system is a
    connected component of wet cell-hours that are adjacent in space and time.
    """
    readings = settled_readings(spark, data_dir, "precipitation")
    points = read_table(spark, data_dir, "weather_points")
    return rain_systems.find_rain_systems(rain_systems.wet_cell_hours(readings, points))


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's running soil water balance, to show drought and runoff by day.

    The soil holds up to 40 mm and starts half full. Returns one row per point and date, with the
    end-of-day storage, runoff and unmet evaporative demand.
    """
    readings = settled_readings(
        spark, data_dir, "precipitation", "et0_fao_evapotranspiration"
    )
    return rain.compute_soil_water(readings)
