"""Aggregate deduplicated hourly readings into province, daily and distribution summaries."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    avg,
    col,
    cos,
    count,
    count_if,
    floor,
    get,
    greatest,
    hypot,
    inline,
    lit,
    pmod,
    radians,
    sin,
    to_date,
    trunc,
    when,
    xxhash64,
)

from weatherframe.catalog import VARIABLES
from weatherframe.functions import clock
from weatherframe.functions.numbers import clamp, approx_percentiles, round_to_precision
from weatherframe.operators.frames import named_struct, compute_num_tasks
from weatherframe.operators.history import group_by_day
from weatherframe.operators.keyed import broadcast_if_small, lookup_join, top_per_key
from weatherframe.operators.nearest_search import (
    LOCATION_COLUMNS,
    join_sites_within_radius,
)
from weatherframe.storage.scratch import checkpoint_as_parquet

COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
CALM_KMH = 2.0

# Per-task targets for the number of reading-site pairs to rank and of (hour, salt) buckets.
TASK_CANDIDATES = 1_000_000
_SLICES_PER_TASK = 32


def province_hourly_means(
    readings: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Compute each variable's unweighted mean per province and hour, keyed like the predictions."""
    means = (
        readings.filter(col("province").isNotNull())
        .groupBy("province", "local_ts")
        .agg(
            count("*").alias("n_points"), *(avg(name).alias(name) for name in variables)
        )
    )
    datetime = clock.format_timestamp(col("local_ts")).alias("datetime")
    return means.select("province", "local_ts", datetime, "n_points", *variables)


def _dominant_wind_direction() -> Column:
    """Return the bearing of the summed wind vectors, or null if they cancel out."""
    speed = col("wind_speed_10m")
    bearing = radians("wind_direction_10m")
    east = F.sum(speed * sin(bearing))
    north = F.sum(speed * cos(bearing))
    degrees = round_to_precision(pmod(F.degrees(atan2(east, north)), 360)) % 360
    return when(hypot(east, north) >= 1e-6, degrees)


def _daily_aggregates() -> dict[str, Column]:
    return {
        "n_hours": count("*").cast("int"),
        "weather_code": F.max("weather_code"),
        "temperature_2m_max": F.max("temperature_2m"),
        "temperature_2m_min": F.min("temperature_2m"),
        "apparent_temperature_max": F.max("apparent_temperature"),
        "apparent_temperature_min": F.min("apparent_temperature"),
        "precipitation_sum": round_to_precision(F.sum("precipitation")),
        "rain_sum": round_to_precision(F.sum("rain")),
        "showers_sum": round_to_precision(F.sum("showers")),
        "precipitation_hours": count_if(col("precipitation") > 0).cast("int"),
        "wind_speed_10m_max": F.max("wind_speed_10m"),
        "wind_gusts_10m_max": F.max("wind_gusts_10m"),
        "wind_direction_10m_dominant": _dominant_wind_direction(),
        "et0_fao_evapotranspiration": round_to_precision(
            F.sum("et0_fao_evapotranspiration")
        ),
    }


def daily_weather(
    readings: DataFrame, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Compute daily extremes, sums, rain hours and dominant wind per point, or only ``metrics``."""
    aggregates = _daily_aggregates()
    return group_by_day(readings).agg(
        *(aggregates[name].alias(name) for name in metrics or aggregates)
    )


def wind_sectors(readings: DataFrame) -> DataFrame:
    """Compute wind frequency and speed statistics per province and compass sector."""
    speed = col("wind_speed_10m")
    width = 360 / len(COMPASS_SECTORS)
    index = floor((pmod("wind_direction_10m", 360) + width / 2) / width) % len(
        COMPASS_SECTORS
    )
    direction = get(lit(list(COMPASS_SECTORS)), index.cast("int"))
    sectors = (
        readings.dropna(subset=["province", "wind_speed_10m", "wind_direction_10m"])
        .groupBy(
            "province",
            when(speed < CALM_KMH, "calm").otherwise(direction).alias("sector"),
        )
        .agg(
            count("*").alias("n_readings"),
            avg(speed).alias("mean_speed"),
            F.max(speed).alias("max_speed"),
        )
    )
    share = col("n_readings") / F.sum("n_readings").over(Window.partitionBy("province"))
    return sectors.select(
        "province",
        "sector",
        "n_readings",
        share.alias("share"),
        "mean_speed",
        "max_speed",
    )


def monthly_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each variable per province and month."""
    month = trunc(to_date("local_ts"), "month").alias("month_start")
    summaries = (
        named_struct(
            variable=name,
            n_values=count(name),
            **approx_percentiles(col(name), 5, 50, 95, 99),
        )
        for name in VARIABLES
    )
    grouped = readings.filter(col("province").isNotNull()).groupBy("province", month)
    aggregated = grouped.agg(array(*summaries).alias("summaries"))
    exploded = aggregated.select("province", "month_start", inline("summaries"))
    return exploded.filter(col("n_values") > 0)


def interpolate_site_temperatures(
    readings: DataFrame,
    points: DataFrame,
    sites: DataFrame,
    radius_km: float = 100.0,
    n_nearest: int = 4,
) -> DataFrame:
    """Estimate each site's hourly temperature from the nearest points that reported that hour.

    Uses inverse distance weighting with a power of 2, with distances clamped to at least 1 km.
    """
    nearby = join_sites_within_radius(
        points.select("point_id", *LOCATION_COLUMNS), sites, radius_km
    )
    nearby = broadcast_if_small(nearby.select("point_id", "site_ord", "distance_km"))
    temperature = col("temperature_2m")
    observations = readings.select("point_id", "local_ts", temperature).filter(
        temperature.isNotNull()
    )
    observations = checkpoint_as_parquet(observations)
    # The join fans each reading out to every site in range, so size tasks by the joined row count.
    n_tasks = compute_num_tasks(
        lookup_join(observations, nearby, ["point_id"], "inner"), TASK_CANDIDATES
    )
    if n_tasks > 1:
        n_hours = observations.select("local_ts").distinct().count()
        n_salts = math.ceil(_SLICES_PER_TASK * n_tasks / n_hours)
        salt = pmod(xxhash64("point_id"), lit(n_salts))
        observations = observations.repartition(n_tasks, "local_ts", salt)
    candidates = lookup_join(observations, nearby, ["point_id"], "inner")
    group_keys = ["local_ts", "site_ord"]
    nearest = top_per_key(
        candidates, group_keys, ["distance_km", "point_id"], n_nearest, "place"
    )
    weight = F.pow(greatest("distance_km", lit(1.0)), -2)
    weighted_mean = F.sum(weight * temperature) / F.sum(weight)
    estimates = nearest.groupBy(*group_keys).agg(
        count("*").cast("int").alias("n_used"),
        F.min("distance_km").alias("nearest_km"),
        clamp(weighted_mean, F.min(temperature), F.max(temperature)).alias(
            "temperature_2m"
        ),
    )
    enriched = lookup_join(estimates, sites, ["site_ord"], "inner")
    return enriched.select("province", "local_ts", "n_used", "nearest_km", temperature)
