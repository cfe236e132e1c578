"""Data quality checks and gap filling for the deduplicated hourly history."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    first,
    last,
    lead,
    lit,
    struct,
    when,
)

from weatherframe.functions import clock
from weatherframe.functions.numbers import count_true, round_to_precision
from weatherframe.operators.timeline import (
    BLOCK_SIZE,
    explode_spans,
    with_bounded_window,
)

SPIKE_DEGREES = 8
STUCK_HOURS = 6
MAX_GAP_HOURS = 6

# Precipitation is intermittent, so it is never interpolated.
INTERPOLATED_COLUMNS = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")


def _flag_temperature_anomalies(readings: DataFrame, in_time: WindowSpec) -> DataFrame:
    hour = col("_hour")
    temperature = col("temperature_2m")

    def temperature_at(offset: int) -> Column:
        is_adjacent = lead(hour, offset).over(in_time) == hour + offset
        return when(is_adjacent, lead(temperature, offset).over(in_time))

    def exceeds_threshold(difference: Column) -> Column:
        # Rounding is slow, so short-circuit on the unrounded comparison first.
        return (difference > SPIKE_DEGREES) & (
            round_to_precision(difference) > SPIKE_DEGREES
        )

    prev_temp = col("_before")
    next_temp = col("_after")
    is_peak = exceeds_threshold(temperature - prev_temp) & exceeds_threshold(
        temperature - next_temp
    )
    is_dip = exceeds_threshold(prev_temp - temperature) & exceeds_threshold(
        next_temp - temperature
    )
    cumulative_window = in_time.rowsBetween(Window.unboundedPreceding, 0)
    run_start = F.max(when(temperature == prev_temp, None).otherwise(hour)).over(
        cumulative_window
    )
    # The earliest stuck run in the lookahead window either contains this reading or starts later.
    stuck_run_start = when(
        hour - col("_run_start") >= STUCK_HOURS - 1, col("_run_start")
    )
    is_stuck = (
        F.min(stuck_run_start).over(in_time.rowsBetween(0, STUCK_HOURS - 1)) <= hour
    )
    return (
        readings.withColumns(
            {"_before": temperature_at(-1), "_after": temperature_at(1)}
        )
        .withColumn("_run_start", run_start)
        .withColumns({"_spike": is_peak | is_dip, "_stuck": is_stuck})
    )


def with_quality_flags(readings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add a ``flaws`` array of the checks each reading fails, empty if it passes them all.

    A spike is more than 8 degrees above both adjacent hours or below both. A temperature is stuck
    if it is identical for at least 6 consecutive hours. Null values are never flagged.
    """
    overlap = STUCK_HOURS - 1
    hourly = readings.withColumn("_hour", clock.to_epoch_hour(col("local_ts")))
    flagged = with_bounded_window(
        hourly,
        ["point_id"],
        "_hour",
        _flag_temperature_anomalies,
        overlap,
        overlap,
        block_size,
    )
    checks = {
        "humidity_range": ~col("relative_humidity_2m").between(0, 100),
        "negative_precipitation": col("precipitation") < 0,
        "temperature_spike": col("_spike"),
        "temperature_stuck": col("_stuck"),
    }
    flags = array(
        *(when(failed, name).otherwise("") for name, failed in checks.items())
    )
    return flagged.select(*readings.columns, array_remove(flags, "").alias("flaws"))


def _interpolate(hours: DataFrame, in_time: WindowSpec) -> DataFrame:
    hour = col("_hour")
    neighbours, estimates = {}, {}
    for name in INTERPOLATED_COLUMNS:
        observation = when(
            col(name).isNotNull(), struct(hour, col(name).alias("value"))
        )
        neighbours[f"_before_{name}"] = last(observation, ignorenulls=True).over(
            in_time.rowsBetween(Window.unboundedPreceding, -1)
        )
        neighbours[f"_after_{name}"] = first(observation, ignorenulls=True).over(
            in_time.rowsBetween(1, MAX_GAP_HOURS - 1)
        )
        prev_obs = col(f"_before_{name}")
        next_obs = col(f"_after_{name}")
        gap_hours = next_obs["_hour"] - prev_obs["_hour"]
        delta = (
            (next_obs["value"] - prev_obs["value"])
            * (hour - prev_obs["_hour"])
            / gap_hours
        )
        is_fillable = col(name).isNull() & (gap_hours <= MAX_GAP_HOURS)
        estimates[f"_filled_{name}"] = when(is_fillable, prev_obs["value"] + delta)
    return hours.withColumns(neighbours).withColumns(estimates)


def regularize_series(readings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Return one row per point and hour from its first to its last reading, filling short gaps.

    ``INTERPOLATED_COLUMNS`` are linearly interpolated between observations at most 6 hours apart.
    """
    hourly = readings.select(
        "point_id",
        clock.to_epoch_hour(col("local_ts")).alias("_hour"),
        lit(True).alias("_present"),
        *INTERPOLATED_COLUMNS,
        "precipitation",
    )
    spans = hourly.groupBy("point_id").agg(
        F.min("_hour").alias("first"), F.max("_hour").alias("last")
    )
    time_spine = explode_spans(spans, ["point_id"], "_hour", block_size)
    dense = time_spine.join(hourly, ["point_id", "_hour"], "left")
    overlap = MAX_GAP_HOURS - 1
    filled = with_bounded_window(
        dense, ["point_id"], "_hour", _interpolate, overlap, overlap, block_size
    )
    estimates = {name: col(f"_filled_{name}") for name in INTERPOLATED_COLUMNS}
    return filled.select(
        "point_id",
        clock.from_epoch_hour(col("_hour")).alias("local_ts"),
        col("_present").isNotNull().alias("has_reading"),
        *(coalesce(name, estimate).alias(name) for name, estimate in estimates.items()),
        "precipitation",
        count_true([estimate.isNotNull() for estimate in estimates.values()]).alias(
            "n_filled"
        ),
    )
