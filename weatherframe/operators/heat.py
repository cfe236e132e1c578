"""Detect heat waves and temperature anomalies in the deduplicated hourly history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    hour,
    stddev_samp,
    try_divide,
    when,
)

from weatherframe.functions import clock
from weatherframe.functions.numbers import snap_to_zero
from weatherframe.operators.frames import named_struct
from weatherframe.operators.keyed import lookup_join
from weatherframe.operators.timeline import find_runs


def find_heat_waves(
    readings: DataFrame, threshold: float = 35.0, min_days: int = 3
) -> DataFrame:
    """Return each point's runs of at least ``min_days`` consecutive days reaching ``threshold``."""
    hot_days = (
        readings.filter(col("temperature_2m") >= threshold)
        .groupBy("point_id", clock.to_epoch_day(col("local_ts")).alias("day"))
        .agg(F.max("temperature_2m").alias("high"))
    )
    peak = named_struct(high=col("high"), earliness=-col("day"))
    waves = find_runs(hot_days, ["point_id"], "day", {"peak": (F.max, peak)}).select(
        "point_id",
        date_from_unix_date("first").alias("first_date"),
        date_from_unix_date("last").alias("last_date"),
        (col("last") - col("first") + 1).alias("n_days"),
        col("peak.high").alias("peak_temperature"),
        date_from_unix_date(-col("peak.earliness")).alias("peak_date"),
    )
    return waves.filter(col("n_days") >= min_days)


def compute_temperature_anomalies(readings: DataFrame) -> DataFrame:
    """Compute each temperature's anomaly and z-score against its point's hour-of-day mean."""
    temperature = col("temperature_2m")
    observations = readings.filter(temperature.isNotNull()).withColumn(
        "hour", hour("local_ts")
    )
    has_variance = F.min(temperature) < F.max(temperature)
    normals = observations.groupBy("point_id", "hour").agg(
        count("*").alias("n_peers"),
        avg(temperature).alias("normal"),
        when(has_variance, stddev_samp(temperature)).alias("deviation"),
    )
    anomaly = snap_to_zero(temperature - col("normal"))
    return lookup_join(observations, normals, ["point_id", "hour"], "inner").select(
        "point_id",
        "local_ts",
        temperature,
        "n_peers",
        "normal",
        anomaly.alias("anomaly"),
        try_divide(anomaly, "deviation").alias("z_score"),
    )
