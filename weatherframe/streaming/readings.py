"""Streaming jobs for hourly readings, including late, duplicate and corrected records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    expr,
    lit,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from weatherframe.catalog import VARIABLES
from weatherframe.functions.numbers import finite
from weatherframe.operators import verification
from weatherframe.operators.frames import explode_structs, named_struct
from weatherframe.operators.history import (
    POINT_DAY_KEY,
    READING_KEY,
    VERSION_ORDER,
    local_date,
)
from weatherframe.operators.predictions import get_served_predictions
from weatherframe.operators.rollups import daily_weather
from weatherframe.operators.upserts import (
    history_table,
    count_landed_per_day,
    upsert,
    merge_readings,
)
from weatherframe.storage.snapshots import (
    Output,
    SnapshotTable,
    collect_partition_values,
)
from weatherframe.streaming.runner import computed_once, build_foreach_batch_writer

DAILY_METRIC_COLUMNS = (
    "n_hours",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
)

# Maps each hazard to its monitored field and the inclusive threshold that triggers an alert.
HAZARD_THRESHOLDS = {
    "heavy_rain": ("precipitation", 10.0),
    "heat": ("apparent_temperature", 40.0),
    "gusts": ("wind_gusts_10m", 40.0),
}


def upsert_history(readings: DataFrame, output: Output) -> DataStreamWriter:
    """Upsert the latest version of each reading into ``history``, partitioned by date."""
    history = history_table(output)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_readings(history, batch_df)

    return build_foreach_batch_writer(readings, output, "history", process_batch)


def _select_with_key_and_version(
    readings: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    """Select key, version and ``columns`` early; Spark does not prune scans from foreachBatch."""
    return readings.select(*READING_KEY, *VERSION_ORDER, *columns)


def _merge_and_read_affected_days(
    history: SnapshotTable,
    batch_df: DataFrame,
    daily_counts: DataFrame,
    columns: tuple[str, ...],
) -> DataFrame:
    """Merge a batch and return the deduplicated readings for each affected point and day.

    A correction can lower a maximum or remove an error, so those days' aggregates are recomputed.
    """
    return merge_readings(history, batch_df, columns, daily_counts, read_back=True)


def track_daily_weather(readings: DataFrame, output: Output) -> DataStreamWriter:
    """Maintain each point's daily temperature extremes and rainfall in ``daily_weather``."""
    history = history_table(output, "daily_weather_readings")
    daily_table = output.table(
        "daily_weather", partition_by="local_date", key=POINT_DAY_KEY
    )
    columns = ("temperature_2m", "precipitation")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latest_readings = _merge_and_read_affected_days(
            history, batch_df, count_landed_per_day(batch_df), columns
        )
        daily_table.upsert(lambda: daily_weather(latest_readings, DAILY_METRIC_COLUMNS))

    return build_foreach_batch_writer(
        _select_with_key_and_version(readings, columns),
        output,
        "daily_weather",
        process_batch,
    )


def track_model_errors(
    readings: DataFrame, predictions: DataFrame, output: Output
) -> DataStreamWriter:
    """Maintain each model's daily error against individual readings in ``model_errors``.

    Errors are pre-aggregated per point and day in ``point_errors``, so rescoring a date reads one
    row per point instead of all its readings.
    """
    served = (
        output.table("predictions_at_start")
        .replace(get_served_predictions(predictions))
        .read()
    )
    history = history_table(output, "model_errors_readings")
    point_errors = output.table(
        "point_errors", partition_by="local_date", key=POINT_DAY_KEY
    )
    model_errors = output.table("model_errors")
    columns = ("province", *VARIABLES)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        daily_counts = count_landed_per_day(batch_df)
        affected_dates = collect_partition_values(daily_counts, col("local_date"))
        latest_readings = _merge_and_read_affected_days(
            history, batch_df, daily_counts, columns
        )
        # Repartition by point and day to avoid shuffling 36 partial sums for every hourly row.
        repartitioned = latest_readings.repartition(*POINT_DAY_KEY)
        served_for_dates = served.filter(
            substring_index("datetime", " ", 1).isin(affected_dates)
        )
        pruned_predictions = verification.prune_served_predictions(
            latest_readings, served_for_dates
        )
        joined = verification.join_served(repartitioned, pruned_predictions, "left")
        point_errors.upsert(
            lambda: verification.aggregate_error_sums(joined, POINT_DAY_KEY)
        )
        scores = verification.score_error_sums(
            point_errors.read(affected_dates), ["local_date"]
        )
        if model_errors.version:
            is_rescored = col("local_date").cast("string").isin(affected_dates)
            scores = scores.unionByName(model_errors.read().filter(~is_rescored))
        model_errors.replace(scores.hint("rebalance"))

    return build_foreach_batch_writer(
        _select_with_key_and_version(readings, columns),
        output,
        "model_errors",
        process_batch,
    )


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    """Merge alerts by point, day and hazard. ``hours`` is a bitmask of the triggering hours."""
    return alerts.groupBy("point_id", "local_date", "hazard").agg(
        F.min("first_ts").alias("first_ts"),
        bit_count(bit_or("hours")).alias("n_hours"),
        F.max("peak").alias("peak"),
        bit_or("hours").alias("hours"),
    )


def raise_alerts(readings: DataFrame, output: Output) -> DataStreamWriter:
    """Upsert one row per point, day and hazard into ``alerts``. Corrections never retract alerts."""
    alerts = output.table(
        "alerts", partition_by="local_date", key=[*POINT_DAY_KEY, "hazard"]
    )
    hazard_peaks = explode_structs(
        named_struct(hazard=hazard, peak=when(col(field) >= threshold, finite(field)))
        for hazard, (field, threshold) in HAZARD_THRESHOLDS.items()
    )
    threshold_breaches = readings.select(
        "point_id",
        local_date(),
        hazard_peaks,
        col("local_ts").alias("first_ts"),
        lit(1).alias("n_hours"),
        expr("shiftleft(1, hour(local_ts))").alias("hours"),
    ).filter(col("peak").isNotNull())

    @computed_once
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert(alerts, batch_df, _merge_alerts)

    return build_foreach_batch_writer(
        threshold_breaches, output, "alerts", process_batch
    )
