"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from weatherframe.catalog import MEASURES, READING_FIELDS
from weatherframe.operators.frames import literal_dataframe
from weatherframe.sources.provinces import create_provinces_df
from weatherframe.sources.tables import double_columns_ddl, read_parquet, read_table
from weatherframe.storage.folders import Folder
from weatherframe.storage.snapshots import Output
from weatherframe.streaming import predictions, readings, weather
from weatherframe.streaming.runner import (
    run_available_now,
    stream_csv_inbox,
    stream_table,
)

N_BATCHES = 3

_OUTCOME_SCHEMA = "request_id bigint, status string, code int, reason string"
_ANSWER_SCHEMA = f"{_OUTCOME_SCHEMA}, province string, datetime string, {double_columns_ddl(MEASURES)}"

# Columns returned from each sink table. The tables also store internal state columns.
_RESULT_SCHEMAS = {
    "request_windows": (
        "province string, window_start timestamp_ntz, n_requests bigint, n_invalid bigint"
    ),
    "delivery_reach": (
        "province string, n_files bigint, n_hours bigint, first_hour timestamp_ntz, "
        "last_hour timestamp_ntz, last_delivered_at timestamp_ntz"
    ),
    "weather_answers": f"{_OUTCOME_SCHEMA}, fetch_id bigint, n_records int",
    "current_conditions": (
        "latitude double, longitude double, fetch_id bigint, local_ts timestamp_ntz, "
        + double_columns_ddl(weather.CONDITION_COLUMNS)
    ),
    "history": (
        "point_id bigint, local_ts timestamp_ntz, local_date date, reading_id bigint, "
        f"province string, landed_at timestamp_ntz, {double_columns_ddl(READING_FIELDS)}"
    ),
    "daily_weather": (
        "point_id bigint, local_date date, n_hours int, temperature_2m_max double, "
        "temperature_2m_min double, precipitation_sum double"
    ),
    "alerts": (
        "point_id bigint, local_date date, hazard string, first_ts timestamp_ntz, n_hours int, "
        "peak double"
    ),
    "model_errors": (
        "local_date date, variable string, model string, n_pairs bigint, mae double, rmse double"
    ),
}


def _read_sink_table(output: Output, table_name: str) -> DataFrame:
    """Read a sink table, or return an empty DataFrame if no batch has been written yet."""
    empty_df = literal_dataframe(output.spark, [], _RESULT_SCHEMAS[table_name])
    table = output.table(table_name)
    return table.read().select(*empty_df.columns) if table.version else empty_df


def stream_prediction_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
    date_style: str = "standard",
) -> DataFrame:
    """Answer a stream of prediction requests with exactly-once semantics.

    Appends to ``answer_log`` the same rows that ``answer_prediction_requests`` returns.
    """
    output = Output(spark, output_dir)
    requests_stream = stream_table(
        spark, data_dir, "prediction_requests", output, n_batches
    )
    predictions_df = read_table(spark, data_dir, "predictions_raw")
    sites_df = read_table(spark, data_dir, "provinces")
    run_available_now(
        predictions.answer_requests(
            requests_stream, predictions_df, sites_df, output, date_style
        )
    )
    log_dir = Folder(spark, output.path("answer_log"))
    empty_df = literal_dataframe(spark, [], _ANSWER_SCHEMA)
    return (
        spark.read.schema(_ANSWER_SCHEMA).parquet(log_dir.path).drop("batch")
        if log_dir.exists()
        else empty_df
    )


def stream_request_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
    date_style: str = "standard",
) -> DataFrame:
    """Count prediction requests per province in sliding one-hour windows to show traffic spikes.

    Maintains ``request_windows``. Windows slide by 15 minutes, so each request falls in four.
    """
    output = Output(spark, output_dir)
    requests_stream = stream_table(
        spark, data_dir, "prediction_requests", output, n_batches
    )
    sites_df = read_table(spark, data_dir, "provinces")
    run_available_now(
        predictions.count_request_windows(requests_stream, sites_df, output, date_style)
    )
    return _read_sink_table(output, "request_windows")


def stream_prediction_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Ingest prediction files as they arrive and track their coverage per province.

    Appends to ``delivered_lines`` and ``rejected_deliveries``, and maintains ``delivery_reach``,
    which counts the files and distinct hours available to serve requests for each province.
    """
    output = Output(spark, output_dir)
    files_stream = stream_table(spark, data_dir, "prediction_files", output, n_batches)
    run_available_now(
        predictions.track_deliveries(
            files_stream, read_table(spark, data_dir, "provinces"), output
        )
    )
    return _read_sink_table(output, "delivery_reach")


def watch_prediction_inbox(
    spark: SparkSession,
    inbox_dir: str,
    output_dir: str | None = None,
    sites_path: str | None = None,
) -> DataFrame:
    """Ingest CSV files moved into ``inbox_dir``, as in ``stream_prediction_deliveries``.

    Uses the built-in provinces if ``sites_path`` is not set.
    """
    output = Output(spark, output_dir)
    sites_df = (
        read_parquet(spark, sites_path, "provinces")
        if sites_path
        else create_provinces_df(spark)
    )
    run_available_now(
        predictions.track_deliveries(
            stream_csv_inbox(spark, inbox_dir), sites_df, output
        )
    )
    return _read_sink_table(output, "delivery_reach")


def stream_weather_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Match streaming weather requests to provider responses, regardless of arrival order.

    Maintains ``weather_answers``, with the same outcomes as ``answer_weather_requests``. A late
    response still replaces an earlier answer if it is a better match.
    """
    output = Output(spark, output_dir)
    requests_stream = stream_table(
        spark, data_dir, "weather_requests", output, n_batches
    )
    payloads_stream = stream_table(
        spark, data_dir, "weather_payloads", output, n_batches
    )
    run_available_now(weather.answer_requests(requests_stream, payloads_stream, output))
    return _read_sink_table(output, "weather_answers")


def stream_current_conditions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Track the latest conditions for each location as payloads arrive.

    Maintains ``current_conditions``. An out-of-order snapshot never overwrites a newer one.
    Invalid payloads are written to ``rejected_snapshots``.
    """
    output = Output(spark, output_dir)
    payloads_stream = stream_table(
        spark, data_dir, "weather_payloads", output, n_batches
    )
    run_available_now(weather.track_current_conditions(payloads_stream, output))
    return _read_sink_table(output, "current_conditions")


def stream_hourly_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Incrementally upsert readings into the hourly history, processing each input file once.

    Produces the same ``history`` as ``upsert_hourly_readings``, which scans all files on every run.
    """
    output = Output(spark, output_dir)
    readings_stream = stream_table(
        spark, data_dir, "hourly_readings", output, n_batches
    )
    run_available_now(readings.upsert_history(readings_stream, output))
    return _read_sink_table(output, "history")


def stream_daily_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Update each point's daily aggregates as readings arrive.

    Maintains ``daily_weather``. Corrections replace earlier versions, so a maximum can decrease.
    """
    output = Output(spark, output_dir)
    readings_stream = stream_table(
        spark, data_dir, "hourly_readings", output, n_batches
    )
    run_available_now(readings.track_daily_weather(readings_stream, output))
    return _read_sink_table(output, "daily_weather")


def stream_weather_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Raise an alert as soon as a reading reaches a rain, heat or wind gust threshold.

    Maintains ``alerts``, one row per point, day and hazard. Thresholds are 10 mm of rain per hour,
    an apparent temperature of 40 °C and gusts of 40 km/h. Corrections never retract an alert.
    """
    output = Output(spark, output_dir)
    readings_stream = stream_table(
        spark, data_dir, "hourly_readings", output, n_batches
    )
    run_available_now(readings.raise_alerts(readings_stream, output))
    return _read_sink_table(output, "alerts")


def stream_model_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = N_BATCHES,
) -> DataFrame:
    """Evaluate served predictions against incoming readings and track daily error metrics.

    Maintains ``model_errors``, one row per date, variable and model. The latest version of each
    reading counts as a separate observation.
    """
    output = Output(spark, output_dir)
    readings_stream = stream_table(
        spark, data_dir, "hourly_readings", output, n_batches
    )
    predictions_df = read_table(spark, data_dir, "predictions_raw")
    run_available_now(
        readings.track_model_errors(readings_stream, predictions_df, output)
    )
    return _read_sink_table(output, "model_errors")
