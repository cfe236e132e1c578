"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weatherframe.catalog import MEASURES, READING_FIELDS
from weatherframe.storage.folders import Folder
from weatherframe.storage.snapshots import SnapshotTable


def double_columns_ddl(names: tuple[str, ...]) -> str:
    """Return a DDL fragment that declares each column as a double."""
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "provinces": "site_ord bigint, province string, site_lat double, site_lon double",
    "weather_points": (
        "point_id bigint, province string, latitude double, longitude double, elevation_m double"
    ),
    "hourly_readings": (
        "reading_id bigint, point_id bigint, province string, local_ts timestamp_ntz, "
        f"landed_at timestamp_ntz, {double_columns_ddl(READING_FIELDS)}"
    ),
    "predictions_raw": (
        "src_ord bigint, run_id bigint, issued_at timestamp_ntz, province string, "
        f"datetime string, {double_columns_ddl(MEASURES)}"
    ),
    "prediction_files": (
        "file_id bigint, file_path string, delivered_at timestamp_ntz, csv_text string"
    ),
    "model_reports": "report_id bigint, run_id bigint, written_at timestamp_ntz, json_text string",
    "prediction_requests": (
        "request_id bigint, received_at timestamp_ntz, caller_id bigint, latitude string, "
        "longitude string, date_input string, hour_input string, fields_input string"
    ),
    "weather_requests": (
        "request_id bigint, received_at timestamp_ntz, caller_id bigint, api_type string, "
        "interval_name string, fields_input string, latitude string, longitude string, "
        "start_date string, end_date string, forecast_days string, past_days string"
    ),
    "weather_payloads": (
        "fetch_id bigint, fetched_at timestamp_ntz, endpoint string, interval_name string, "
        "latitude double, longitude double, start_date string, end_date string, "
        "forecast_days int, past_days int, attempt int, http_status int, error_text string, "
        "payload string"
    ),
}
SCHEMAS["worded_requests"] = SCHEMAS["prediction_requests"]

# Snapshot tables that can substitute for an input table, so one job can consume another's output.
_FALLBACK_TABLES = {"hourly_readings": "history", "weather_payloads": "attempts"}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data from ``path`` using the named table's schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``.

    If the readings or payloads table is missing, fall back to the ``history`` or ``attempts``
    snapshot table in that directory. Attempts with no response have a null ID and are dropped.
    """
    path = table_path(data_dir, table_name)
    if table_name in _FALLBACK_TABLES and not Folder(spark, path).exists():
        fallback_table = SnapshotTable(
            spark, f"{data_dir}/{_FALLBACK_TABLES[table_name]}"
        )
        if fallback_table.version:
            id_column, *other_columns = StructType.fromDDL(SCHEMAS[table_name]).names
            return (
                fallback_table.read()
                .select(id_column, *other_columns)
                .dropna(subset=id_column)
            )
    return read_parquet(spark, path, table_name)
