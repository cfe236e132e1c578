"""Request outcomes and their HTTP status codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays, when

# HTTP status code for each outcome reason.
STATUS_CODES = {
    "ok": 200,
    "missing_param": 400,
    "bad_date": 400,
    "bad_hour": 400,
    "hour_out_of_range": 400,
    "bad_interval": 400,
    "not_found": 404,
    "bad_coordinate": 500,
    "not_ready": 500,
    "bad_day_count": 500,
    "fetch_failed": 500,
    "bad_block": 500,
    "too_large": 500,
}

OUTCOME_COLUMNS = ("status", "code", "reason")


def classify_outcomes(requests: DataFrame, reason: Column) -> DataFrame:
    """Add ``reason``, its HTTP ``code``, and a ``status`` of ``success`` or ``error``."""
    code_by_reason = map_from_arrays(
        lit(list(STATUS_CODES)), lit(list(STATUS_CODES.values()))
    )
    return requests.withColumn("reason", reason).withColumns(
        {
            "code": code_by_reason[col("reason")],
            "status": when(col("reason") == "ok", "success").otherwise("error"),
        }
    )
