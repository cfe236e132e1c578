"""Input DataFrames shared by multiple jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weatherframe.catalog import MODELS, PREDICTION_KEY, VARIABLES
from weatherframe.operators.history import get_latest_readings, get_skew_safe_versions
from weatherframe.operators.predictions import (
    measure_column_name,
    get_served_predictions,
)
from weatherframe.operators.requests import default_coordinates
from weatherframe.operators.rollups import province_hourly_means
from weatherframe.operators.verification import join_observed
from weatherframe.sources.tables import read_table


def load_located_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prediction requests with numeric coordinates."""
    return default_coordinates(read_table(spark, data_dir, "prediction_requests"))


def settled_readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load the latest version of each reading, selecting only the given columns."""
    return get_latest_readings(read_table(spark, data_dir, "hourly_readings"), *columns)


def load_reading_versions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load the versions of each reading, for jobs that deduplicate within their own shuffle."""
    return get_skew_safe_versions(
        read_table(spark, data_dir, "hourly_readings"), *columns
    )


def load_observed_weather(
    spark: SparkSession, data_dir: str, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Load the deduplicated readings, averaged by province and hour."""
    return province_hourly_means(
        settled_readings(spark, data_dir, "province", *variables), variables
    )


def load_served_predictions(
    spark: SparkSession, data_dir: str, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Load the predictions used to serve requests."""
    measures = (
        measure_column_name(variable, model)
        for variable in variables
        for model in MODELS
    )
    raw_predictions = read_table(spark, data_dir, "predictions_raw")
    return get_served_predictions(
        raw_predictions.select("src_ord", *PREDICTION_KEY, *measures)
    )


def load_served_matches(
    spark: SparkSession, data_dir: str, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Load the served predictions joined to observed weather on province and hour."""
    observed = load_observed_weather(spark, data_dir, variables)
    return join_observed(load_served_predictions(spark, data_dir, variables), observed)
