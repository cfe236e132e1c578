"""Jobs that audit stored predictions and evaluate them against observed weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weatherframe.catalog import VARIABLES
from weatherframe.operators import prediction_audits, series, verification
from weatherframe.operators.blocks import decode_blocks
from weatherframe.operators.keyed import broadcast_if_small
from weatherframe.operators.nearest import nearest_province
from weatherframe.operators.nearest_search import LOCATION_COLUMNS
from weatherframe.operators.predictions import predictions_per_run
from weatherframe.plans.inputs import (
    load_observed_weather,
    load_served_predictions,
    load_served_matches,
    settled_readings,
)
from weatherframe.sources.model_reports import extract_reported_errors
from weatherframe.sources.tables import read_table
from weatherframe.storage.snapshots import Output


def _load_per_run_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    run_predictions = predictions_per_run(
        read_table(spark, data_dir, "predictions_raw")
    )
    observed = broadcast_if_small(load_observed_weather(spark, data_dir))
    return verification.join_observed(run_predictions, observed)


def audit_prediction_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each run for unreachable keys, shadowed rows, and missing or out-of-range values.

    Returns one row per run. A row is shadowed, and never served, if an earlier row from any run has
    the same key.
    """
    return prediction_audits.audit_runs(
        read_table(spark, data_dir, "predictions_raw"),
        read_table(spark, data_dir, "provinces"),
    )


def prediction_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive hours in which a province has no servable prediction.

    Returns one row per province and gap, between the earliest and latest predicted hours across
    all provinces.
    """
    return prediction_audits.find_coverage_gaps(
        read_table(spark, data_dir, "predictions_raw"),
        read_table(spark, data_dir, "provinces"),
    )


def model_ensemble_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ensemble statistics across the three models for each prediction.

    Returns one row per served prediction and variable, with the mean, median and spread of the
    non-null model values.
    """
    return prediction_audits.compute_ensemble(load_served_predictions(spark, data_dir))


def prediction_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction changes between consecutive runs for each province and hour.

    Returns one row per key and run with the delta of each measure. Runs are ordered by issue time,
    and the first run for each key is excluded.
    """
    return prediction_audits.compute_revisions(
        read_table(spark, data_dir, "predictions_raw")
    )


def model_accuracy_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute RMSE, MSE, MAE and R² for each variable and model against observed weather.

    Always returns twelve rows. Each served prediction is compared with the observed mean for its
    province and hour.

    Writes the metrics to the ``accuracy`` table and the ``accuracy_report`` JSON document.
    """
    return verification.publish_accuracy(
        load_served_matches(spark, data_dir), Output(spark, output_dir)
    )


def accuracy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error by lead time, from run issue time to target hour.

    Returns one row per variable, model and 12-hour lead time bucket. Includes all runs, served or
    not, but excludes target hours that had already passed when the run was issued.
    """
    return verification.accuracy_by_lead(_load_per_run_matches(spark, data_dir))


def best_model_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most accurate model and the runner-up for each province and variable.

    Models are ranked by RMSE over the hours for which all three have a value.
    """
    return verification.rank_models(load_served_matches(spark, data_dir))


def rain_detection_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rain detection skill scores for each model and province.

    An hour is classified as wet at 0.1 mm or more. Returns one row per province and model, with
    hits, misses, false alarms and the standard scores derived from them.
    """
    return verification.rain_skill(
        load_served_matches(spark, data_dir, ["precipitation"])
    )


def approx_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's prediction error bands by hour of day.

    Returns one row per variable, model and hour, with the 5th, 50th and 95th percentiles of the
    error (predicted minus observed).
    """
    return verification.error_bands(load_served_matches(spark, data_dir))


def adaptive_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct predicted temperatures using a running bias estimate per model and province.

    Returns one row per prediction with an observation. The bias is an exponential moving average
    of the error with a smoothing factor of 0.1, computed from earlier hours only.
    """
    return verification.correct_bias(
        load_served_matches(spark, data_dir, ["temperature_2m"])
    )


def reported_versus_measured_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reported RMSE with the RMSE measured for the same run.

    Returns one row per numeric report value nested under variable, model and ``RMSE``. A ``ratio``
    above 1 means the measured error exceeds the reported error.
    """
    reports = read_table(spark, data_dir, "model_reports").drop("written_at")
    return verification.verify_reported_rmse(
        extract_reported_errors(reports), _load_per_run_matches(spark, data_dir)
    )


def provider_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify the provider's hourly forecasts against readings later recorded at the same point.

    Returns one row per variable and whole day of lead time, using all fetches whose coordinates
    exactly match a weather point.
    """
    payloads = read_table(spark, data_dir, "weather_payloads")
    blocks = decode_blocks(payloads.filter(col("endpoint") == "forecast"), ["hourly"])
    return verification.provider_errors(
        series.expand_series(
            blocks, "hourly", VARIABLES, [*LOCATION_COLUMNS, "fetched_at"]
        ),
        read_table(spark, data_dir, "weather_points"),
        settled_readings(spark, data_dir, *VARIABLES),
    )


def compare_models_with_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predictions with the provider's latest values by province.

    Returns one row per province, variable and model. The service exposes both sources, so large
    discrepancies are visible to clients.
    """
    versions = series.hourly_versions(read_table(spark, data_dir, "weather_payloads"))
    sites = read_table(spark, data_dir, "provinces")
    provider_values = nearest_province(series.newest_versions(versions), sites)
    matches = verification.join_served(
        provider_values, broadcast_if_small(load_served_predictions(spark, data_dir))
    )
    metric_aliases = {
        "predicted_mean": "model_mean",
        "observed_mean": "provider_mean",
        "mae": "mean_abs_difference",
    }
    pairs = verification.explode_prediction_pairs(matches, "province")
    metrics = verification.score(
        pairs, ["province", "variable", "model"], list(metric_aliases)
    )
    return metrics.withColumnsRenamed(metric_aliases)
