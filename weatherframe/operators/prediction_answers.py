"""Look up model predictions by location, date and hour for a batch of requests."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from weatherframe.catalog import MEASURES, PREDICTION_KEY
from weatherframe.operators.frames import named_struct
from weatherframe.operators.free_text_dates import read_free_text_dates
from weatherframe.operators.keyed import broadcast_if_small, lookup_join
from weatherframe.operators.nearest import SiteIndex, nearest_province
from weatherframe.operators.nearest_search import has_coordinates
from weatherframe.operators.outcomes import OUTCOME_COLUMNS, classify_outcomes
from weatherframe.operators.predictions import nested_measures, get_served_predictions
from weatherframe.operators.requests import (
    default_coordinates,
    normalize_dates,
    with_target_datetime,
)
from weatherframe.storage.snapshots import Output, SnapshotTable

ANSWER_COLUMNS = ("request_id", *OUTCOME_COLUMNS, *PREDICTION_KEY, *MEASURES)

# Request date parsers: standard formats, the same formats with day before month even after a
# leading year, or standard formats plus natural-language dates.
DATE_STYLES = {
    "standard": normalize_dates,
    "year_day_month": partial(normalize_dates, year_day_month=True),
    "free_text": read_free_text_dates,
}


def is_unanswered() -> Column:
    """Return whether a request was valid but had no matching prediction."""
    return col("reason").isin("not_found", "not_ready")


def prepare_requests(
    requests: DataFrame,
    sites: SiteIndex | DataFrame | None = None,
    date_style: str = "standard",
) -> DataFrame:
    """Add each request's join key (``province``, ``datetime``), or a ``problem`` if invalid."""
    if date_style not in DATE_STYLES:
        raise ValueError(f"The date style must be one of {', '.join(DATE_STYLES)}.")
    with_province = nearest_province(default_coordinates(requests), sites)
    with_keys = with_target_datetime(with_province, DATE_STYLES[date_style])
    validation_error = when(has_coordinates(), col("problem")).otherwise(
        "bad_coordinate"
    )
    return with_keys.withColumn("problem", validation_error)


def lookup_predictions(
    prepared_requests: DataFrame, predictions: DataFrame, ready: bool
) -> DataFrame:
    """Join prepared requests to predictions that are unique per key, and classify each outcome.

    A matching row counts as found even if all its measures are null. ``ready`` indicates whether
    any predictions were loaded, which distinguishes ``not_found`` from ``not_ready``.
    """
    joined = lookup_join(
        prepared_requests, predictions.withColumn("_found", lit(True)), PREDICTION_KEY
    )
    outcome = when(col("_found"), "ok").otherwise("not_found" if ready else "not_ready")
    return classify_outcomes(joined, coalesce("problem", outcome)).drop("_found")


def answer_predictions(
    requests: DataFrame,
    predictions: DataFrame,
    sites: DataFrame | None = None,
    order: Sequence[str] = ("src_ord",),
    date_style: str = "standard",
) -> DataFrame:
    """Return one row per request with its normalized parameters, outcome and matching prediction.

    Predictions are deduplicated by key, keeping the first by ``order``.
    """
    served_predictions = broadcast_if_small(get_served_predictions(predictions, order))
    prepared_requests = prepare_requests(requests, sites, date_style)
    return lookup_predictions(
        prepared_requests, served_predictions, ready=not predictions.isEmpty()
    )


def build_prediction_responses(answers: DataFrame) -> DataFrame:
    """Format answers as response payloads.

    ``data`` nests the predictions by variable and model and is null on error. ``meta`` echoes the
    parsed request and, for valid requests, includes the lookup key in ``looked_up``, so that a
    caller who gets no prediction can see how the date was parsed.
    """
    data = struct("datetime", "province", *nested_measures(answers))
    client_request = named_struct(
        latitude=col("latitude"),
        longitude=col("longitude"),
        date_input=col("date_input"),
        hour_input=col("hour_input"),
        fields_requested=coalesce("fields_input", lit("all")),
        province_matched=col("province"),
    )
    lookup_key = when(
        (col("reason") == "ok") | is_unanswered(), struct(*PREDICTION_KEY)
    )
    return answers.select(
        "request_id",
        *OUTCOME_COLUMNS,
        when(col("reason") == "ok", data).alias("data"),
        named_struct(client_request=client_request, looked_up=lookup_key).alias("meta"),
    )


def write_responses(answers: DataFrame, output: Output) -> SnapshotTable:
    """Overwrite the ``responses`` table with the answers as JSON Lines, including null fields."""
    return output.table("responses", file_format="json").replace(
        build_prediction_responses(answers)
    )
