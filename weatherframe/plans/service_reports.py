"""Jobs that report on service health and client demand."""

from pyspark.sql import DataFrame, SparkSession

from weatherframe.catalog import PREDICTION_KEY
from weatherframe.operators import demand, health, nearest, weather_answers
from weatherframe.operators.keyed import broadcast_if_small
from weatherframe.operators.prediction_answers import (
    lookup_predictions,
    prepare_requests,
)
from weatherframe.plans.inputs import load_located_requests
from weatherframe.plans.request_cleaning import default_request_coordinates
from weatherframe.sources.tables import read_table


def _prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prediction request's outcome, reading only the predictions' key columns."""
    keys = read_table(spark, data_dir, "predictions_raw").select(*PREDICTION_KEY)
    prepared = prepare_requests(
        read_table(spark, data_dir, "prediction_requests"),
        read_table(spark, data_dir, "provinces"),
    )
    return lookup_predictions(
        prepared, broadcast_if_small(keys.distinct()), not keys.isEmpty()
    )


def daily_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by day, route and outcome.

    Returns one row per date, route and reason, with its share of the route's requests on that date.
    """
    requests = read_table(spark, data_dir, "weather_requests")
    payloads = read_table(spark, data_dir, "weather_payloads")
    matched = weather_answers.match_requests(requests, payloads, keep=[])
    outcomes_by_route = {
        "predict": _prediction_outcomes(spark, data_dir),
        "weather": weather_answers.with_outcome(matched, payloads),
    }
    return health.outcome_shares(outcomes_by_route)


def upstream_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure provider retries, failures and invalid responses by day and endpoint.

    Attempts ingested more than once are deduplicated. ``usable_share`` is the fraction of attempts
    that returned a valid payload.
    """
    return health.provider_reliability(read_table(spark, data_dir, "weather_payloads"))


def province_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up prediction request volume and success by province and day, with subtotals.

    ``grain`` is ``province_day``, ``province``, ``day`` or ``total``. Distances are measured from
    each request's location to the site that serves it.
    """
    return demand.demand_totals(_prediction_outcomes(spark, data_dir))


def missing_prediction_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requested provinces and hours that have no prediction, as a backlog for the next run.

    Returns one row per unmatched key from valid requests, with the request count, distinct client
    count and request times.
    """
    return demand.unmet_demand(_prediction_outcomes(spark, data_dir))


def requested_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per catalog field to identify unused fields.

    Returns one row per interval and field, including unused ones. ``n_named`` counts requests that
    list the field explicitly, and ``n_implied`` counts requests for all fields.
    """
    return demand.field_usage(read_table(spark, data_dir, "weather_requests"))


def approx_distinct_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client and location counts for prediction requests.

    Returns one row per province and day, per province, and overall. Request counts are exact, and
    the distinct counts have a standard error below 1%.
    """
    sites = read_table(spark, data_dir, "provinces")
    snapped = nearest.nearest_province(load_located_requests(spark, data_dir), sites)
    return demand.distinct_demand(snapped)


def approx_popular_locations(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the most frequently requested locations as candidates for prefetching.

    Includes every location with at least ``share`` of the requests across both routes, and none
    below half that threshold.
    """
    return demand.popular_locations(default_request_coordinates(spark, data_dir), share)


def relocate_sites_to_demand(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Relocate province sites by clustering request locations.

    Runs spherical k-means over the requests within 200 km of a site. Returns one row per site, with
    its new position and the requests it would serve there.
    """
    sites = read_table(spark, data_dir, "provinces")
    return demand.relocate_sites(
        load_located_requests(spark, data_dir), sites, iterations
    )


def audit_point_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each weather point's registered province with the province of its nearest site.

    Returns one row per weather point, with both provinces and the distances to their sites. Sites
    are points rather than polygons, so this measures how often snapping crosses a province border.
    """
    return nearest.compare_registered_provinces(
        read_table(spark, data_dir, "weather_points"),
        read_table(spark, data_dir, "provinces"),
    )
