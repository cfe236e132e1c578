"""Analyze request demand by caller, field and location."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    split,
    to_date,
    xxhash64,
    zeroifnull,
)

from weatherframe.catalog import FIELDS, PREDICTION_KEY
from weatherframe.functions.numbers import round_to_precision
from weatherframe.functions.sphere import vector_to_lat_lon, to_unit_vector
from weatherframe.operators.frames import literal_dataframe
from weatherframe.operators.nearest import SiteIndex
from weatherframe.operators.nearest_search import LOCATION_COLUMNS, has_coordinates
from weatherframe.operators.prediction_answers import is_unanswered
from weatherframe.operators.requests import is_provided, resolve_fields
from weatherframe.storage.scratch import checkpoint

# 2**14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
_SKETCH_MERGE_GROUPS = 64


def request_date() -> Column:
    """Return the date of ``received_at``."""
    return to_date("received_at").alias("request_date")


def _grain() -> Column:
    """Label a subtotal row with its grouping level over ``province`` and ``request_date``."""
    labels = lit(["province_day", "province", "day", "total"])
    return get(labels, grouping_id().cast("int")).alias("grain")


def demand_totals(responses: DataFrame) -> DataFrame:
    """Aggregate request counts and outcomes per province and day, province, day and overall."""
    counts = {
        "n_requests": F.count("*"),
        "n_ok": count_if(col("reason") == "ok"),
        "n_not_found": count_if(col("reason") == "not_found"),
        "n_invalid": count_if(col("code") == 400),
    }
    with_province = responses.filter(col("province").isNotNull())
    daily_totals = with_province.groupBy("province", request_date()).agg(
        *(count.alias(name) for name, count in counts.items()),
        F.sum("distance_km").alias("total_km"),
        F.max("distance_km").alias("max_km"),
    )
    totals = daily_totals.cube("province", "request_date").agg(
        _grain(),
        *(F.sum(name).alias(name) for name in counts),
        (F.sum("total_km") / F.sum("n_requests")).alias("mean_distance_km"),
        F.max("max_km").alias("max_distance_km"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def distinct_demand(snapped_requests: DataFrame) -> DataFrame:
    """Estimate distinct callers and locations per province and day, per province and overall.

    HyperLogLog sketches are built once per province and day, then merged for the subtotals.
    """
    with_province = snapped_requests.filter(col("province").isNotNull())
    sketch_inputs = {
        "n_callers": col("caller_id"),
        "n_locations": xxhash64(*LOCATION_COLUMNS),
    }
    daily_sketches = with_province.groupBy("province", request_date()).agg(
        F.count("*").alias("n_requests"),
        *(
            hll_sketch_agg(value, _DISTINCT_SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    totals = daily_sketches.rollup("province", "request_date").agg(
        _grain(),
        F.sum("n_requests").alias("n_requests"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(name)
            for name in sketch_inputs
        ),
    )
    return totals.select(
        "grain", "province", "request_date", "n_requests", *sketch_inputs
    )


def unmet_demand(responses: DataFrame) -> DataFrame:
    """Summarize valid but unanswered requests per key: request count, callers and time range."""
    unanswered = responses.filter(is_unanswered())
    return unanswered.groupBy(*PREDICTION_KEY).agg(
        F.count("*").alias("n_requests"),
        count_distinct("caller_id").alias("n_callers"),
        F.min("received_at").alias("first_asked_at"),
        F.max("received_at").alias("last_asked_at"),
    )


def popular_locations(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all locations with at least ``min_share`` of requests, and none below half of that.

    A fixed-size frequent-items sketch avoids shuffling all distinct locations. Its count error is
    at most ``min_share * n_total / 5``.
    """
    max_items_tracked = int(20 / min_share)
    top_k = int(2 / min_share)
    locations = requests.filter(has_coordinates()).select(
        concat_ws(" ", *LOCATION_COLUMNS).alias("location"),
        (spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketches = locations.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(location, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("n"),
    )
    # Without a grouping key Spark would fail to combine the sketches of an empty partition.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_locations = merged.select(
        "n_total", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    )
    coordinates = split("item", " ").cast("array<double>")
    return top_locations.filter(
        col("count") >= 0.75 * min_share * col("n_total")
    ).select(
        get(coordinates, 0).alias("latitude"),
        get(coordinates, 1).alias("longitude"),
        col("count").alias("n_requests"),
        "n_total",
    )


def field_usage(requests: DataFrame) -> DataFrame:
    """Count how often each catalog field is requested, by name or as part of the full catalog."""
    resolved = resolve_fields(requests).filter(col("catalog").isNotNull())
    field_name = explode(array_intersect("requested_fields", "catalog")).alias(
        "field_name"
    )
    field_key = ["interval_name", "field_name"]
    explicit_fields = resolved.filter(is_provided("fields_input")).select(
        "interval_name", field_name
    )
    interval_counts = resolved.groupBy("interval_name").agg(
        F.count("*").alias("n_requests"),
        count_if(~is_provided("fields_input")).alias("n_implied"),
    )
    catalog_rows = (
        dict(zip(field_key, (interval, field)))
        for interval in FIELDS
        for field in FIELDS[interval]
    )
    n_named = zeroifnull("count")
    n_implied = zeroifnull("n_implied")
    return (
        literal_dataframe(
            requests.sparkSession,
            catalog_rows,
            "interval_name string, field_name string",
        )
        .join(explicit_fields.groupBy(*field_key).count(), field_key, "left")
        .join(interval_counts, "interval_name", "left")
        .select(
            *field_key,
            n_named.alias("n_named"),
            n_implied.alias("n_implied"),
            ((n_named + n_implied) / col("n_requests")).alias("share"),
        )
    )


def relocate_sites(
    requests: DataFrame, sites: DataFrame, iterations: int = 10, max_km: float = 200.0
) -> DataFrame:
    """Move sites towards their requests using spherical k-means.

    Only requests within ``max_km`` of an original site contribute, and sites with no requests do
    not move. Each iteration runs over distinct locations, weighted by request count.
    """
    index = SiteIndex(sites)
    location_counts = (
        requests.filter(has_coordinates())
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.count("*").alias("weight"))
    )
    in_range = index.snap(location_counts).filter(col("distance_km") <= max_km)
    demand = checkpoint(in_range.select(*location_counts.columns))

    weight = col("weight")
    weighted_sums = (
        F.sum(weight * component)
        for component in to_unit_vector(*map(col, LOCATION_COLUMNS))
    )
    centroid_lat, centroid_lon = vector_to_lat_lon(*weighted_sums)
    for _ in range(iterations):
        assigned = index.snap(demand).select("site_ord", *demand.columns)
        centroids = assigned.groupBy("site_ord").agg(
            centroid_lat.alias("lat"), centroid_lon.alias("lon")
        )
        updated_sites = index.sites.join(centroids, "site_ord", "left").withColumns(
            {
                "site_lat": coalesce("lat", "site_lat"),
                "site_lon": coalesce("lon", "site_lon"),
            }
        )
        index = SiteIndex(updated_sites)

    by_site = index.snap(demand).groupBy("site_ord")
    site_stats = by_site.agg(
        F.sum(weight).alias("n_requests"),
        round_to_precision(F.sum(weight * col("distance_km")) / F.sum(weight)).alias(
            "mean_distance_km"
        ),
    )
    return index.sites.join(site_stats, "site_ord", "left").select(
        "site_ord",
        "province",
        col("site_lat").alias("new_lat"),
        col("site_lon").alias("new_lon"),
        zeroifnull("n_requests").alias("n_requests"),
        "mean_distance_km",
    )
