"""Audits of stored predictions: data quality, coverage gaps, model spread and revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    count_if,
    explode,
    get,
    lit,
    shiftright,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from weatherframe.catalog import MEASURES, MODELS, PREDICTION_KEY, VARIABLES
from weatherframe.functions import clock
from weatherframe.functions.dates import parse_hour_key
from weatherframe.functions.numbers import count_true, snap_to_zero
from weatherframe.operators.frames import explode_structs, named_struct
from weatherframe.operators.keyed import lookup_join
from weatherframe.operators.ordered import SLICE_ROWS, with_last_preceding_value
from weatherframe.operators.predictions import (
    has_key,
    measure_column_name,
    predictions_per_run,
    filter_reachable,
    get_served_predictions,
    with_finite_measures,
)
from weatherframe.storage.scratch import checkpoint

# Valid range of each variable that has physical bounds.
_VALID_RANGES = {
    "relative_humidity_2m": (0.0, 100.0),
    "wind_speed_10m": (0.0, float("inf")),
    "precipitation": (0.0, float("inf")),
}


def audit_runs(predictions: DataFrame, sites: DataFrame) -> DataFrame:
    """Count invalid keys, shadowed duplicates, and missing or out-of-range values per run."""
    known_provinces = sites.select("province", lit(True).alias("known"))
    joined = lookup_join(
        with_finite_measures(predictions), known_provinces, ["province"]
    )
    missing_flags = [col(name).isNull() for name in MEASURES]
    out_of_range_flags = [
        ~col(measure_column_name(variable, model)).between(*bounds)
        for variable, bounds in _VALID_RANGES.items()
        for model in MODELS
    ]
    run_counts = joined.groupBy("run_id").agg(
        F.count("*").alias("n_rows"),
        count_if(col("known").isNull()).alias("n_bad_province"),
        count_if(parse_hour_key(col("datetime")).isNull()).alias("n_bad_datetime"),
        count_if(has_key()).alias("n_keyed"),
        F.sum(count_true(missing_flags)).alias("n_missing_values"),
        F.sum(count_true(out_of_range_flags)).alias("n_impossible_values"),
    )
    # A keyed row is either served or shadowed, so subtracting counts avoids a join on skewed keys.
    served = get_served_predictions(
        predictions.select("run_id", "src_ord", *PREDICTION_KEY)
    )
    served_counts = served.groupBy("run_id").agg(F.count("*").alias("n_served"))
    return run_counts.join(served_counts, "run_id", "left").select(
        "run_id",
        "n_rows",
        "n_bad_province",
        "n_bad_datetime",
        (col("n_keyed") - zeroifnull("n_served")).alias("n_shadowed"),
        "n_missing_values",
        "n_impossible_values",
    )


def find_coverage_gaps(predictions: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each province's missing hour ranges within the overall time span of all provinces."""
    hour = clock.to_epoch_hour(col("local_ts")).alias("hour")
    keys = predictions.select(*PREDICTION_KEY).distinct()
    covered_hours = checkpoint(filter_reachable(keys, sites).select("province", hour))
    exclusive_bounds = covered_hours.agg(F.min("hour") - 1, F.max("hour") + 1).first()
    sentinel_hours = explode(lit(list(exclusive_bounds)).cast("array<long>")).alias(
        "hour"
    )
    padded = covered_hours.unionByName(sites.select("province", sentinel_hours))
    lagged = with_last_preceding_value(
        padded, ["province"], ["hour"], col("hour"), "previous"
    )
    gaps = lagged.select(
        "province",
        clock.from_epoch_hour(col("previous") + 1).alias("gap_start"),
        clock.from_epoch_hour(col("hour") - 1).alias("gap_end"),
        (col("hour") - col("previous") - 1).alias("n_hours"),
    )
    return gaps.filter(col("n_hours") > 0)


def compute_ensemble(served: DataFrame) -> DataFrame:
    """Compute the ensemble mean, median, spread and highest-valued model per key and variable."""
    by_variable = explode_structs(
        named_struct(
            variable=name,
            by_model=array(*(measure_column_name(name, model) for model in MODELS)),
        )
        for name in VARIABLES
    )
    model_values = [get("by_model", index) for index in range(len(MODELS))]
    unpivoted = served.select(*PREDICTION_KEY, by_variable).withColumns(
        {
            "n_models": count_true([value.isNotNull() for value in model_values]),
            "descending": sort_array("by_model", asc=False),
        }
    )
    n = col("n_models")
    max_value = array_max("by_model")
    median_high, median_low = (
        get("descending", shiftright(count, 1)) for count in (n - 1, n)
    )
    mean = try_divide(sum(zeroifnull(value) for value in model_values), n)
    max_index = array_position("by_model", max_value).cast("int") - 1
    return unpivoted.select(
        *PREDICTION_KEY,
        "variable",
        n,
        snap_to_zero(mean).alias("ensemble_mean"),
        (median_high / 2 + median_low / 2).alias("ensemble_median"),
        (max_value - array_min("by_model")).alias("spread"),
        get(lit(list(MODELS)), max_index).alias("highest_model"),
    )


def compute_revisions(
    predictions: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Compute the change in each measure between consecutive runs for the same key."""
    order_by = ["issued_at", "run_id"]
    version = struct(*order_by, *MEASURES)
    per_run = predictions_per_run(predictions)
    lagged = with_last_preceding_value(
        per_run, PREDICTION_KEY, order_by, version, "previous", slice_rows
    )
    previous = col("previous")
    hours_apart = (
        clock.seconds_between(previous["issued_at"], col("issued_at"))
        / clock.SECONDS_PER_HOUR
    )
    return lagged.filter(previous.isNotNull()).select(
        *PREDICTION_KEY,
        "run_id",
        previous["run_id"].alias("previous_run_id"),
        hours_apart.alias("hours_apart"),
        *((col(name) - previous[name]).alias(f"{name}_change") for name in MEASURES),
    )
