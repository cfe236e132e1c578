"""Score predictions against observations.

Most steps take *matches*: rows that hold both the twelve measures and the four observed
variables, as returned by :func:`join_observed`.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    hour,
    inline,
    lit,
    lower,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from weatherframe.catalog import (
    MODELS,
    PREDICTION_KEY,
    VARIABLES,
    WET_HOUR_THRESHOLD_MM,
)
from weatherframe.functions import clock
from weatherframe.functions.json_text import to_json_with_nulls
from weatherframe.functions.numbers import (
    finite,
    approx_percentiles,
    round_to_precision,
    snap_to_zero,
)
from weatherframe.operators.frames import (
    explode_structs,
    literal_dataframe,
    named_struct,
)
from weatherframe.operators.history import READING_KEY
from weatherframe.operators.keyed import broadcast_if_small, lookup_join
from weatherframe.operators.nearest import points_by_location
from weatherframe.operators.nearest_search import LOCATION_COLUMNS
from weatherframe.operators.predictions import measure_column_name
from weatherframe.operators.timeline import Recurrence
from weatherframe.storage.snapshots import Output

# Metric names as they appear in the JSON accuracy report.
REPORT_METRICS = ("RMSE", "MSE", "MAE", "R2")

_MIN_VARIANCE = 1e-12


def join_observed(predictions: DataFrame, hourly_means: DataFrame) -> DataFrame:
    """Join predictions to the observed means on an exact match of the key strings."""
    return lookup_join(predictions, hourly_means, PREDICTION_KEY, "inner")


def join_served(
    observations: DataFrame, served: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join individual observations to their served prediction by ``province`` and ``local_ts``."""
    keyed = observations.withColumn("datetime", clock.format_timestamp(col("local_ts")))
    return lookup_join(keyed, served, PREDICTION_KEY, how)


def prune_served_predictions(observations: DataFrame, served: DataFrame) -> DataFrame:
    """Keep the predictions that :func:`join_served` would match, with a broadcast hint if small."""
    hours = observations.select("province", "local_ts").distinct()
    keys = hours.select(
        "province", clock.format_timestamp(col("local_ts")).alias("datetime")
    )
    return broadcast_if_small(served.join(keys, list(PREDICTION_KEY), "semi"))


def explode_prediction_pairs(
    matches: DataFrame,
    *passthrough_cols: Column | str,
    variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Unpivot to one non-null ``predicted``/``observed`` pair per match, variable and model."""
    unpivoted = explode_structs(
        named_struct(
            variable=variable,
            model=model,
            predicted=col(measure_column_name(variable, model)),
            observed=col(variable),
        )
        for variable, model in product(variables, MODELS)
    )
    return matches.select(*passthrough_cols, unpivoted).filter(_error().isNotNull())


def _error() -> Column:
    return col("predicted") - col("observed")


def score(
    pairs: DataFrame, group_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute ``n_pairs`` and the requested error metrics for each group of pairs."""
    mse = avg(_error() * _error())
    variance = var_pop("observed")
    metric_exprs = {
        "bias": snap_to_zero(avg(_error())),
        "mae": avg(F.abs(_error())),
        "mse": mse,
        "rmse": sqrt(mse),
        "r2": when(variance >= _MIN_VARIANCE, 1 - try_divide(mse, variance)),
        "predicted_mean": avg("predicted"),
        "observed_mean": avg("observed"),
    }
    return pairs.groupBy(*group_cols).agg(
        count("*").alias("n_pairs"),
        *(metric_exprs[name].alias(name) for name in metrics),
    )


def aggregate_error_sums(matches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row per group, with the ``sums`` of its errors for every variable and model."""

    def sum_errors(variable: str, model: str) -> Column:
        error = col(measure_column_name(variable, model)) - col(variable)
        totals = {
            "n": count(error),
            "absolute": F.sum(F.abs(error)),
            "squared": F.sum(error**2),
        }
        return named_struct(variable=variable, model=model, **totals)

    sums = array(
        *(sum_errors(variable, model) for variable, model in product(VARIABLES, MODELS))
    )
    return matches.groupBy(*group_cols).agg(sums.alias("sums"))


def score_error_sums(error_sums: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs``, ``mae`` and ``rmse`` per variable, model and group.

    ``error_sums`` is the output of :func:`aggregate_error_sums`.
    """
    partial_sums = error_sums.select(*group_cols, inline("sums")).filter(col("n") > 0)
    return partial_sums.groupBy(*group_cols, "variable", "model").agg(
        F.sum("n").alias("n_pairs"),
        (F.sum("absolute") / F.sum("n")).alias("mae"),
        sqrt(F.sum("squared") / F.sum("n")).alias("rmse"),
    )


def _variable_model_combinations(df: DataFrame) -> DataFrame:
    combinations = ({"variable": v, "model": m} for v, m in product(VARIABLES, MODELS))
    return literal_dataframe(
        df.sparkSession, combinations, "variable string, model string"
    )


def compute_accuracy(matches: DataFrame) -> DataFrame:
    """Compute the four report metrics for every variable and model; null if it has no pairs."""
    group_cols = ["variable", "model"]
    scored = score(
        explode_prediction_pairs(matches),
        group_cols,
        [name.lower() for name in REPORT_METRICS],
    )
    return (
        _variable_model_combinations(matches)
        .join(scored, group_cols, "left")
        .fillna({"n_pairs": 0})
    )


def accuracy_to_json(metrics: DataFrame) -> DataFrame:
    """Serialize :func:`compute_accuracy` rows as one JSON document, nested by variable and model."""
    metric_struct = struct(
        *(finite(name.lower()).alias(name) for name in REPORT_METRICS)
    )
    name = lower(concat_ws("_", "variable", "model"))
    collected = metrics.agg(
        map_from_entries(collect_list(struct(name, metric_struct))).alias("all")
    )
    nested = {
        variable: named_struct(
            **{
                model: col("all")[measure_column_name(variable, model)]
                for model in MODELS
            }
        )
        for variable in VARIABLES
    }
    return collected.select(to_json_with_nulls(named_struct(**nested)).alias("value"))


def publish_accuracy(matches: DataFrame, output: Output) -> DataFrame:
    """Write the result of :func:`compute_accuracy` both as a table and as one JSON report."""
    metrics = output.table("accuracy").replace(compute_accuracy(matches)).read()
    output.table("accuracy_report", file_format="text").replace(
        accuracy_to_json(metrics)
    )
    return metrics


def accuracy_by_lead(matches: DataFrame, step_hours: int = 12) -> DataFrame:
    """Compute error metrics by lead time since ``issued_at``, in buckets of ``step_hours``."""
    lead_s = clock.seconds_between(col("issued_at"), col("local_ts"))
    lead_hours = (
        floor(lead_s / (step_hours * clock.SECONDS_PER_HOUR)) * step_hours
    ).cast("int")
    future_matches = matches.filter(col("local_ts") >= col("issued_at"))
    pairs = explode_prediction_pairs(
        future_matches.withColumn("lead_hours", lead_hours), "lead_hours"
    )
    return score(pairs, ["variable", "model", "lead_hours"], ["bias", "mae", "rmse"])


def rank_models(matches: DataFrame) -> DataFrame:
    """Return the two lowest-RMSE models per province and variable, over hours they all predicted."""
    errors = explode_structs(
        named_struct(
            variable=name,
            **{m: col(measure_column_name(name, m)) - col(name) for m in MODELS},
        )
        for name in VARIABLES
    )

    def build_rank_entry(position: int, model: str) -> Column:
        rmse = sqrt(avg(col(model) * col(model)))
        return named_struct(
            rank=round_to_precision(rmse),
            position=lit(position),
            model=model,
            rmse=rmse,
        )

    ranking = sort_array(
        array(
            *(build_rank_entry(*indexed_model) for indexed_model in enumerate(MODELS))
        )
    )
    groups = matches.select("province", errors).dropna().groupBy("province", "variable")
    best = get("ranking", 0)
    second = get("ranking", 1)
    return groups.agg(count("*").alias("n_hours"), ranking.alias("ranking")).select(
        "province",
        "variable",
        "n_hours",
        best["model"].alias("best_model"),
        best["rmse"].alias("best_rmse"),
        second["model"].alias("second_model"),
        second["rmse"].alias("second_rmse"),
    )


def rain_skill(matches: DataFrame) -> DataFrame:
    """Compute the contingency table of wet and dry hours and skill scores per province and model."""
    predicted_wet, observed_wet = (
        round_to_precision(col(name)) >= WET_HOUR_THRESHOLD_MM
        for name in ("predicted", "observed")
    )
    flagged = explode_prediction_pairs(
        matches, "province", variables=["precipitation"]
    ).withColumns({"said": predicted_wet, "fell": observed_wet})
    predicted_wet = col("said")
    observed_wet = col("fell")
    counts = flagged.groupBy("province", "model").agg(
        count_if(predicted_wet & observed_wet).alias("hits"),
        count_if(~predicted_wet & observed_wet).alias("misses"),
        count_if(predicted_wet & ~observed_wet).alias("false_alarms"),
        count_if(~predicted_wet & ~observed_wet).alias("correct_dry"),
    )
    hits = col("hits")
    misses = col("misses")
    false_alarms = col("false_alarms")
    return counts.withColumns(
        {
            "detection_rate": try_divide(hits, hits + misses),
            "false_alarm_ratio": try_divide(false_alarms, hits + false_alarms),
            "threat_score": try_divide(hits, hits + misses + false_alarms),
        }
    )


def error_bands(matches: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each model's errors by hour of the day."""
    pairs = explode_prediction_pairs(matches, hour("local_ts").alias("hour_of_day"))
    percentiles = (
        estimate.alias(name)
        for name, estimate in approx_percentiles(_error(), 5, 50, 95).items()
    )
    by_hour = pairs.groupBy("variable", "model", "hour_of_day")
    return by_hour.agg(count("*").alias("n_pairs"), *percentiles)


def correct_bias(
    matches: DataFrame, variable: str = "temperature_2m", weight: float = 0.1
) -> DataFrame:
    """Debias predictions by the exponential moving average of past errors per province and model."""

    def apply_step(bias: Column, step: Column) -> Column:
        return step["kept"] * bias + step["added"]

    def compose_steps(earlier: Column, later: Column) -> Column:
        return named_struct(
            kept=earlier["kept"] * later["kept"],
            added=apply_step(earlier["added"], later),
        )

    pairs = explode_prediction_pairs(
        matches, "province", "local_ts", variables=[variable]
    ).drop("variable")
    hourly_pairs = pairs.withColumn("hour", clock.to_epoch_hour(col("local_ts")))
    step = named_struct(kept=lit(1.0 - weight), added=weight * _error())
    series_keys = ["province", "model"]
    with_bias = Recurrence(0.0, apply_step, compose_steps).with_state_before(
        hourly_pairs, series_keys, "hour", step, "bias"
    )
    bias = snap_to_zero(col("bias"))
    return with_bias.select(
        *series_keys,
        "local_ts",
        "predicted",
        "observed",
        bias.alias("bias"),
        (col("predicted") - bias).alias("corrected"),
    )


def verify_reported_rmse(reported: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each reported RMSE with the RMSE measured on the same run's matches."""
    join_keys = ["run_id", "variable", "model"]
    return lookup_join(
        reported,
        score(explode_prediction_pairs(matches, "run_id"), join_keys, ["rmse"]),
        join_keys,
    ).select(
        "report_id",
        "variable",
        "model",
        "run_id",
        "reported_rmse",
        zeroifnull("n_pairs").alias("n_pairs"),
        col("rmse").alias("measured_rmse"),
        try_divide("rmse", "reported_rmse").alias("ratio"),
    )


def provider_errors(
    forecasts: DataFrame, points: DataFrame, readings: DataFrame
) -> DataFrame:
    """Score the provider's hourly forecasts at stored points, by lead time in whole days."""
    future_forecasts = forecasts.filter(col("local_ts") > col("fetched_at"))
    lead_s = clock.seconds_between(col("fetched_at"), col("local_ts"))
    point_forecasts = lookup_join(
        future_forecasts, points_by_location(points), LOCATION_COLUMNS, "inner"
    ).select(
        *READING_KEY,
        floor(lead_s / clock.SECONDS_PER_DAY).cast("int").alias("lead_days"),
        struct(*VARIABLES).alias("forecast"),
    )
    unpivoted = explode_structs(
        named_struct(variable=name, predicted=col("forecast")[name], observed=col(name))
        for name in VARIABLES
    )
    pairs = lookup_join(point_forecasts, readings, READING_KEY, "inner").select(
        "lead_days", unpivoted
    )
    return score(
        pairs.filter(_error().isNotNull()), ["variable", "lead_days"], ["mae", "rmse"]
    )
