"""Deduplicate, filter and reshape stored predictions from overlapping runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from weatherframe.catalog import MEASURES, MODELS, PREDICTION_KEY, VARIABLES
from weatherframe.functions.dates import parse_hour_key
from weatherframe.functions.numbers import finite
from weatherframe.operators.frames import named_struct, with_column_evaluated_once
from weatherframe.operators.keyed import first_per_key, lookup_join


def measure_column_name(variable: str, model: str) -> str:
    """Return the name of the measure column for a variable and model."""
    return f"{variable}_{model}".lower()


def has_key() -> Column:
    """Return a predicate that is true when both ``province`` and ``datetime`` are non-null."""
    return col("province").isNotNull() & col("datetime").isNotNull()


def with_finite_measures(predictions: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in the measure columns that are present."""
    measure_columns = [name for name in MEASURES if name in predictions.columns]
    return predictions.withColumns({name: finite(name) for name in measure_columns})


def get_served_predictions(
    predictions: DataFrame, order_by: Sequence[str] = ("src_ord",)
) -> DataFrame:
    """Return the rows served to lookups: the first row loaded for each exact key string."""
    return with_finite_measures(
        first_per_key(predictions.filter(has_key()), PREDICTION_KEY, order_by)
    )


def predictions_per_run(predictions: DataFrame) -> DataFrame:
    """Return the first row per run and key, whether or not it is served."""
    deduplicated = first_per_key(
        predictions.filter(has_key()), ["run_id", *PREDICTION_KEY], ["src_ord"]
    )
    return with_finite_measures(deduplicated)


def with_target_date(predictions: DataFrame) -> DataFrame:
    """Add ``target_date`` from ``datetime``, or null if that is not a canonical hour key."""
    return predictions.withColumn(
        "target_date", parse_hour_key(col("datetime")).cast("date")
    )


def filter_reachable(predictions: DataFrame, sites: DataFrame) -> DataFrame:
    """Keep rows a request can match (known province, valid hour key) and add ``local_ts``."""
    matched = lookup_join(
        predictions, sites.select("province"), ["province"], "left_semi"
    )
    parsed = with_column_evaluated_once(
        matched, "local_ts", parse_hour_key(col("datetime"))
    )
    return parsed.filter(col("local_ts").isNotNull())


def filter_predictions(
    predictions: DataFrame, province: str, datetime: str
) -> DataFrame:
    """Filter on exact province and datetime strings. The predicate is pushed down to the scan."""
    return predictions.filter(
        (col("province") == province) & (col("datetime") == datetime)
    )


def nested_measures(predictions: DataFrame) -> list[Column]:
    """Build one struct per variable with a field per model, using null for missing columns."""
    available_columns = {name.lower() for name in predictions.columns}

    def column_or_null(name: str) -> Column:
        return col(name) if name in available_columns else lit(None).cast("double")

    return [
        named_struct(
            **{
                model: column_or_null(measure_column_name(variable, model))
                for model in MODELS
            }
        ).alias(variable)
        for variable in VARIABLES
    ]


def nest_predictions(predictions: DataFrame) -> DataFrame:
    """Replace the flat measure columns with the structs from :func:`nested_measures`."""
    return predictions.select("*", *nested_measures(predictions)).drop(*MEASURES)
