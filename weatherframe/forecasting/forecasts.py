"""Forecasts for points and provinces, trained on the history before a cutoff date."""

from datetime import date
from itertools import product

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from weatherframe.catalog import MEASURES, MODELS, VARIABLES
from weatherframe.forecasting import features, models
from weatherframe.forecasting.models import Recipe, is_before
from weatherframe.functions import clock
from weatherframe.functions.numbers import clamp, round_to_precision
from weatherframe.operators.frames import explode_structs, named_struct
from weatherframe.operators.history import READING_KEY
from weatherframe.operators.predictions import measure_column_name
from weatherframe.storage.scratch import checkpoint
from weatherframe.storage.snapshots import Output

# Candidate lookback windows, in days. The outlook selects one using only its training rows.
_OUTLOOK_WINDOW_DAYS = (90, 28, 7)

# Typical hourly values in the tropics, used when an outlook variable has no training data.
FALLBACK_WEATHER = {
    "temperature_2m": 27.0,
    "relative_humidity_2m": 80.0,
    "wind_speed_10m": 8.0,
    "precipitation": 0.0,
}


def train_day_ahead(
    examples_df: DataFrame, model: str, cutoff: date, output: Output
) -> None:
    """Fit and save one model of the given family for each variable."""
    with models.training_set(examples_df, "point_id", cutoff) as train_df:
        fitted_models = models.fit_all(
            [Recipe(variable, model) for variable in VARIABLES], train_df
        )
    models.save_models(
        {
            measure_column_name(name, model): fitted
            for name, fitted in zip(VARIABLES, fitted_models)
        },
        output,
    )


def score_day_ahead(examples_df: DataFrame, model: str, output: Output) -> DataFrame:
    """Return observed and predicted values, using the models saved by training or tuning."""
    measure_names = {
        variable: measure_column_name(variable, model) for variable in VARIABLES
    }
    saved_models = models.load_models(output)
    scored_df = models.predict(
        examples_df, {name: saved_models[name] for name in measure_names.values()}
    )
    unpivoted_columns = explode_structs(
        named_struct(variable=variable, observed=col(variable), predicted=col(name))
        for variable, name in measure_names.items()
    )
    return scored_df.select(*READING_KEY, unpivoted_columns).filter(
        col("observed").isNotNull()
    )


def train_and_score_day_ahead(
    examples_df: DataFrame, model: str, cutoff: date, output: Output
) -> DataFrame:
    """Train on the examples before the cutoff and score the rest with the saved models."""
    train_day_ahead(examples_df, model, cutoff, output)
    return score_day_ahead(examples_df.filter(~is_before(cutoff)), model, output)


def build_province_outlook(
    province_hourly_df: DataFrame,
    sites_df: DataFrame,
    cutoff: date,
    horizon_days: int,
    output: Output,
) -> DataFrame:
    """Fit and save the twelve models, then forecast each province hourly for ``horizon_days``.

    Data on or after the cutoff is not read. Features are lagged by ``horizon_days`` in training
    too, so the first and last forecast hours use the same kind of information. A variable with no
    training rows defaults to its ``FALLBACK_WEATHER`` value.
    """
    observed_df = province_hourly_df.filter(is_before(cutoff)).join(
        sites_df, "province", "semi"
    )
    history_df = observed_df.select(
        "province",
        "local_ts",
        *(round_to_precision(col(v)).alias(v) for v in VARIABLES)
    )
    window_days = features.best_span(
        history_df, "province", VARIABLES, horizon_days, _OUTLOOK_WINDOW_DAYS
    )
    first_hour = clock.to_epoch_hour(clock.start_of_day(cutoff))
    hours_df = sites_df.withColumn(
        "hour", explode(sequence(first_hour, first_hour + 24 * horizon_days - 1))
    )
    future_df = hours_df.select(
        "province", clock.from_epoch_hour(col("hour")).alias("local_ts")
    )

    timeline_df = history_df.unionByName(future_df, allowMissingColumns=True)
    lag_features_df = features.with_history(
        timeline_df, "province", VARIABLES, horizon_days, window_days
    )
    locations_df = sites_df.withColumnsRenamed(
        {"site_lat": "latitude", "site_lon": "longitude"}
    )
    locations_df = locations_df.withColumn("elevation_m", lit(None).cast("double"))
    examples_df = checkpoint(
        features.with_calendar_and_place(lag_features_df, locations_df, "province")
    )

    recipes = [
        Recipe(variable, model) for variable, model in product(VARIABLES, MODELS)
    ]
    with models.training_set(examples_df, "province", cutoff) as train_df:
        fitted_models = dict(zip(MEASURES, models.fit_all(recipes, train_df)))
    models.save_models(fitted_models, output)
    predictions_df = models.predict(
        examples_df.filter(~is_before(cutoff)), fitted_models
    )
    datetime_col = clock.format_timestamp(col("local_ts")).alias("datetime")
    fallback_values = {
        measure_column_name(recipe.variable, recipe.model): FALLBACK_WEATHER[
            recipe.variable
        ]
        for recipe in recipes
    }
    return predictions_df.select("province", datetime_col, *MEASURES).fillna(
        fallback_values
    )


def train_and_score_rain_classifier(
    examples_df: DataFrame, cutoff: date, output: Output
) -> DataFrame:
    """Fit and save a wet/dry random forest classifier, then score readings from the cutoff on."""
    classifier = RandomForestClassifier(
        numTrees=16,
        maxDepth=7,
        minInstancesPerNode=20,
        featureSubsetStrategy="0.5",
        seed=models.SEED,
    )
    with models.training_set(examples_df, "point_id", cutoff) as train_df:
        labelled_df = train_df.withColumn("label", col("wet").cast("double"))
        fitted_model = models.fit(classifier, features.RAIN_FEATURES, labelled_df)
    models.save_models({"rain_chance": fitted_model}, output)

    saved_model = models.load_models(output)["rain_chance"]
    test_df = examples_df.filter(~is_before(cutoff))
    if saved_model is None:
        return test_df.select(
            *READING_KEY, "wet", lit(None).cast("double").alias("probability")
        )
    # A model trained without wet hours has only the dry class, so derive P(wet) from P(dry).
    dry_probability = vector_to_array(col("probability"))[0]
    rain_probability = clamp(1 - dry_probability, 0.0, 1.0).alias("probability")
    return saved_model.transform(test_df).select(*READING_KEY, "wet", rain_probability)
