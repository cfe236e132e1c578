"""Linear blending of the three models' predictions."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, avg, broadcast, col, count, covar_pop

from weatherframe.catalog import MODELS, VARIABLES
from weatherframe.forecasting.models import is_before, rmse
from weatherframe.operators.frames import (
    explode_structs,
    literal_dataframe,
    named_struct,
)
from weatherframe.operators.predictions import measure_column_name
from weatherframe.storage.scratch import checkpoint

_WEIGHT_COLUMNS = tuple(f"weight_{model.lower()}" for model in MODELS)


def _solve_least_squares(moments: Row) -> dict:
    """Solve for the intercept and weights from one variable's means and covariances.

    If the models are collinear, return the minimum-norm solution.
    """
    means = np.array(moments.means)
    covariances = np.array(moments.covariances)
    if not np.isfinite(covariances).all():
        return {}
    weights = np.linalg.lstsq(covariances[:, :-1], covariances[:, -1], rcond=1e-12)[0]
    return {
        "intercept": means[-1] - means[:-1] @ weights,
        **dict(zip(_WEIGHT_COLUMNS, weights)),
    }


def fit_and_evaluate_blend(matched_df: DataFrame, cutoff: date) -> DataFrame:
    """Fit a least-squares blend per variable before the cutoff and report its holdout RMSE.

    A single aggregation computes the moments for all four fits, each a 3x3 linear system.
    """
    unpivoted_columns = explode_structs(
        named_struct(
            variable=name,
            observed=col(name),
            **{m: col(measure_column_name(name, m)) for m in MODELS},
        )
        for name in VARIABLES
    )
    long_df = checkpoint(matched_df.select("local_ts", unpivoted_columns).dropna())

    terms = (*MODELS, "observed")
    covariances = array(
        *(array(*(covar_pop(m, term) for term in terms)) for m in MODELS)
    )
    train_by_variable = long_df.filter(is_before(cutoff)).groupBy("variable")
    moments_df = train_by_variable.agg(
        count("*").alias("n"),
        array(*map(avg, terms)).alias("means"),
        covariances.alias("covariances"),
    )
    solutions = {
        row.variable: {"n_train": row.n, **_solve_least_squares(row)}
        for row in moments_df.collect()
    }
    coefficients_df = literal_dataframe(
        matched_df.sparkSession,
        (
            {"variable": name, "n_train": 0, **solutions.get(name, {})}
            for name in VARIABLES
        ),
        "variable string, n_train long, intercept double, "
        + ", ".join(f"{name} double" for name in _WEIGHT_COLUMNS),
    )

    prediction = sum(
        (col(w) * col(m) for w, m in zip(_WEIGHT_COLUMNS, MODELS)), col("intercept")
    )
    test_metrics_df = (
        long_df.filter(~is_before(cutoff))
        .join(broadcast(coefficients_df), "variable")
        .groupBy("variable")
        .agg(
            count("*").alias("n_test"), rmse(prediction, "observed").alias("test_rmse")
        )
    )
    result_df = coefficients_df.join(test_metrics_df, "variable", "left").fillna(
        {"n_test": 0}
    )
    return result_df.select(
        "variable", "n_train", "n_test", "intercept", *_WEIGHT_COLUMNS, "test_rmse"
    )
