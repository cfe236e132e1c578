"""Clustering of points into climate zones."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from weatherframe.catalog import VARIABLES
from weatherframe.forecasting.models import SEED, concurrently
from weatherframe.functions.numbers import EPSILON
from weatherframe.storage.scratch import checkpoint


def assign_climate_zones(
    readings_df: DataFrame, n_zones: int = 5, n_starts: int = 3
) -> DataFrame:
    """Return each point's long-term means and ``zone``, using k-means on the standardized means.

    Points with no values for a variable are dropped. The lowest-cost of ``n_starts`` runs is used.
    """
    means_df = readings_df.groupBy("point_id").agg(
        *(avg(name).alias(name) for name in VARIABLES)
    )
    points_df = checkpoint(means_df.dropna())
    moments = (array(avg(name), stddev_pop(name)).alias(name) for name in VARIABLES)
    stats = points_df.agg(count("*").alias("n_points"), *moments).first()
    if not stats.n_points:
        return points_df.withColumn("zone", lit(0))

    def standardize(name: str) -> Column:
        mean, stddev = stats[name]
        return (col(name) - mean) / stddev if stddev > EPSILON else lit(0.0)

    features_df = points_df.withColumn(
        "features", array_to_vector(array(*map(standardize, VARIABLES)))
    )
    # The block solver fails when there are fewer distinct points than zones.
    estimators = (
        KMeans(
            k=n_zones,
            predictionCol="zone",
            maxIter=40,
            tol=1e-3,
            solver="row",
            seed=seed,
        )
        for seed in range(SEED, SEED + n_starts)
    )
    fitted_models = concurrently(
        readings_df.sparkSession,
        lambda estimator: estimator.fit(features_df),
        estimators,
    )
    best_model = min(fitted_models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
