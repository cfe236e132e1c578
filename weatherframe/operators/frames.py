"""Helpers for building, reshaping and partitioning DataFrames."""

import json
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode_outer, from_json, inline, lit, struct


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, before any coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_num_tasks(df: DataFrame, max_rows_per_task: int) -> int:
    """Return a task count that respects ``max_rows_per_task``, raised to keep the cores busy."""
    fractional_tasks = df.count() / max_rows_per_task
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        math.ceil(fractional_tasks),
        min(n_cores, math.ceil(fractional_tasks * n_cores)),
    )


def ensure_min_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition by ``partition_key`` only if there are fewer partitions than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, partition_key)
        if df.rdd.getNumPartitions() < n_cores
        else df
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream operations.

    Catalyst inlines a column's expression into each downstream filter on it, and even into lambdas
    that run per array element. It cannot inline generator output, so the value is passed through
    a single-element explode.
    """
    return df.withColumn(name, expr).withColumn(name, explode_outer(array(name)))


def literal_struct_array(records: Iterable[Mapping], schema: str) -> Column:
    """Build a literal array of structs with the given schema from a short list of records."""
    return from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")


def literal_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame from a short list of records; reading it requires no Python worker."""
    return spark.range(0, 1, numPartitions=1).select(
        inline(literal_struct_array(records, schema))
    )


def named_struct(**fields: Column | str) -> Column:
    """Build a struct with named fields. Plain strings are treated as literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator column that explodes each input row into one row per struct."""
    return inline(array(*structs))
