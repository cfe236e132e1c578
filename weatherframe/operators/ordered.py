"""Skew-tolerant lookup of preceding values in ordered groups, used for lags and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    last,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weatherframe.storage.scratch import checkpoint

SLICE_ROWS = 65_536
_BOUNDARY_BITS = 13
_MAX_BOUNDARIES = 2**_BOUNDARY_BITS - 1
_MIN_BOUNDARIES_PER_KEY = 3


def _sample_hot_key_boundaries(
    df: DataFrame, keys: Sequence[str], sort_key: Column, slice_rows: int
) -> DataFrame:
    """Sample sorted boundaries that split hot keys evenly, up to ``_MAX_BOUNDARIES`` in total.

    The rows with the lowest hashes become boundaries. This samples rows uniformly regardless of
    the sort key distribution, and only large groups get several boundaries.
    """
    hashed = df.select(
        *keys, sort_key.alias("_cut"), xxhash64(*keys, sort_key).alias("_hash")
    )
    sample = hashed.filter(col("_hash") < -(2**63) + (2**64 - 1) // slice_rows)
    capped_sample = sample.orderBy("_hash").limit(_MAX_BOUNDARIES)
    boundaries = capped_sample.groupBy(*keys).agg(
        sort_array(collect_set("_cut")).alias("_cuts")
    )
    return boundaries.filter(array_size("_cuts") >= _MIN_BOUNDARIES_PER_KEY)


def _slice_number(boundaries: Column, sort_key: Column) -> Column:
    """Count the boundaries at or before ``sort_key`` using binary search."""

    def advance(offset: Column, stride: Column) -> Column:
        can_advance = get(boundaries, offset + stride - 1) <= sort_key
        return when(can_advance, offset + stride).otherwise(offset)

    strides = lit([2**bit for bit in reversed(range(_BOUNDARY_BITS))])
    return when(boundaries.isNotNull(), aggregate(strides, lit(0), advance))


def _last_preceding_value(
    value: Column, keys: Sequence[str], order: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value, ignorenulls=True).over(preceding_window)


def with_last_preceding_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    output: str,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the last non-null ``value`` among the preceding rows with the same non-null keys.

    A plain window would sort a hot key in a single task. To avoid this, one pass over the key and
    order columns finds keys with many times ``slice_rows`` rows and range-partitions them into
    slices. Each slice is a separate window partition, and the last value from earlier slices is
    carried forward through a table with one row per slice. The choice of boundaries does not
    affect the result.

    The input is scanned up to three times, so checkpoint it first if it is expensive to compute.
    """
    sort_key = struct(*order)
    boundaries = checkpoint(_sample_hot_key_boundaries(df, keys, sort_key, slice_rows))
    if boundaries.isEmpty():
        return df.withColumn(output, _last_preceding_value(value, keys, order))

    slice_key = [*keys, "_slice"]
    slice_id = _slice_number(col("_cuts"), sort_key).alias("_slice")
    sliced = df.join(broadcast(boundaries), list(keys), "left").select(
        *df.columns, slice_id
    )
    last_values = (
        df.join(broadcast(boundaries), list(keys))
        .filter(value.isNotNull())
        .groupBy(*keys, slice_id)
        .agg(max_by(value, sort_key).alias("_ending"))
    )
    carried_value = _last_preceding_value(col("_ending"), keys, ["_slice"]).alias(
        "_inherited"
    )
    slices = boundaries.select(
        *keys, explode(sequence(lit(0), size("_cuts"))).alias("_slice")
    )
    initial_values = slices.join(last_values, slice_key, "left").select(
        *slice_key, carried_value
    )
    return (
        sliced.withColumn(output, _last_preceding_value(value, slice_key, order))
        .join(broadcast(initial_values), slice_key, "left")
        .select(*df.columns, coalesce(output, "_inherited").alias(output))
    )
