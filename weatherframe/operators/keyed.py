"""Skew-tolerant per-key aggregations and joins."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from weatherframe.operators.frames import get_shuffle_partitions
from weatherframe.storage.scratch import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20

_SALTS_PER_TASK = 8


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(struct(*order, *other_cols)).alias("_winner")
    )
    return aggregated.select(*keys, "_winner.*")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by ``order``.

    Partial aggregation means each task shuffles only one row per key.
    """
    return _one_per_key(rows, keys, order, F.min)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, sorted by ``order``; see :func:`first_per_key`."""
    return _one_per_key(rows, keys, order, F.max)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    place: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based rank in the column named by ``place``.

    Spark plans this pattern as a window group limit: each task keeps ``n`` rows per key before
    the shuffle.
    """
    rank_window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(place, row_number().over(rank_window)).filter(
        col(place) <= n
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and
    otherwise splits a hot key across tasks. Splitting requires both sides to be shuffled for this
    specific join, which is not the case if a side is grouped by the same keys just before or
    after it. Adding a hash of the keys as an extra join key forces a dedicated shuffle in every
    plan.
    """
    dtypes = dict(rows.dtypes)
    key_hash = xxhash64(*(col(key).cast(dtypes[key]) for key in keys)).alias("_route")
    joined = rows.select("*", key_hash).join(
        lookup_df.select("*", key_hash), ["_route", *keys], how
    )
    return joined.drop("_route")


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it fits within ``max_bytes``.

    Spark estimates an aggregate to be as large as its input. By the time runtime statistics
    correct that estimate, the other side of the join has already been shuffled.
    """
    materialized = checkpoint(lookup_df)
    byte_lengths = (
        zeroifnull(octet_length(col(field.name).cast("string")))
        for field in materialized.schema
        if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType))
    )
    row_bytes = sum(byte_lengths, lit(8 * len(materialized.columns)).cast("long"))
    total_bytes = materialized.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(materialized) if total_bytes <= max_bytes else materialized


def salted_lookup_join(
    requests: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = 1000,
) -> DataFrame:
    """Left-join narrow requests to a lookup table with one very wide row per key.

    The cost is dominated by output size, which AQE does not account for: it would coalesce
    millions of narrow rows into one task. Keys with more than ``rows_per_salt`` requests are
    therefore salted by ``request_id``, the wide row is replicated for each salt, and the join
    uses the full number of shuffle partitions. The requests are scanned twice.
    """
    n_partitions = get_shuffle_partitions(requests)
    required_salts = least(
        ceil(count("*") / rows_per_salt), lit(_SALTS_PER_TASK * n_partitions)
    )
    salt_counts = (
        requests.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(required_salts.alias("_n_slices"))
    )
    hot_keys = broadcast_if_small(salt_counts.filter(col("_n_slices") > 1))

    n_salts = coalesce("_n_slices", lit(1))
    request_hash = xxhash64("request_id")
    has_key = reduce(and_, (col(key).isNotNull() for key in keys))
    request_salt = when(has_key, pmod(request_hash, n_salts)).otherwise(request_hash)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    salted_requests, replicated_lookup = (
        lookup_join(df, hot_keys, keys)
        .select(*df.columns, salt.alias("_slice"))
        .repartition(n_partitions, *keys, "_slice")
        for df, salt in ((requests, request_salt), (lookup_df, all_salts))
    )
    return salted_requests.join(
        replicated_lookup.hint("merge"), [*keys, "_slice"], "left"
    ).drop("_slice")
