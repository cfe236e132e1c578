"""Determine which requests must call the provider when responses are cached for an hour.

Whether a request is a cache miss depends on the previous fetch, so the requests of each
``spec_key`` form a chain. Keys with few requests are resolved in one sequential pass. Hot keys are
too large for a single task and are resolved by pointer doubling instead. Both methods are exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bitwise_not,
    col,
    collect_list,
    element_at,
    explode,
    floor,
    get,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from weatherframe.functions import clock
from weatherframe.operators.keyed import broadcast_if_small, lookup_join
from weatherframe.operators.ordered import with_last_preceding_value
from weatherframe.operators.reply_cache import TTL_S
from weatherframe.storage.scratch import checkpoint

MAX_WALK = 50_000


def _resolve_chains_sequentially(requests: DataFrame, ttl_us: int) -> DataFrame:
    """Return the requests that trigger a fetch, for keys known to have few requests."""

    def append_if_expired(acc: Column, request: Column) -> Column:
        is_expired = request["at_us"] - element_at(acc, -1)["at_us"] >= ttl_us
        return when(is_expired, array_append(acc, request)).otherwise(acc)

    grouped = requests.groupBy("spec_key").agg(
        sort_array(collect_list("request")).alias("queue")
    )
    fetches = aggregate("queue", array(get("queue", 0)), append_if_expired)
    return grouped.select("spec_key", explode(fetches).alias("request"))


def _find_successors(requests: DataFrame, ttl_us: int) -> DataFrame:
    """Link each request to ``next``, the first request to arrive once its TTL would have expired."""
    received_us = col("request.at_us")
    request_id = col("request.request_id")

    def build_event(time_us: Column, is_expiry: bool) -> Column:
        # Reverse the time order, so the last request sorted before an expiry is the first after it.
        return struct(
            (-time_us).alias("countdown"),
            lit(is_expiry).alias("is_expiry"),
            bitwise_not(request_id).alias("rank"),
        )

    events = requests.select(
        "*",
        inline(
            array(
                build_event(received_us, False), build_event(received_us + ttl_us, True)
            )
        ),
    )
    arrival = when(~col("is_expiry"), col("request"))
    order_by = ["countdown", "is_expiry", "rank"]
    linked = with_last_preceding_value(events, ["spec_key"], order_by, arrival, "next")
    expiries = linked.filter(col("is_expiry") & col("next").isNotNull())
    return expiries.select("spec_key", "request", "next")


def _resolve_chains_by_doubling(requests: DataFrame, ttl_us: int) -> DataFrame:
    """Return the requests that trigger a fetch, for keys with any number of requests.

    Each iteration doubles both the resolved prefix of every chain and the pointer distance, so a
    year of hourly fetches takes 14 iterations.
    """
    node_key = ["spec_key", "request"]
    fetches = checkpoint(
        requests.groupBy("spec_key").agg(F.min("request").alias("request"))
    )
    pointers = checkpoint(_find_successors(requests, ttl_us))
    while True:
        new_fetches = checkpoint(
            pointers.join(fetches, node_key).select("spec_key", "next").toDF(*node_key)
        )
        if new_fetches.isEmpty():
            return fetches
        fetches = fetches.unionByName(new_fetches)
        next_pointers = pointers.toDF("spec_key", "next", "after_next")
        doubled = lookup_join(pointers, next_pointers, ["spec_key", "next"], "inner")
        pointers = checkpoint(
            doubled.select(*node_key, col("after_next").alias("next"))
        )


def plan_fetches(
    specs: DataFrame, ttl_s: int = TTL_S, max_walk: int = MAX_WALK
) -> DataFrame:
    """Return whether each valid request ``fetches``, which request serves it, and the cache age.

    Cache hits never extend the TTL, and every fetch is assumed to succeed immediately.
    """
    ttl_us = ttl_s * 1_000_000
    request = struct(
        clock.to_epoch_micros(col("received_at")).alias("at_us"), "request_id"
    )
    valid_specs = specs.filter(col("problem").isNull())
    requests = checkpoint(valid_specs.select("spec_key", request.alias("request")))
    key_counts = requests.groupBy("spec_key").count()
    hot_keys = broadcast_if_small(
        key_counts.filter(col("count") > max_walk).select("spec_key")
    )
    if hot_keys.isEmpty():
        fetches = _resolve_chains_sequentially(requests, ttl_us)
    else:
        cold_requests, hot_requests = (
            lookup_join(requests, hot_keys, ["spec_key"], how)
            for how in ("anti", "semi")
        )
        fetches = _resolve_chains_sequentially(cold_requests, ttl_us).unionByName(
            _resolve_chains_by_doubling(hot_requests, ttl_us)
        )

    # A cache entry spans two TTL-sized time buckets, and a bucket at most two entries per key.
    time_bucket = floor(col("request.at_us").cast("decimal(20,0)") / ttl_us).cast(
        "long"
    )
    cache_entries = fetches.select(
        "spec_key",
        col("request").alias("fetch"),
        explode(array(time_bucket, time_bucket + 1)).alias("period"),
    )
    age_us = col("request.at_us") - col("fetch.at_us")
    candidates = lookup_join(
        requests.withColumn("period", time_bucket),
        cache_entries,
        ["spec_key", "period"],
        "inner",
    )
    return candidates.filter((age_us >= 0) & (age_us < ttl_us)).select(
        "request.request_id",
        (col("request") == col("fetch")).alias("fetches"),
        col("fetch.request_id").alias("served_by"),
        (age_us / 1e6).alias("age_s"),
    )
