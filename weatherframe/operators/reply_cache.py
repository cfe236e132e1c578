"""Cache provider responses with a one-hour TTL to avoid repeated API calls."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from weatherframe.functions import clock
from weatherframe.operators.frames import with_column_evaluated_once
from weatherframe.operators.keyed import last_per_key
from weatherframe.operators.ordered import SLICE_ROWS, with_last_preceding_value
from weatherframe.operators.requests import spec_key
from weatherframe.storage.scratch import checkpoint

# Time to live of a cached response, in seconds.
TTL_S = 3600


def get_landed_responses(payloads: DataFrame) -> DataFrame:
    """Return ``spec_key``, ``fetched_at`` and ``fetch_id`` for fetches with a non-null payload."""
    responses = payloads.filter(col("payload").isNotNull())
    keyed = with_column_evaluated_once(responses, "spec_key", spec_key())
    return keyed.select("spec_key", "fetched_at", "fetch_id")


def match_cached_responses(
    calls: DataFrame, payloads: DataFrame, as_of: datetime, ttl_s: int = TTL_S
) -> DataFrame:
    """Join each distinct call to its latest response at or before ``as_of``.

    Adds ``age_s`` and ``cache_state``: ``fresh``, ``expired``, or ``missing`` if none exists.
    """
    as_of_ts = clock.timestamp_ntz_lit(as_of)
    responses = get_landed_responses(payloads.filter(col("fetched_at") <= as_of_ts))
    latest = last_per_key(responses, ["spec_key"], ["fetched_at", "fetch_id"])
    age = clock.seconds_between(col("fetched_at"), as_of_ts)
    state = (
        when(age < ttl_s, "fresh").when(age.isNotNull(), "expired").otherwise("missing")
    )
    return calls.join(latest, "spec_key", "left").withColumns(
        {"age_s": age, "cache_state": state}
    )


def match_responses_as_of(
    specs: DataFrame,
    responses: DataFrame,
    ttl_s: int = TTL_S,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Add the ``fetch_id`` of the latest response that was fresh when each valid request arrived.

    This as-of join unions requests and responses, orders them by time within each ``spec_key`` and
    forward-fills the latest response. Joining on ``spec_key`` instead would produce the Cartesian
    product of a hot key's requests and responses.
    """
    request_events = specs.select(
        "*",
        col("received_at").alias("_at"),
        lit(True).alias("_is_request"),
        col("request_id").alias("_id"),
    )
    response_events = responses.select(
        "spec_key",
        col("fetched_at").alias("_at"),
        lit(False).alias("_is_request"),
        col("fetch_id").alias("_id"),
    )
    events = with_last_preceding_value(
        checkpoint(
            request_events.unionByName(
                response_events.distinct(), allowMissingColumns=True
            )
        ),
        keys=["spec_key"],
        order=["_at", "_is_request", "_id"],
        value=when(~col("_is_request"), struct("_at", "_id")),
        output="_reply",
        slice_rows=slice_rows,
    )
    is_fresh = col("_at") < col("_reply._at") + clock.seconds_to_interval(ttl_s)
    fetch_id = when(is_fresh & col("problem").isNull(), col("_reply._id"))
    return events.filter("_is_request").select(
        *specs.columns, fetch_id.alias("fetch_id")
    )
