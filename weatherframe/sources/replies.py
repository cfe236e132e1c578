"""Fetch weather data with retries from a pluggable response source."""

import math
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from weatherframe.catalog import CALL_SPEC_COLUMNS
from weatherframe.operators.blocks import deduplicate_fetches
from weatherframe.operators.keyed import (
    broadcast_if_small,
    last_per_key,
    lookup_join,
    top_per_key,
)
from weatherframe.operators.requests import spec_key
from weatherframe.storage.scratch import checkpoint
from weatherframe.storage.snapshots import SnapshotTable

REPLY_COLUMNS = ("fetch_id", "fetched_at", "http_status", "error_text", "payload")
ATTEMPT_COLUMNS = ("spec_key", *CALL_SPEC_COLUMNS, "attempt", *REPLY_COLUMNS)

# HTTP 4xx statuses mean the provider rejected the call itself, so they are not retried.
CLIENT_ERRORS = range(400, 500)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit and exponential backoff for failed API calls."""

    retries: int = 5
    backoff: float = 0.2

    @property
    def max_tries(self) -> int:
        return self.retries + 1

    def wait_s(self, failed_attempts: int) -> float:
        """Return the backoff delay in seconds, which doubles with each failed attempt."""
        return self.backoff * 2 ** (failed_attempts - 1)


class ReplySource(Protocol):
    """A source of API responses, either live or recorded."""

    # Number of calls per write to the landing table; None if calls are free to repeat.
    calls_per_landing: int | None

    def attempts(self, calls: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return one row per attempt of each call, with the columns in ``ATTEMPT_COLUMNS``.

        Attempts stop at the first payload, on a client error or at the policy's retry limit.
        """


@dataclass(frozen=True)
class RecordedReplySource:
    """Replays each call's recorded responses in order from a table of landed attempts.

    Once they are exhausted, further attempts fail with no response. No backoff is applied.
    """

    payloads: DataFrame
    calls_per_landing: int | None = None

    def attempts(self, calls: DataFrame, policy: RetryPolicy) -> DataFrame:
        is_client_error = col("http_status").between(
            CLIENT_ERRORS[0], CLIENT_ERRORS[-1]
        )
        fetch_metadata = self.payloads.select(
            spec_key().alias("spec_key"),
            "fetched_at",
            "fetch_id",
            (col("payload").isNotNull() | is_client_error).alias("is_final"),
        )
        order_by = ["fetched_at", "fetch_id"]
        earliest = top_per_key(
            fetch_metadata.distinct(),
            ["spec_key"],
            order_by,
            policy.max_tries,
            "attempt",
        )
        replay_plans = earliest.groupBy("spec_key").agg(
            map_from_entries(collect_list(struct("attempt", "fetch_id"))).alias(
                "script"
            ),
            F.min(when(col("is_final"), col("attempt"))).alias("last_try"),
        )
        attempt_numbers = sequence(lit(1), coalesce("last_try", lit(policy.max_tries)))
        attempts_df = (
            calls.join(replay_plans, "spec_key", "left")
            .withColumn("attempt", explode(attempt_numbers))
            .withColumn("fetch_id", try_element_at("script", "attempt"))
        )
        attempts_df = broadcast_if_small(attempts_df.drop("script", "last_try"))
        with_response = lookup_join(
            self.payloads.select(*REPLY_COLUMNS), attempts_df, ["fetch_id"], "inner"
        )
        without_response = attempts_df.filter(col("fetch_id").isNull())
        all_attempts = deduplicate_fetches(with_response).unionByName(
            without_response, allowMissingColumns=True
        )
        return all_attempts.select(*ATTEMPT_COLUMNS)


def _split_into_chunks(calls: DataFrame, chunk_size: int | None) -> list[DataFrame]:
    if chunk_size is None:
        return [calls]
    calls = checkpoint(calls)
    n_chunks = max(1, math.ceil(calls.count() / chunk_size))
    chunk_id = pmod(xxhash64("spec_key"), lit(n_chunks))
    return [calls.filter(chunk_id == i) for i in range(n_chunks)]


def fetch_weather(
    calls: DataFrame,
    source: ReplySource,
    landing_dir: str,
    policy: RetryPolicy = RetryPolicy(),
    expired: Column | None = None,
) -> DataFrame:
    """Execute each distinct call, persist every attempt and return the calls with their outcomes.

    Fetching has side effects and Spark may recompute a plan, so downstream steps read from the
    landing table. Attempts are written in chunks, so an interruption loses at most one chunk of
    responses. Calls with a stored payload are skipped unless that row matches ``expired``.

    The result adds ``n_tries``, ``outcome`` and the payload's ``fetch_id`` and ``payload_chars``.
    """
    landing_table = SnapshotTable(
        calls.sparkSession, landing_dir, partition_by="fetch_run"
    )
    succeeded = col("payload").isNotNull()
    pending = calls.select("spec_key", *CALL_SPEC_COLUMNS)
    if landing_table.version:
        reusable = landing_table.read().filter(
            succeeded if expired is None else succeeded & ~expired
        )
        pending = pending.join(
            reusable.select("spec_key").distinct(), "spec_key", "anti"
        )
    for chunk in _split_into_chunks(pending, source.calls_per_landing):
        landing_table.put_partition(
            source.attempts(chunk, policy), landing_table.version + 1
        )

    attempts_df = landing_table.read().select(
        "spec_key",
        "fetch_run",
        col("attempt").alias("n_tries"),
        when(succeeded, "fetched").otherwise("fetch_failed").alias("outcome"),
        when(succeeded, col("fetch_id")).alias("fetch_id"),
        length("payload").cast("long").alias("payload_chars"),
    )
    outcomes = last_per_key(attempts_df, ["spec_key"], ["fetch_run", "n_tries"]).drop(
        "fetch_run"
    )
    return calls.join(outcomes, "spec_key")
