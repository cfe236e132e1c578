"""Calling the public weather API from the executors."""

import json
import math
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import datetime
from itertools import chain, islice
from threading import Semaphore
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, posexplode, xxhash64

from weatherframe.catalog import FIELDS, SUN_TIMES
from weatherframe.operators.requests import TIME_ZONE
from weatherframe.sources.replies import ATTEMPT, CLIENT_ERRORS, RetryPolicy

# The provider's address for each endpoint, and the usual length of a step for each series.
ENDPOINT_URLS = {
    "forecast": "https://api.open-meteo.com/v1/forecast",
    "archive": "https://archive-api.open-meteo.com/v1/archive",
    "air_quality": "https://air-quality-api.open-meteo.com/v1/air-quality",
}
_STEP_S = {"daily": 86400, "hourly": 3600, "minutely_15": 900}

CONNECTIONS = 32

_THREADS_PER_CONNECTION = 16
_PARAMETERS = (
    "latitude",
    "longitude",
    "start_date",
    "end_date",
    "forecast_days",
    "past_days",
)
_TIMEOUT_S = 10
_TRIES = "array<struct<fetched_at:timestamp_ntz,http_status:int,error_text:string,payload:string>>"
_TRIES_IN_ARROW = pa.list_(
    pa.struct(
        {
            "fetched_at": pa.timestamp("us"),
            "http_status": pa.int32(),
            "error_text": pa.string(),
            "payload": pa.string(),
        }
    )
)


class Reply(NamedTuple):
    """The result of one try. ``http_status`` is None if the provider did not answer."""

    http_status: int | None = None
    error_text: str | None = None
    payload: str | None = None


def _is_final(reply: Reply) -> bool:
    return reply.payload is not None or reply.http_status in CLIENT_ERRORS


def request_url(call: dict) -> str:
    """The address that fetches the whole catalog of a call's interval."""
    query = {name: call[name] for name in _PARAMETERS if call[name] is not None}
    query |= {"timezone": TIME_ZONE, "timeformat": "unixtime"}
    query[call["interval_name"]] = ",".join(FIELDS[call["interval_name"]])
    return f"{ENDPOINT_URLS[call['endpoint']]}?{urlencode(query)}"


def as_payload(response: dict | list, interval: str) -> str:
    """Turn the first location of the provider's JSON response into the layout that is landed."""
    located = response[0] if isinstance(response, list) else response
    named = located[interval]
    times = named["time"]
    if interval == "current":
        block = {
            "start_s": times,
            "variables": [{"value": named.get(f)} for f in FIELDS[interval]],
        }
    else:
        step = times[1] - times[0] if len(times) > 1 else _STEP_S[interval]
        start = times[0] if times else 0
        block = {"start_s": start, "end_s": start + step * len(times), "step_s": step}
        block["variables"] = [
            {"longs" if name in SUN_TIMES else "floats": named.get(name)}
            for name in FIELDS[interval]
        ]
    payload = {"utc_offset_s": located["utc_offset_seconds"], interval: block}
    return json.dumps(payload, separators=(",", ":"))


def http_transport(call: dict, open_url: Callable = urlopen) -> Reply:
    """Make one try over HTTPS. An unexpected body is passed on as it came, for the quarantine."""
    try:
        with open_url(request_url(call), timeout=_TIMEOUT_S) as response:
            status = response.status
            body = response.read().decode(errors="replace")
    except HTTPError as error:
        return Reply(error.code, error.read().decode(errors="replace"))
    try:
        return Reply(status, None, as_payload(json.loads(body), call["interval_name"]))
    except (ValueError, LookupError, TypeError):
        return Reply(status, None, body)


@dataclass(frozen=True)
class LiveProvider:
    """A source of replies that keeps at most ``connections`` tries of ``transport`` under way.

    Every call gets all its tries. One that waits for its next try holds neither a connection nor a
    thread of its own, so an outage does not hold up the calls behind it. Replies land about
    ``calls_per_landing`` at a time.
    """

    transport: Callable[[dict], Reply] = http_transport
    connections: int = CONNECTIONS
    calls_per_landing: int = 10_000
    sleep: Callable[[float], None] = time.sleep

    def tries(
        self,
        call: dict,
        policy: RetryPolicy,
        connection: AbstractContextManager = nullcontext(),
    ) -> list[Reply]:
        """Make one call, repeating it as the policy allows. An exception is a failed try."""
        ((_, replies),) = self.tries_together([call], policy, connection)
        return replies

    def tries_together(
        self,
        calls: Sequence[dict],
        policy: RetryPolicy,
        connection: AbstractContextManager = nullcontext(),
    ) -> list[tuple[datetime, list[Reply]]]:
        """When each call began, and its tries. Those that failed share the wait for their next."""
        made = [
            (
                datetime.now(ZoneInfo(TIME_ZONE)).replace(tzinfo=None),
                [self._try(call, connection)],
            )
            for call in calls
        ]
        pending = [(call, replies) for call, (_, replies) in zip(calls, made)]
        for failed_tries in range(1, policy.max_tries):
            pending = [
                (call, replies)
                for call, replies in pending
                if not _is_final(replies[-1])
            ]
            if not pending:
                break
            self.sleep(policy.wait_s(failed_tries))
            for call, replies in pending:
                replies.append(self._try(call, connection))
        return made

    def _try(self, call: dict, connection: AbstractContextManager) -> Reply:
        try:
            with connection:
                return self.transport(call)
        except Exception as error:
            return Reply(error_text=f"{type(error).__name__}: {error}")

    def attempts(self, calls: DataFrame, policy: RetryPolicy) -> DataFrame:
        n_tasks = min(
            self.connections, calls.sparkSession.sparkContext.defaultParallelism
        )
        per_task = self.connections // n_tasks

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            connection = Semaphore(per_task)
            n_threads = per_task * _THREADS_PER_CONNECTION

            def timed_tries(group: Sequence[dict]) -> list[list[tuple]]:
                made = self.tries_together(group, policy, connection)
                return [
                    [(began, *reply) for reply in replies] for began, replies in made
                ]

            with ThreadPoolExecutor(n_threads) as pool:
                for batch in batches:
                    listed, size = (
                        batch.to_pylist(),
                        math.ceil(len(batch) / n_threads) or 1,
                    )
                    groups = (
                        listed[first : first + size]
                        for first in range(0, len(batch), size)
                    )
                    results = chain.from_iterable(pool.map(timed_tries, groups))
                    for start in range(0, len(batch), n_threads):
                        tries = pa.array(islice(results, n_threads), _TRIES_IN_ARROW)
                        yield batch.slice(start, n_threads).append_column(
                            "tries", tries
                        )

        schema = calls.withColumn("tries", lit(None).cast(_TRIES)).schema
        fetched = calls.repartition(n_tasks, "spec_key").mapInArrow(fetch, schema)
        tries = fetched.select(
            *calls.columns, posexplode("tries").alias("earlier", "reply")
        )
        numbered = tries.select(
            *calls.columns, (col("earlier") + 1).alias("attempt"), "reply.*"
        )
        fetch_id = xxhash64("spec_key", "fetched_at", "attempt")
        return numbered.withColumn("fetch_id", fetch_id).select(*ATTEMPT)
