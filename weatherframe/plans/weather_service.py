"""Jobs that fetch from the weather provider, cache its responses, and answer weather requests."""

from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weatherframe.catalog import CALL_SPEC_COLUMNS
from weatherframe.functions import clock
from weatherframe.operators import ingestion, weather_answers
from weatherframe.operators.blocks import deduplicate_fetches
from weatherframe.operators.fetch_plan import plan_fetches
from weatherframe.operators.reply_cache import TTL_S, match_cached_responses
from weatherframe.operators.requests import TIME_ZONE, build_fetch_specs, distinct_calls
from weatherframe.sources.live_provider import DEFAULT_CONNECTIONS, LiveProvider
from weatherframe.sources.replies import RecordedReplySource, fetch_weather
from weatherframe.sources.tables import read_table
from weatherframe.storage.scratch import checkpoint
from weatherframe.storage.snapshots import Output, SnapshotTable

# Every record repeats its field names, so responses are gzip-compressed above this total size.
MAX_PLAIN_RESPONSE_BYTES = 256 * 2**20

_CALL_COLUMNS = ("first_request_id", *CALL_SPEC_COLUMNS)
_FETCHED_CALL_COLUMNS = (
    *_CALL_COLUMNS,
    "n_requests",
    "n_tries",
    "outcome",
    "fetch_id",
    "payload_chars",
)


def _write_responses(
    matched_df: DataFrame,
    payloads_df: DataFrame,
    output: Output,
    compression: str | None,
) -> DataFrame:
    """Write the responses for matched requests and return the same data as typed rows."""
    matched_df = checkpoint(matched_df)
    blocks_df = checkpoint(
        weather_answers.decode_matched_blocks(matched_df, payloads_df)
    )
    responses_df = weather_answers.build_weather_responses(matched_df, blocks_df)
    if compression is None:
        is_large = (
            weather_answers.estimate_response_bytes(matched_df, blocks_df)
            > MAX_PLAIN_RESPONSE_BYTES
        )
        compression = "gzip" if is_large else "none"
    path = output.path("responses")
    responses_table = SnapshotTable(
        output.spark, path, file_format="text", compression=compression
    )
    responses_table.replace(responses_df)
    return weather_answers.build_typed_answers(matched_df, blocks_df)


def _fetch_requested_calls(
    spark: SparkSession, data_dir: str, landing_dir: str, live: bool, **options: int
) -> DataFrame:
    """Execute the requests' distinct API calls against the live provider or recorded responses."""
    calls_df = checkpoint(
        distinct_calls(read_table(spark, data_dir, "weather_requests"))
    )
    if not live:
        recorded_source = RecordedReplySource(
            read_table(spark, data_dir, "weather_payloads")
        )
        return fetch_weather(calls_df, recorded_source, landing_dir)
    now = clock.timestamp_ntz_lit(datetime.now(ZoneInfo(TIME_ZONE)))
    is_expired = clock.seconds_between(col("fetched_at"), now) >= TTL_S
    return fetch_weather(
        calls_df, LiveProvider(**options), landing_dir, expired=is_expired
    )


def answer_weather_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Answer each weather request from the provider response that was fresh at request time.

    Returns one row per request, using the latest payload for its call that was under an hour old.
    An invalid payload yields ``bad_block`` and a missing one ``fetch_failed``. ``records`` contains
    every catalog field for the interval, regardless of which fields were requested.

    Writes ``responses`` as JSON Lines, gzip-compressed if the total size exceeds about 256 MB.
    Set ``compression`` (e.g. "none" or "gzip") to override this.
    """
    requests_df = read_table(spark, data_dir, "weather_requests")
    payloads_df = read_table(spark, data_dir, "weather_payloads")
    matched_df = weather_answers.match_requests(requests_df, payloads_df)
    return _write_responses(
        matched_df, payloads_df, Output(spark, output_dir), compression
    )


def fetch_and_answer_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    live: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Execute the required API calls and answer each weather request from its call's result.

    Returns one row per request, as in ``answer_weather_requests``. Uses recorded responses (see
    ``fetch_weather_with_retries``), or the live provider if ``live`` is set (see
    ``fetch_live_weather``). Writes ``attempts`` and ``responses``.
    """
    output = Output(spark, output_dir)
    requests_df = read_table(spark, data_dir, "weather_requests")
    fetch_results_df = _fetch_requested_calls(
        spark, data_dir, output.path("attempts"), live
    )
    matched_df = weather_answers.match_fetched(requests_df, fetch_results_df)
    return _write_responses(
        matched_df, output.table("attempts").read(), output, compression
    )


def project_requested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per timestamp and requested field for each request that specifies fields.

    Names that do not match the catalog exactly are ignored. Rows with missing values are retained.
    """
    return weather_answers.project_fields(
        read_table(spark, data_dir, "weather_requests"),
        read_table(spark, data_dir, "weather_payloads"),
    )


def fetch_weather_with_retries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay each distinct API call against the recorded responses, with retries.

    Returns one row per call, with its attempt count and outcome. A call stops at the first payload,
    on a client error or after five retries.

    Writes every attempt to ``attempts``. A rerun with the same output retries only failed calls.
    """
    landing_dir = Output(spark, output_dir).path("attempts")
    return _fetch_requested_calls(spark, data_dir, landing_dir, live=False).select(
        *_FETCHED_CALL_COLUMNS
    )


def fetch_live_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    connections: int = DEFAULT_CONNECTIONS,
) -> DataFrame:
    """Execute each distinct API call live. This sends the requested coordinates to the provider.

    Each call gets its full retry budget, with at most ``connections`` attempts in flight. Writes
    ``attempts`` in batches. A rerun with the same output reuses responses under an hour old.
    """
    landing_dir = Output(spark, output_dir).path("attempts")
    fetch_results_df = _fetch_requested_calls(
        spark, data_dir, landing_dir, live=True, connections=connections
    )
    return fetch_results_df.select(*_FETCHED_CALL_COLUMNS)


def ingest_fetched_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Execute each distinct API call and parse the responses into one typed table per interval.

    Returns one row per valid response and time step, with field values in catalog order. Uses
    recorded responses, or the live provider if ``live`` is set. Raw responses are written to
    ``landing_dir``, which defaults to the ``attempts`` table.

    Maintains ``daily_series``, ``hourly_series``, ``minutely_15_series`` and ``snapshots``, with
    errors in ``failed_calls`` and ``replies_quarantine``. Reruns fetch and parse only new data.
    """
    output = Output(spark, output_dir)
    landing_table = SnapshotTable(spark, landing_dir or output.path("attempts"))
    fetch_results_df = checkpoint(
        _fetch_requested_calls(spark, data_dir, landing_table.root, live).select(
            *_FETCHED_CALL_COLUMNS
        )
    )
    ingestion.ingest_new_responses(landing_table, fetch_results_df, output)
    return ingestion.read_ingested_steps(output)


def refresh_weather_cache(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = datetime(2026, 5, 3, 12),
) -> DataFrame:
    """Check whether each distinct API call has a cached response under an hour old.

    Returns one row per call, with its latest response at ``as_of`` and a ``cache_state`` of
    ``fresh``, ``expired`` or ``missing``.

    Writes fresh responses to ``cache`` and the remaining calls to ``calls_to_fetch``.
    """
    output = Output(spark, output_dir)
    calls_df = distinct_calls(read_table(spark, data_dir, "weather_requests"))
    payloads_df = read_table(spark, data_dir, "weather_payloads")
    cache_states_df = checkpoint(match_cached_responses(calls_df, payloads_df, as_of))
    is_fresh = col("cache_state") == "fresh"
    cache_hits_df = cache_states_df.filter(is_fresh).select("spec_key", "fetch_id")
    now = clock.timestamp_ntz_lit(as_of)
    recent_df = payloads_df.filter(
        col("fetched_at").between(now - clock.seconds_to_interval(TTL_S), now)
    )
    output.table("cache").replace(
        deduplicate_fetches(recent_df).join(cache_hits_df, "fetch_id")
    )
    output.table("calls_to_fetch").replace(
        cache_states_df.filter(~is_fresh).select("spec_key", *_CALL_COLUMNS)
    )
    return cache_states_df.select(*_CALL_COLUMNS, "cache_state", "fetch_id", "age_s")


def plan_cached_fetches(
    spark: SparkSession, data_dir: str, ttl_s: int = TTL_S
) -> DataFrame:
    """Determine which weather requests need an API call when responses are cached for ``ttl_s``.

    Returns one row per valid request, with a cache miss flag (``fetches``), the request whose
    response it uses (``served_by``) and that response's age. The miss rate measures provider load.
    """
    return plan_fetches(
        build_fetch_specs(read_table(spark, data_dir, "weather_requests")), ttl_s
    )
