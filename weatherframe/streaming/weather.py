"""Streaming jobs for weather requests and the provider's responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, to_date, when, width_bucket
from pyspark.sql.streaming import DataStreamWriter

from weatherframe.catalog import VARIABLES
from weatherframe.functions import clock
from weatherframe.operators.blocks import (
    decode_blocks,
    deduplicate_fetches,
    is_usable,
    get_quarantined_payloads,
)
from weatherframe.operators.keyed import last_per_key, lookup_join
from weatherframe.operators.nearest_search import LOCATION_COLUMNS
from weatherframe.operators.outcomes import OUTCOME_COLUMNS, classify_outcomes
from weatherframe.operators.reply_cache import TTL_S, match_responses_as_of
from weatherframe.operators.requests import build_fetch_specs, spec_key
from weatherframe.operators.series import current_snapshots
from weatherframe.operators.upserts import upsert_latest, read_matching_rows
from weatherframe.operators.weather_answers import decode_for_answers, weather_reason
from weatherframe.storage.scratch import checkpoint
from weatherframe.storage.snapshots import Output, SnapshotTable
from weatherframe.streaming.runner import computed_once, build_foreach_batch_writer

CONDITION_COLUMNS = ("weather_code", *VARIABLES)

_REQUEST_COLUMNS = ("request_id", "received_at", "spec_key", "problem")
_REPLY_COLUMNS = ("fetch_id", "fetched_at", "spec_key", "verdict", "n_records")


def answer_requests(
    requests: DataFrame, payloads: DataFrame, output: Output
) -> DataStreamWriter:
    """Maintain one ``weather_answers`` row per request, whether the request or response arrives first.

    A stream-stream join could not update an answer and would have to drop late responses. Instead,
    each payload is decoded once and its verdict is stored in ``replies``. Each micro-batch answers
    its new requests and reprocesses earlier ones that share a ``spec_key`` with a new response and
    were received on a day overlapping that response's TTL. Only new or changed answers are upserted.
    """
    answers = output.table("weather_answers", partition_by="day", key=["request_id"])
    responses = output.table("replies", partition_by="day", key=["fetch_id"])
    received_at = col("received_at")
    fetched_at = col("fetched_at")

    def read_by_spec_and_day(
        table: SnapshotTable, df: DataFrame, timestamp: Column, offset_s: int
    ) -> DataFrame:
        days = array(timestamp, timestamp + clock.seconds_to_interval(offset_s)).cast(
            "array<date>"
        )
        lookup_keys = df.select("spec_key", explode(days).alias("day"))
        return read_matching_rows(table, lookup_keys, ["spec_key", "day"])

    @computed_once
    def process_batch(events: DataFrame, _batch_id: int) -> None:
        new_responses = events.filter(fetched_at.isNotNull()).select(*_REPLY_COLUMNS)
        responses.upsert(
            lambda: deduplicate_fetches(new_responses).withColumn(
                "day", to_date(fetched_at)
            )
        )

        pending_requests = events.filter(received_at.isNotNull()).select(
            *_REQUEST_COLUMNS
        )
        existing_answers = None
        if answers.version:
            existing_answers = checkpoint(
                read_by_spec_and_day(answers, new_responses, fetched_at, TTL_S)
            )
            pending_requests = (
                existing_answers.select(*_REQUEST_COLUMNS)
                .union(pending_requests)
                .distinct()
            )
        candidate_responses = read_by_spec_and_day(
            responses, pending_requests, received_at, -TTL_S
        )

        verdicts = candidate_responses.select("fetch_id", "verdict", "n_records")
        matched = lookup_join(
            match_responses_as_of(pending_requests, candidate_responses),
            verdicts,
            ["fetch_id"],
        )
        updates = classify_outcomes(matched, weather_reason()).select(
            *_REQUEST_COLUMNS,
            *OUTCOME_COLUMNS,
            "fetch_id",
            "n_records",
            to_date(received_at).alias("day")
        )
        if existing_answers is not None:
            updates = updates.exceptAll(existing_answers.select(*updates.columns))
        answers.upsert(lambda: updates)

    decoded_responses = decode_for_answers(payloads).withColumns(
        {
            "spec_key": spec_key(),
            "n_records": when(is_usable(), col("n_steps")).cast("int"),
        }
    )
    specs = build_fetch_specs(requests).select(*_REQUEST_COLUMNS)
    events = specs.unionByName(
        decoded_responses.select(*_REPLY_COLUMNS), allowMissingColumns=True
    )
    return build_foreach_batch_writer(events, output, "weather_answers", process_batch)


def track_current_conditions(payloads: DataFrame, output: Output) -> DataStreamWriter:
    """Maintain the latest snapshot per location in ``current_conditions``, partitioned by latitude band.

    Snapshots are ordered by event time, not by arrival time or local wall-clock time. Only those
    newer than the stored row, if any, are upserted. Unusable payloads go to ``rejected_snapshots``.
    """
    conditions = output.table(
        "current_conditions", partition_by="latitude_band", key=LOCATION_COLUMNS
    )

    @computed_once
    def process_batch(blocks: DataFrame, batch_id: int) -> None:
        output.append_batch(
            "rejected_snapshots", get_quarantined_payloads(blocks), batch_id
        )
        snapshots = current_snapshots(
            blocks, CONDITION_COLUMNS, [*LOCATION_COLUMNS, "start_s", "fetched_at"]
        )
        latitude_band = width_bucket("latitude", lit(-90.0), lit(90.0), 180)
        banded_snapshots = snapshots.withColumn("latitude_band", latitude_band)
        order_by = ["start_s", "fetched_at", "fetch_id"]
        upsert_latest(
            conditions,
            checkpoint(last_per_key(banded_snapshots, conditions.key, order_by)),
            order_by,
        )

    return build_foreach_batch_writer(
        decode_blocks(payloads, ["current"]),
        output,
        "current_conditions",
        process_batch,
    )
