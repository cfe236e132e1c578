"""Answer a table of weather requests from the landed provider responses."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    rtrim,
    struct,
    to_json,
    transform,
    when,
)

from weatherframe.catalog import FIELDS
from weatherframe.functions import clock
from weatherframe.functions.json_text import to_json_with_nulls
from weatherframe.operators.blocks import (
    decode_blocks,
    deduplicate_fetches,
    is_usable,
    switch_on_interval,
)
from weatherframe.operators.frames import named_struct
from weatherframe.operators.keyed import (
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
)
from weatherframe.operators.outcomes import OUTCOME_COLUMNS, classify_outcomes
from weatherframe.operators.reply_cache import (
    get_landed_responses,
    match_responses_as_of,
)
from weatherframe.operators.requests import (
    build_fetch_specs,
    catalog_fields,
    is_provided,
    resolve_fields,
)
from weatherframe.operators.series import any_field_vector, field_vector, time_axis
from weatherframe.storage.scratch import checkpoint

# Request columns that are echoed in the response.
ECHOED_COLUMNS = ("api_used", "interval_name", "latitude", "longitude", "fields_input")

_MATCH_COLUMNS = ("request_id", "received_at", "spec_key", "problem")

# Callers expect this suffix on the dates of a series, although the times are local.
_SERIES_DATE_SUFFIX = "+00:00"

_MAX_VALUE_BYTES = 2**31


def match_requests(
    requests: DataFrame, payloads: DataFrame, keep: Sequence[str] = ECHOED_COLUMNS
) -> DataFrame:
    """Return each request's ``problem``, matching ``fetch_id`` and fetch spec columns in ``keep``."""
    specs = build_fetch_specs(requests).select(*_MATCH_COLUMNS, *keep)
    return match_responses_as_of(specs, get_landed_responses(payloads)).drop("spec_key")


def match_fetched(requests: DataFrame, fetched_calls: DataFrame) -> DataFrame:
    """Like :func:`match_requests`, but match against API calls just made for these requests."""
    responses = broadcast_if_small(fetched_calls.select("spec_key", "fetch_id"))
    specs = build_fetch_specs(requests).select(*_MATCH_COLUMNS, *ECHOED_COLUMNS)
    matched = lookup_join(specs, responses, ["spec_key"]).drop("spec_key")
    return matched.withColumn(
        "fetch_id", when(col("problem").isNull(), col("fetch_id"))
    )


def _estimate_records_bytes() -> Column:
    record_bytes = {
        name: lit(len(json.dumps(dict.fromkeys(FIELDS[name])))) for name in FIELDS
    }
    return col("n_steps") * switch_on_interval(record_bytes)


def decode_for_answers(payloads: DataFrame) -> DataFrame:
    """Decode blocks, marking those whose records would not fit in one row as ``too_large``.

    Spark limits a single value to 2 GiB, which is about 200 years of hourly records.
    """
    too_large = is_usable() & (_estimate_records_bytes() >= _MAX_VALUE_BYTES)
    status = when(too_large, "too_large").otherwise(col("verdict"))
    return decode_blocks(payloads).withColumn("verdict", status)


def weather_reason() -> Column:
    """Derive a matched request's outcome reason from its ``problem`` and response ``verdict``."""
    status = col("verdict")
    outcome = when(col("fetch_id").isNull(), "fetch_failed")
    outcome = outcome.when(status.isin("ok", "too_large"), status).otherwise(
        "bad_block"
    )
    return coalesce("problem", outcome)


def with_outcome(matched: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add each matched request's outcome, without the weather data."""
    statuses = deduplicate_fetches(
        decode_for_answers(payloads).select("fetch_id", "verdict")
    )
    with_status = lookup_join(matched, broadcast_if_small(statuses), ["fetch_id"])
    return classify_outcomes(with_status, weather_reason())


def decode_matched_blocks(matched: DataFrame, payloads: DataFrame) -> DataFrame:
    """Decode each matched response once. Unmatched responses are filtered out before any sort."""
    fetch_ids = broadcast_if_small(matched.select("fetch_id").distinct())
    responses = payloads.select("fetch_id", "interval_name", "payload").dropna()
    deduplicated = deduplicate_fetches(
        lookup_join(responses, fetch_ids, ["fetch_id"], "semi")
    )
    return decode_for_answers(deduplicated).drop("payload")


def _with_answer(
    matched: DataFrame, blocks: DataFrame, content: Column, output_col: str
) -> DataFrame:
    """Add each matched request's outcome and, for a usable response, ``content`` as ``output_col``.

    The content is computed once per response, however many requests share it.
    """
    rendered = blocks.select(
        "fetch_id", "verdict", when(is_usable(), content).alias(output_col)
    )
    return classify_outcomes(
        salted_lookup_join(matched, rendered, ["fetch_id"]), weather_reason()
    )


def build_typed_answers(matched: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return one row per matched request with its outcome and, if ``ok``, its ``records``."""
    answers = _with_answer(matched, blocks, typed_records(), "records")
    projected = answers.select(
        "request_id", *OUTCOME_COLUMNS, *ECHOED_COLUMNS, "fetch_id", "records"
    )
    return projected.drop("fields_input")


def answer_weather(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Match requests to responses fresh at request time, then apply :func:`build_typed_answers`."""
    matched = checkpoint(match_requests(requests, payloads))
    return build_typed_answers(matched, decode_matched_blocks(matched, payloads))


def _record_dates() -> Column:
    suffix = when(col("interval_name") == "current", "").otherwise(_SERIES_DATE_SUFFIX)
    return transform(
        time_axis(), lambda time: concat(clock.format_timestamp(time), suffix)
    )


def typed_records() -> Column:
    """Convert a block to ``(date, field_values)`` structs, with one schema for all intervals."""
    vectors = transform(catalog_fields(col("interval_name")), any_field_vector)

    def transpose(columns: Column) -> Column:
        def build_record(date: Column, step: Column) -> Column:
            return named_struct(
                date=date, field_values=transform(columns, lambda v: get(v, step))
            )

        return transform(_record_dates(), build_record)

    # Passing the vectors as a lambda argument computes them once instead of once per step.
    return get(transform(array(vectors), transpose), 0)


def json_records() -> Column:
    """Serialize a block's records to JSON: ``date``, then the named fields in catalog order."""

    def serialize(interval: str) -> Column:
        vectors = (
            field_vector(interval, name).alias(name) for name in FIELDS[interval]
        )
        return to_json_with_nulls(arrays_zip(_record_dates().alias("date"), *vectors))

    return switch_on_interval({interval: serialize(interval) for interval in FIELDS})


def build_weather_responses(matched: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build one JSON line per matched request, with its outcome, ``data`` and ``meta``.

    The schema of ``data`` varies by interval, so it is inserted as pre-serialized JSON. The
    requested fields are echoed in ``meta`` and do not filter ``data``.
    """
    answers = resolve_fields(_with_answer(matched, blocks, json_records(), "data"))
    meta = named_struct(
        latitude=col("latitude"),
        longitude=col("longitude"),
        api_used=col("api_used"),
        interval=col("interval_name"),
        client_requested_fields=col("requested_fields"),
    )
    line = concat(
        rtrim(to_json(struct("request_id", *OUTCOME_COLUMNS)), lit("}")),
        lit(',"data":'),
        coalesce("data", lit("null")),
        lit(',"meta":'),
        to_json_with_nulls(meta),
        lit("}"),
    )
    return answers.select(line.alias("value"))


def estimate_response_bytes(matched: DataFrame, blocks: DataFrame) -> int:
    """Estimate the total ``data`` size of :func:`build_weather_responses` without serializing it."""
    sizes = blocks.filter(is_usable()).select(
        "fetch_id", _estimate_records_bytes().alias("n_bytes")
    )
    fetch_stats = matched.groupBy("fetch_id").count().join(sizes, "fetch_id")
    return fetch_stats.agg(F.sum(col("count") * col("n_bytes"))).first()[0] or 0


def project_fields(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return one row per answered request, requested catalog field and time step."""
    requests_with_fields = requests.filter(is_provided("fields_input"))
    matched = resolve_fields(
        match_requests(
            requests_with_fields, payloads, ["interval_name", "fields_input"]
        )
    )
    field_names = array_intersect("requested_fields", "catalog").alias("names")
    projections = checkpoint(
        matched.select("request_id", "fetch_id", field_names).dropna()
    )

    catalog = catalog_fields(col("interval_name"))
    vectors = transform(catalog, any_field_vector).alias("vectors")
    usable = decode_matched_blocks(projections, payloads).filter(is_usable())
    blocks = usable.select(
        "fetch_id", "interval_name", time_axis().alias("local_ts"), vectors
    )

    def with_vector(name: Column) -> Column:
        position = array_position(catalog, name).cast("int") - 1
        return named_struct(field_name=name, field_value=get("vectors", position))

    answered = salted_lookup_join(projections, blocks, ["fetch_id"])
    return (
        answered.select(
            "request_id", "local_ts", inline(transform("names", with_vector))
        )
        .select(
            "request_id", "field_name", inline(arrays_zip("local_ts", "field_value"))
        )
        .select("request_id", "local_ts", "field_name", "field_value")
    )
