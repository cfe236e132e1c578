"""Decode and validate provider payloads.

A payload is a JSON object with ``utc_offset_s`` and one block, keyed by interval name. The block
holds a time axis and unnamed ``variables`` in catalog order. Time series variables hold an array
of ``floats`` (``longs`` for sun times); current-conditions variables hold a single ``value``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    coalesce,
    col,
    exists,
    get,
    isnull,
    size,
    transform,
    try_add,
    when,
    zeroifnull,
)

from weatherframe.catalog import INTERVALS, SUN_TIME_FIELDS
from weatherframe.functions import clock
from weatherframe.functions.json_text import (
    unwrap_envelope,
    envelope_schema,
    parse_in_envelope,
)
from weatherframe.operators.frames import named_struct, with_column_evaluated_once
from weatherframe.operators.requests import catalog_fields

_BLOCK_SCHEMA = (
    "struct<start_s:bigint,end_s:bigint,step_s:bigint,"
    "variables:array<struct<value:double,floats:array<double>,longs:array<bigint>>>>"
)


def _payload_schema_fields(block_name: str) -> str:
    return f"utc_offset_s:bigint,{block_name}:{_BLOCK_SCHEMA}"


def switch_on_interval(branches: dict[str, Column]) -> Column:
    """Select the expression matching each row's ``interval_name``, evaluating only that branch."""
    return coalesce(
        *(when(col("interval_name") == name, branches[name]) for name in branches)
    )


def _time_axis(block: Column, utc_offset: Column) -> Column:
    """Build a block's time axis; ``n_steps`` is null if it lacks an end or step, or is out of range."""
    is_series = col("interval_name") != "current"
    step = when(is_series, block["step_s"]).otherwise(1)
    local_start = try_add(block["start_s"], utc_offset)
    # Cast to decimal so the difference of any two longs is exact and cannot overflow.
    span = when(
        is_series, block["end_s"].cast("decimal(20)") - block["start_s"]
    ).otherwise(1)
    last_step_offset = span - 1 - (span - 1) % step
    n_steps = when(span <= 0, 0).when(
        local_start + last_step_offset <= clock.MAX_EPOCH_SECONDS,
        call_function("div", last_step_offset, step) + 1,
    )
    has_valid_start_and_step = (step > 0) & local_start.between(
        clock.MIN_EPOCH_SECONDS, clock.MAX_EPOCH_SECONDS
    )
    return named_struct(
        start_s=block["start_s"],
        first_s=local_start,
        step_s=step,
        n_steps=when(has_valid_start_and_step, n_steps),
    )


def _validate_block(document: Column, axis: Column, lengths: Column) -> Column:
    block = document["block"]
    n_steps = axis["n_steps"]
    return (
        when(document.isNull(), "unreadable")
        .when(block["start_s"].isNull() | document["utc_offset_s"].isNull(), "no_block")
        .when(n_steps.isNull(), "bad_axis")
        .when(
            zeroifnull(array_size(block["variables"])) < size(lengths), "few_variables"
        )
        .when(exists(lengths, lambda length: length != n_steps), "bad_length")
        .otherwise("ok")
    )


def _vector_lengths(variables: Column) -> Column:
    """Return the number of values in each catalog field's variable, or null if absent."""

    def get_length(field_name: Column, index: Column) -> Column:
        variable = get(variables, index)
        return (
            when(
                col("interval_name") == "current",
                when(variable["value"].isNotNull(), 1),
            )
            .when(field_name.isin(*SUN_TIME_FIELDS), array_size(variable["longs"]))
            .otherwise(array_size(variable["floats"]))
        )

    return transform(catalog_fields(col("interval_name")), get_length)


def decode_blocks(
    payloads: DataFrame, intervals: Sequence[str] = INTERVALS
) -> DataFrame:
    """Parse each non-null payload of the given intervals once and add the decoded columns.

    ``verdict`` is the first match among ``unreadable``, ``no_block``, ``bad_axis``,
    ``few_variables``, ``bad_length`` and ``ok``. For an ``ok`` block, the time steps start at
    ``start_s`` in UTC (``first_s`` in local time) and are ``step_s`` apart. ``n_steps`` is the
    step count, ``variables`` holds the values, and ``n_absent`` counts the fields with no values.
    A time axis may have any length, but must stay within the years 0001 to 9999.
    """
    responses = payloads.filter(
        col("payload").isNotNull() & col("interval_name").isin(*intervals)
    )
    common_schema = envelope_schema(_payload_schema_fields("block"))
    envelope = switch_on_interval(
        {
            name: parse_in_envelope(col("payload"), _payload_schema_fields(name)).cast(
                common_schema
            )
            for name in intervals
        }
    )
    parsed = responses.withColumn("_envelope", envelope)
    parsed = with_column_evaluated_once(
        parsed, "_document", unwrap_envelope(col("_envelope"))
    )
    document = col("_document")
    lengths = col("_lengths")
    variables = document["block"]["variables"]
    axis = _time_axis(document["block"], document["utc_offset_s"])
    with_dimensions = parsed.withColumns(
        {"_axis": axis, "_lengths": _vector_lengths(variables)}
    )
    verdict = _validate_block(document, col("_axis"), lengths)
    return with_column_evaluated_once(with_dimensions, "verdict", verdict).select(
        *payloads.columns,
        "verdict",
        *(f"_axis.{name}" for name in ("start_s", "first_s", "step_s", "n_steps")),
        size(F.filter(lengths, isnull)).alias("n_absent"),
        variables.alias("variables"),
    )


def is_usable() -> Column:
    """Return whether a decoded block passed validation."""
    return col("verdict") == "ok"


def deduplicate_fetches(df: DataFrame) -> DataFrame:
    """Deduplicate by ``fetch_id``. This shuffles, so select only the required columns first."""
    return df.dropDuplicates(["fetch_id"])


def get_quarantined_payloads(blocks: DataFrame) -> DataFrame:
    """Return the payloads that failed validation with their verdicts, one row per fetch."""
    invalid = blocks.filter(~is_usable()).select(
        "fetch_id", "interval_name", "verdict", "payload"
    )
    return deduplicate_fetches(invalid)


def block_summaries(blocks: DataFrame) -> DataFrame:
    """Return one summary row per fetch with its verdict and, if valid, its block metadata."""
    summaries = blocks.select(
        "fetch_id",
        "interval_name",
        "verdict",
        when(is_usable(), col("n_steps")).alias("n_steps"),
        clock.from_seconds(when(is_usable(), col("first_s"))).alias("start_local"),
        when(is_usable(), col("n_absent")).alias("n_absent"),
    )
    return deduplicate_fetches(summaries)
