"""Jobs that parse raw provider payloads into typed tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weatherframe.catalog import INTERVALS, VARIABLES
from weatherframe.operators import series
from weatherframe.operators.blocks import (
    block_summaries,
    decode_blocks,
    get_quarantined_payloads,
)
from weatherframe.operators.nearest_search import LOCATION_COLUMNS
from weatherframe.operators.upserts import split_by_arrival_time, merge_hourly_payloads
from weatherframe.sources.tables import read_table
from weatherframe.storage.scratch import cached
from weatherframe.storage.snapshots import Output


def _decode_and_write(
    payloads: DataFrame,
    intervals: tuple[str, ...],
    transform: Callable[[DataFrame], DataFrame],
    output: Output,
    table: str,
) -> DataFrame:
    """Decode payloads once and write both the output table and ``<table>_quarantine``."""
    with cached(decode_blocks(payloads, intervals)) as blocks:
        output.table(f"{table}_quarantine").replace(get_quarantined_payloads(blocks))
        return output.table(table).replace(transform(blocks)).read()


def _expand_interval(
    spark: SparkSession, data_dir: str, output_dir: str | None, interval: str
) -> DataFrame:
    return _decode_and_write(
        read_table(spark, data_dir, "weather_payloads"),
        (interval,),
        lambda blocks: series.expand_series(blocks, interval),
        Output(spark, output_dir),
        f"{interval}_series",
    )


def decode_weather_blocks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each raw payload, derive its time axis, and quarantine invalid payloads.

    Returns one row per fetch with a payload. The validation status is ``unreadable``, ``no_block``,
    ``bad_axis``, ``few_variables``, ``bad_length`` or ``ok``. Writes ``blocks`` and
    ``blocks_quarantine``.
    """
    payloads = read_table(spark, data_dir, "weather_payloads")
    return _decode_and_write(
        payloads, INTERVALS, block_summaries, Output(spark, output_dir), "blocks"
    )


def expand_hourly_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode hourly payloads into the ``hourly_series`` table, one row per time step.

    Each row contains its source fetch, local time and the 42 hourly fields. Overlapping fetches
    are not deduplicated. Invalid payloads are written to ``hourly_series_quarantine``.
    """
    return _expand_interval(spark, data_dir, output_dir, "hourly")


def expand_daily_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode daily payloads into the ``daily_series`` table, one row per time step.

    Each row contains its source fetch, local time and the 22 daily fields, with sunset and sunrise
    as epoch seconds. Invalid payloads are written to ``daily_series_quarantine``.
    """
    return _expand_interval(spark, data_dir, output_dir, "daily")


def expand_quarter_hour_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode 15-minute payloads into the ``minutely_15_series`` table, one row per time step.

    Each row contains its source fetch, local time and the 32 fields for this interval. Invalid
    payloads are written to ``minutely_15_series_quarantine``.
    """
    return _expand_interval(spark, data_dir, output_dir, "minutely_15")


def extract_current_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten current-conditions payloads into the ``snapshots`` table, one row per payload.

    Each row contains its source fetch, local time and the 15 current fields. Invalid payloads are
    written to ``snapshots_quarantine``.
    """
    payloads = read_table(spark, data_dir, "weather_payloads")
    output = Output(spark, output_dir)
    return _decode_and_write(
        payloads, ("current",), series.current_snapshots, output, "snapshots"
    )


def merge_latest_hourly_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert overlapping hourly fetches into one series per location, keeping the latest values.

    Returns one row per exact location and time from forecast and archive calls. ``n_versions``
    counts the fetches that contained that key.

    Updates ``latest_hourly_values`` and the ``merged_fetches`` ledger one batch at a time.
    """
    output = Output(spark, output_dir)
    latest_table = output.table(
        "latest_hourly_values", "local_date", key=[*LOCATION_COLUMNS, "local_ts"]
    )
    ledger_table = output.table("merged_fetches", partition_by="series_version")
    payloads = read_table(spark, data_dir, "weather_payloads")
    for batch in split_by_arrival_time(payloads, "fetched_at", n_batches):
        merge_hourly_payloads(latest_table, ledger_table, batch)
    merged = latest_table.read()
    return merged.select(
        *LOCATION_COLUMNS, "local_ts", "fetch_id", "endpoint", "n_versions", *VARIABLES
    )


def quarter_hour_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each 15-minute series to hourly values, including solar energy received.

    Returns one row per fetch and clock hour, including incomplete hours, with mean temperature,
    total precipitation and sunshine, maximum gust, and radiation in Wh/m².
    """
    return series.resample_to_hours(read_table(spark, data_dir, "weather_payloads"))
