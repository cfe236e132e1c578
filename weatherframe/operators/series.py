"""Explode the column vectors of decoded blocks into timestamped rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    sequence,
    size,
    struct,
    to_date,
    transform,
    when,
)

from weatherframe.catalog import FIELDS, SUN_TIME_FIELDS, VARIABLES
from weatherframe.functions import clock
from weatherframe.operators.blocks import decode_blocks, deduplicate_fetches, is_usable
from weatherframe.operators.frames import get_shuffle_partitions
from weatherframe.operators.nearest_search import LOCATION_COLUMNS

CHUNK_STEPS = 2**16


def time_axis() -> Column:
    """Return the local timestamps of a usable block's steps (start inclusive, end exclusive)."""
    start = col("first_s")
    step = col("step_s")
    n_steps = col("n_steps")
    seconds = sequence(start, start + greatest(n_steps - 1, lit(0)) * step, step)
    return transform(F.slice(seconds, 1, n_steps.cast("int")), clock.from_seconds)


def field_vector(interval: str, name: str) -> Column:
    """Return a field's value array, looked up by catalog position, or an empty array if absent."""
    variable = get("variables", FIELDS[interval].index(name))
    if interval == "current":
        return array(variable["value"])
    return coalesce(variable["longs" if name in SUN_TIME_FIELDS else "floats"], array())


def any_field_vector(name: Column, position: Column) -> Column:
    """Like :func:`field_vector`, but select the field per row and always return doubles."""
    variable = get("variables", position)
    vector = (
        when(col("interval_name") == "current", array(variable["value"]))
        .when(name.isin(*SUN_TIME_FIELDS), variable["longs"].cast("array<double>"))
        .otherwise(variable["floats"])
    )
    return coalesce(vector, array())


def _split_into_chunks(
    blocks: DataFrame, fields: Sequence[str], chunk_steps: int
) -> DataFrame:
    """Split oversized blocks into chunks and repartition them. Other blocks are not shuffled."""
    n_steps = col("n_steps")
    offset = col("_skipped")

    def slice_vector(vector: Column) -> Column:
        return F.slice(vector, least(offset, size(vector)).cast("int") + 1, chunk_steps)

    chunk_columns = {
        "first_s": col("first_s") + offset * col("step_s"),
        "n_steps": least(n_steps - offset, lit(chunk_steps)),
        "_vectors": struct(
            *(slice_vector(col("_vectors")[name]).alias(name) for name in fields)
        ),
    }
    chunks = (
        blocks.filter(n_steps > chunk_steps)
        .withColumn(
            "_skipped", explode(sequence(lit(0), n_steps - 1, lit(chunk_steps)))
        )
        .withColumns(chunk_columns)
        .repartition(get_shuffle_partitions(blocks), "fetch_id", "_skipped")
    )
    return blocks.filter(n_steps <= chunk_steps).union(chunks.drop("_skipped"))


def expand_series(
    blocks: DataFrame,
    interval: str,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] = LOCATION_COLUMNS,
    chunk_steps: int = CHUNK_STEPS,
) -> DataFrame:
    """Explode an interval's usable blocks into one row per step, with a typed column per field.

    ``fields`` defaults to all catalog fields, and ``keep`` lists block columns to pass through.
    Fetches are deduplicated before exploding, so the exploded rows are never shuffled. Blocks
    longer than ``chunk_steps`` are split across multiple tasks.
    """
    fields = FIELDS[interval] if fields is None else fields
    vectors = blocks.filter(is_usable() & (col("interval_name") == interval)).select(
        *dict.fromkeys(["fetch_id", *keep, "first_s", "step_s", "n_steps"]),
        struct(*(field_vector(interval, name).alias(name) for name in fields)).alias(
            "_vectors"
        ),
    )
    steps = arrays_zip(
        time_axis().alias("local_ts"),
        *(col("_vectors")[name].alias(name) for name in fields),
    )
    chunks = _split_into_chunks(deduplicate_fetches(vectors), fields, chunk_steps)
    zipped = chunks.select("fetch_id", *keep, steps.alias("_steps"))
    local_date = to_date("local_ts").alias("local_date")
    exploded = zipped.select("fetch_id", *keep, inline_outer("_steps"))
    return exploded.filter(col("local_ts").isNotNull()).select(
        "fetch_id", "local_ts", local_date, *keep, *fields
    )


def current_snapshots(
    blocks: DataFrame,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] = LOCATION_COLUMNS,
) -> DataFrame:
    """Return one row per usable ``current`` block, with its local time as ``date_text``."""
    snapshots = expand_series(blocks, "current", fields, keep)
    date_text = clock.format_timestamp(col("local_ts"))
    return snapshots.withColumnRenamed("local_date", "date_text").withColumn(
        "date_text", date_text
    )


def hourly_versions(payloads: DataFrame) -> DataFrame:
    """Return one version of the predicted variables per fetch, location and hour."""
    weather_payloads = payloads.filter(col("endpoint").isin("forecast", "archive"))
    blocks = decode_blocks(weather_payloads, ["hourly"])
    steps = expand_series(
        blocks, "hourly", VARIABLES, [*LOCATION_COLUMNS, "fetched_at", "endpoint"]
    )
    return steps.withColumn("n_versions", lit(1).cast("long"))


def newest_versions(versions: DataFrame) -> DataFrame:
    """Keep the latest fetched row per location and hour, summing ``n_versions``."""
    latest = F.max(struct("fetched_at", "fetch_id", "endpoint", *VARIABLES)).alias(
        "winner"
    )
    aggregated = versions.groupBy(*LOCATION_COLUMNS, "local_ts", "local_date").agg(
        latest, F.sum("n_versions").alias("n_versions")
    )
    return aggregated.select("*", "winner.*").drop("winner")


def resample_to_hours(payloads: DataFrame) -> DataFrame:
    """Resample each 15-minute fetch to hourly rows, converting radiation to energy in Wh/m^2."""
    sum_fields = ("precipitation", "sunshine_duration")
    fields = ("temperature_2m", *sum_fields, "wind_gusts_10m", "shortwave_radiation")
    blocks = decode_blocks(payloads, ["minutely_15"])
    steps = expand_series(blocks, "minutely_15", fields, keep=["step_s"])
    hour_start = clock.from_epoch_hour(clock.to_epoch_hour(col("local_ts")))
    return steps.groupBy("fetch_id", hour_start.alias("hour_start")).agg(
        count("*").cast("int").alias("n_steps"),
        avg("temperature_2m").alias("temperature_2m"),
        *(F.sum(name).alias(name) for name in sum_fields),
        F.max("wind_gusts_10m").alias("wind_gusts_10m"),
        F.sum(
            col("shortwave_radiation") * col("step_s") / clock.SECONDS_PER_HOUR
        ).alias("solar_wh_m2"),
    )
