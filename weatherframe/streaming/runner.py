"""Read the input tables as streams and run streaming jobs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, unix_seconds, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from weatherframe.functions import clock
from weatherframe.operators.requests import TIME_ZONE
from weatherframe.sources.tables import SCHEMAS, read_parquet, table_path
from weatherframe.storage.folders import Folder
from weatherframe.storage.scratch import cached
from weatherframe.storage.snapshots import Output

BatchHandler = Callable[[DataFrame, int], None]

MAX_BATCH_BYTES = 32 * 2**30

# The arrival timestamp column of each table.
_ARRIVAL_TIME_COLUMNS = {
    "hourly_readings": "landed_at",
    "prediction_files": "delivered_at",
    "prediction_requests": "received_at",
    "weather_payloads": "fetched_at",
    "weather_requests": "received_at",
}


def _stage_new_rows(
    source: Folder, table_name: str, output: Output, n_files: int
) -> str:
    """Stage a single-file table's new rows in a directory, range-partitioned by arrival time."""
    staging_dir = Folder(output.spark, output.path(f"inbox/{table_name}"))
    fingerprint = source.stamp()
    if not staging_dir.has(fingerprint):
        df = read_parquet(output.spark, source.path, table_name)
        n_files = max(n_files, df.rdd.getNumPartitions())
        if staged_paths := [
            f"{staging_dir.path}/{name}" for name in staging_dir.names()
        ]:
            df = df.exceptAll(
                output.spark.read.schema(df.schema).parquet(*staged_paths)
            )
        staging_dir.create_parquet(
            fingerprint,
            df.repartitionByRange(n_files, _ARRIVAL_TIME_COLUMNS[table_name]),
        )
    return staging_dir.path


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    output: Output,
    n_batches: int,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream an input table in about ``n_batches`` batches, or more to fit ``max_batch_bytes``.

    A directory is streamed in place, so later runs pick up newly added files. A single-file table
    cannot be streamed directly. Whenever a run detects that the file has changed, its new rows are
    copied to a staging directory under the output.
    """
    source = Folder(spark, table_path(data_dir, table_name))
    path = (
        _stage_new_rows(source, table_name, output, n_batches)
        if source.is_file()
        else source.path
    )
    bytes_per_batch = (
        math.ceil(Folder(spark, path).n_bytes() / n_batches) or max_batch_bytes
    )
    reader = spark.readStream.option(
        "maxBytesPerTrigger", min(bytes_per_batch, max_batch_bytes)
    )
    return reader.schema(SCHEMAS[table_name]).parquet(
        path, recursiveFileLookup=path != source.path
    )


def stream_csv_inbox(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Stream the CSV files that arrive under ``inbox_dir`` as ``prediction_files`` rows."""
    files = spark.readStream.text(
        inbox_dir, wholetext=True, pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    modified_at_utc = clock.from_seconds(unix_seconds(modified_at))
    return files.select(
        xxhash64(path).alias("file_id"),
        path.alias("file_path"),
        convert_timezone(lit("UTC"), lit(TIME_ZONE), modified_at_utc).alias(
            "delivered_at"
        ),
        col("value").alias("csv_text"),
    )


def computed_once(process: BatchHandler) -> BatchHandler:
    """Cache each batch for a handler that reuses it. Useful when the batch is more than a scan."""

    def process_cached(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process(batch_df, batch_id)

    return process_cached


def build_foreach_batch_writer(
    stream: DataFrame, output: Output, name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that calls ``handler`` and checkpoints under ``output``."""
    writer = stream.writeStream.option(
        "checkpointLocation", output.path(f"_progress/{name}")
    )
    return writer.foreachBatch(handler)


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
