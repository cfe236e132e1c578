"""DataFrame helpers shared by the corpus processing steps."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sha2,
    xxhash64,
    zeroifnull,
)

from weatherframe.llm.arrays import iter_text_chunks
from weatherframe.operators.frames import with_column_evaluated_once
from weatherframe.operators.keyed import broadcast_if_small, lookup_join
from weatherframe.storage.scratch import checkpoint, new_scratch_dir

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_ROWS_PER_HASH = 256

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default is 64 MB. Each task holds several copies of a batch off-heap, where executor
    memory is tightest, and these steps process smaller chunks anyway.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "4m")


def text_bytes() -> Column:
    """Return the byte length of ``text`` plus one separator, so empty texts have a nonzero size."""
    return zeroifnull(octet_length("text")).cast("long") + 1


def sanitize_utf8_text() -> Column:
    """Replace invalid UTF-8 bytes in ``text`` with the Unicode replacement character."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def with_partition_hash(df: DataFrame) -> DataFrame:
    """Add ``draw``, a stable, uniformly distributed hash for partitioning documents across tasks.

    Rows with the same ``doc_id`` (including null) share a hash, unless the id has more than
    ``MAX_ROWS_PER_HASH`` rows. For such skewed ids, each row gets its own hash and ``spread_as``
    identifies its document: the id, or a digest of ``text`` if the id is null. ``spread_as`` is
    null for all other rows.
    """
    doc_id = col("doc_id").cast("long")
    hashed = df.withColumns(
        {"draw": xxhash64(doc_id), "spread_as": lit(None).cast("string")}
    )
    key_counts = hashed.groupBy("draw").count()
    skewed_keys = measured(
        key_counts.filter(col("count") > MAX_ROWS_PER_HASH).select("draw")
    )
    if skewed_keys.isEmpty():
        return hashed

    # Duplicate rows differ only by position. Checkpoint the hashes so they are stable on retry.
    document_key = coalesce(doc_id.cast("string"), sha2("text", 256))
    salt_columns = {
        "draw": xxhash64(monotonically_increasing_id()),
        "spread_as": document_key,
    }
    salted = checkpoint(
        lookup_join(hashed, skewed_keys, ["draw"], "left_semi").withColumns(
            salt_columns
        )
    )
    return lookup_join(hashed, skewed_keys, ["draw"], "left_anti").unionByName(salted)


def with_text_udf_column(
    df: DataFrame, name: str, func: Callable[[pa.Array], pa.Array], result_type: str
) -> DataFrame:
    """Add a column, evaluated once, by applying ``func`` to small chunks of whole ``text`` values."""

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_text_chunks(texts)])

    configure_arrow_batch_size(df.sparkSession)
    return with_column_evaluated_once(
        df, name, apply_in_chunks(col("text").cast("string"))
    )


def sample_by_id(df: DataFrame, id_column: str, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the smallest id hashes.

    Pre-filters by hash, since otherwise every task would send that many rows to a single task.
    """
    fraction = min(1, (2 * sample_size + 100) / max(df.count(), 1))
    id_hash = xxhash64(id_column)
    return (
        df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(sample_size)
    )


def stored(df: DataFrame) -> DataFrame:
    """Eagerly materialize the DataFrame as Parquet on shared storage to survive executor loss."""
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def measured(df: DataFrame) -> DataFrame:
    """Prepare a narrow DataFrame for a corpus join: broadcast it if small, otherwise shuffle."""
    return broadcast_if_small(df, MAX_BROADCAST_BYTES)
