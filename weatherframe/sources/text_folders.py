"""Read directories of text files, and write a DataFrame as one text file per row."""

import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, regexp_replace

from weatherframe.operators.frames import literal_dataframe, get_shuffle_partitions
from weatherframe.storage.folders import Folder
from weatherframe.storage.scratch import new_scratch_dir

_NUM_SUBFOLDERS = 16
# Written by the driver. A task that cannot see it does not share the driver's file system.
_MARKER_FILE = "_shared"


def _write_to_mount(folder: str, file_name: str, texts: Iterator[Row]) -> None:
    if not Path(folder, _MARKER_FILE).exists():
        raise RuntimeError(
            f"{folder} is not shared with this executor; see spark.checkpoint.dir."
        )
    for row_id, text in texts:
        target_path = Path(
            folder, str(row_id % _NUM_SUBFOLDERS), file_name.format(row_id)
        )
        target_path.parent.mkdir(parents=True, exist_ok=True)
        # A retried task rewrites the same file, so write atomically via a temporary file.
        temp_path = target_path.with_name(f".{uuid.uuid4().hex}")
        temp_path.write_bytes((text or "").encode() + b"\n")
        temp_path.replace(target_path)


def write_text_files(
    texts: DataFrame, id_column: str, text_column: str, extension: str
) -> str:
    """Write one text file per row to a new scratch directory and return its path.

    The executors write the files, each with ``<id_column>=<id>`` in its path and a trailing
    newline. Spark's writer needs a directory per file, so it is bypassed on mounted file systems.
    The job fails if an executor does not share the mount, since its files would never be read.
    """
    folder = Folder(texts.sparkSession, new_scratch_dir(texts.sparkSession))
    # Cost scales with file count rather than data size, so the partitions must not be coalesced.
    repartitioned = texts.select(id_column, text_column).repartition(
        get_shuffle_partitions(texts), id_column
    )
    if mounted_path := folder.mounted_path():
        folder.create_text(_MARKER_FILE, "")
        repartitioned.foreachPartition(
            partial(_write_to_mount, mounted_path, f"{id_column}={{}}.{extension}")
        )
    else:
        repartitioned.write.partitionBy(id_column).text(folder.path)
    return folder.path


def extract_id_from_path(id_column: str) -> Column:
    """Extract the ID that :func:`write_text_files` encoded in ``path``, or null for other files."""
    return regexp_extract("path", rf"/{id_column}=(-?[0-9]+)[./][^/]*\z", 1).try_cast(
        "long"
    )


def read_texts(
    spark: SparkSession, path: str, whole_files: bool, missing_ok: bool
) -> DataFrame:
    """Read a text file, or all files under a directory, by line or as whole files.

    Each row has the file ``path``, the byte offset of its ``split`` and its ``text``. Spark's
    reader skips empty files, so every file also gets one row with null text.
    As usual in Spark, names that start with a dot or an underscore are ignored. The job fails
    if a file is deleted during the read.
    """
    if not Folder(spark, path).exists():
        if not missing_ok:
            raise FileNotFoundError(path)
        return literal_dataframe(spark, [], "path string, split bigint, text string")
    files = spark.read.text(
        path, wholetext=whole_files, lineSep="\n", recursiveFileLookup=True
    )
    texts = files.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("text"),
    )
    return texts.union(_list_input_files(files).select("path", lit(0), lit(None)))


def _list_input_files(files: DataFrame) -> DataFrame:
    """Return a scan's input file paths, normalized to match ``_metadata.file_path``."""
    spark = files.sparkSession
    input_files = spark._jvm.scala.collection.mutable.ArraySeq.make(
        files._jdf.inputFiles()
    ).toList()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths = DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    )
    return paths.select(regexp_replace("value", "^([^:/]+):///", "$1:/").alias("path"))
