"""Checkpointing and caching of intermediate data, tolerant of executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder instead.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="weatherframe-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path for a new scratch directory on shared storage."""
    return f"{get_shared_root(spark)}/weatherframe-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but with compression, column pruning and bounded split sizes."""
    spark = rows.sparkSession
    path = new_scratch_dir(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame across actions. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
