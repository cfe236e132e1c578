"""Corpus table schemas and readers, plus settings shared by the jobs and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from weatherframe.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Minimum number of documents a line must appear in to count as boilerplate.
BOILERPLATE_DOCUMENTS = 10
# End-of-document token id in packed sequences.
END_ID = 2
# Documents with equal values in these columns are the most likely to share vocabulary.
RELATED_GROUP_COLUMNS = ("lang", "source")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate for the deterministic third of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for the training split, excluding held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def default_tokenizer_file() -> str:
    """Return the path of the word BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
