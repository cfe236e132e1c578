"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables. Every stage except
the last preserves its input columns, regardless of their names. Empty input yields empty output.
See each stage's underlying transform for how it handles nulls and duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, struct

from weatherframe.llm.decontamination import drop_contaminated, find_benchmark_passages
from weatherframe.llm.frames import stored
from weatherframe.llm.jaccard_join import deduplicate_by_cluster, similarity_classes
from weatherframe.llm.line_dedup import remove_repeated_lines
from weatherframe.llm.packing import pack_documents
from weatherframe.llm.quality import filter_by_quality, train_quality_model
from weatherframe.llm.tables import (
    BOILERPLATE_DOCUMENTS,
    END_ID,
    RELATED_GROUP_COLUMNS,
    default_tokenizer_file,
    read_corpus_table,
    training_labels,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier and keep documents that score at least 0.5.

    If there are no training labels, all documents are kept.
    """
    return filter_by_quality(
        docs, train_quality_model(docs, training_labels(spark, sf_dir))
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in at least ten documents and recompute ``n_chars``.

    The first occurrence of each line is kept, so one copy of a heavily duplicated document remains
    intact. No rows are dropped, even if their text becomes empty.
    """
    nested_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField("n_chars", length("text").cast("long"))
    deduplicated_df = remove_repeated_lines(
        nested_df, BOILERPLATE_DOCUMENTS, keep_first=True
    )
    return deduplicated_df.select(updated_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates.

    Documents with empty text form a single cluster.
    """
    return deduplicate_by_cluster(docs, similarity_classes(docs, count_links=False))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by benchmark 13-grams."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, find_benchmark_passages(docs, benchmark_df))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 4,096-token sequences.

    Returns one row per document chunk, including its token IDs.
    """
    group_columns = [name for name in RELATED_GROUP_COLUMNS if name in docs.columns]
    chunks_df = pack_documents(
        docs, default_tokenizer_file(), END_ID, related_by=group_columns
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
