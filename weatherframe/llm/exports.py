"""Export jobs that return processed data, as opposed to the reports produced by ``jobs``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from weatherframe.llm.chat import BLOCK_TURNS, format_chats
from weatherframe.llm.packing import assemble_sequences, pack_documents
from weatherframe.llm.secret_scan import find_secrets, redact_secrets
from weatherframe.llm.substring_dedup import remove_repeated_passages
from weatherframe.llm.tables import (
    END_ID,
    RELATED_GROUP_COLUMNS,
    default_tokenizer_file,
    read_corpus_table,
)


def export_redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents with every secret replaced by a placeholder."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _to_documents_schema(redact_secrets(find_secrets(documents)), documents)


def export_documents_without_repeats(
    spark: SparkSession, data_dir: str, window_words: int = 50
) -> DataFrame:
    """Export the documents, removing passages that already appear in an earlier document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _to_documents_schema(
        remove_repeated_passages(documents, window_words), documents
    )


def export_formatted_chats(
    spark: SparkSession, data_dir: str, block_turns: int = BLOCK_TURNS
) -> DataFrame:
    """Export conversations as formatted text with loss masks, splitting long ones into parts."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_chats(turns, block_turns=block_turns)


def export_training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    sequence_tokens: int = 4096,
) -> DataFrame:
    """Export the documents as packed sequences of token ids, one row per sequence."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file or default_tokenizer_file()
    packed = pack_documents(
        documents,
        tokenizer_path,
        end_id,
        sequence_tokens,
        related_by=RELATED_GROUP_COLUMNS,
    )
    return assemble_sequences(packed)


def _to_documents_schema(transformed: DataFrame, documents: DataFrame) -> DataFrame:
    return transformed.withColumn("n_chars", length("text").cast("long")).select(
        *documents.columns
    )
