"""Jobs that run the corpus processing steps on full tables and return easily compared reports.

Reports contain digests of texts and token ids. The underlying steps return the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from weatherframe.llm.decontamination import find_benchmark_passages
from weatherframe.llm.jaccard_join import similarity_classes
from weatherframe.llm.line_dedup import remove_repeated_lines
from weatherframe.llm.packing import pack_documents
from weatherframe.llm.pivot_search import build_pivot_index, quantize, search_top_k
from weatherframe.llm.quality import score_quality, train_quality_model
from weatherframe.llm.secret_scan import BASE_RULES, find_secrets
from weatherframe.llm.substring_dedup import remove_repeated_passages
from weatherframe.llm.tables import (
    BOILERPLATE_DOCUMENTS,
    END_ID,
    RELATED_GROUP_COLUMNS,
    default_tokenizer_file,
    is_held_out,
    read_corpus_table,
    training_labels,
)
from weatherframe.llm.url_filter import filter_urls
from weatherframe.operators.frames import literal_dataframe

# Default URL filter rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model, excluding held-out labels, and score every document."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(documents, training_labels(spark, data_dir))
    predicted = (col("score") >= 0.5).cast("int")
    return score_quality(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def pack_training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece with a checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_file or default_tokenizer_file()
    pieces = pack_documents(
        documents, tokenizer_path, END_ID, related_by=RELATED_GROUP_COLUMNS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def scan_for_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, using 13-word windows."""
    documents = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def judge_page_urls(
    spark: SparkSession, data_dir: str, rules_path: str | None = None
) -> DataFrame:
    """Allow or block each page by URL, using a Parquet rules table if given, else ``URL_RULES``."""
    if rules_path:
        rules = spark.read.parquet(rules_path)
    else:
        records = (dict(zip(("host", "path", "verdict"), rule)) for rule in URL_RULES)
        rules = literal_dataframe(
            spark, records, "host string, path string, verdict string"
        )
    verdicts = filter_urls(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def search_similar_embeddings(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Run an exact top-k inner product search, using every hundredth embedding as a query."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return search_top_k(build_pivot_index(vectors), queries, k)


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows that already occur in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", _kept_text_sha256(normalized_text)
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop every occurrence of lines that appear in ten or more documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    deduplicated = remove_repeated_lines(
        documents, BOILERPLATE_DOCUMENTS, keep_first=False
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _kept_text_sha256(col("text"))
    )


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return similarity_classes(read_corpus_table(spark, data_dir, "documents"))


def _kept_text_sha256(text: Column) -> Column:
    return sha2(coalesce(text, lit("")), 256).alias("kept_sha256")
