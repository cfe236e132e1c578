"""Data skew tests: synthetic rows with a hot or null ID are distributed and results stay correct."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, size, spark_partition_id

from tests.helpers import create_df
from tests.llm.helpers import create_documents_df, generate_text, encode_token_ids
from weatherframe.llm.blocks import DocumentBlocks
from weatherframe.llm.decontamination import find_benchmark_passages
from weatherframe.llm.line_dedup import remove_repeated_lines
from weatherframe.llm.packing import pack_documents
from weatherframe.llm.substring_dedup import remove_repeated_passages
from weatherframe.llm.tables import END_ID, SCHEMAS, default_tokenizer_file

DUPLICATE_TEXT = generate_text(0, 20)
DISTINCT_DOCUMENTS = [(n, generate_text(n, 20)) for n in range(10, 810)]


@pytest.mark.parametrize("doc_id", [5, None])
def test_duplicate_rows_are_distributed_across_blocks(spark, doc_id):
    blocks = DocumentBlocks(
        create_documents_df(
            spark, [(doc_id, DUPLICATE_TEXT)] * 400 + DISTINCT_DOCUMENTS
        ),
        5000,
        lit(1),
    )
    block_sizes_df = blocks.apply(lambda block: pa.table({"n": [len(block)]}), "n long")
    total_rows, max_block_rows = block_sizes_df.agg(F.sum("n"), F.max("n")).first()
    assert total_rows == 1200 and max_block_rows < 100


def test_line_dedup_counts_hot_key_rows_as_one_document(spark):
    rows = [(5, "own\ntwice\nthrice")] * 300 + [(None, "twice\nthrice\nlast")] * 300
    rows += [(None, "last"), (None, "LAST"), (7, "thrice\nx")]
    result_df = remove_repeated_lines(
        create_documents_df(spark, rows), 3, block_bytes=500
    )
    assert Counter(result_df.select("doc_id", "text").collect()) == {
        (5, "own\ntwice\nthrice"): 300,
        (None, "twice\nlast"): 300,
        (None, "last"): 1,
        (None, "LAST"): 1,
        (7, "x"): 1,
    }


def test_substring_dedup_ignores_matches_between_hot_key_rows(spark):
    rows = [(5, "a b c d")] * 300 + [(1, "b c d"), (7, "a b c x")]
    result_df = remove_repeated_passages(
        create_documents_df(spark, rows), 3, block_bytes=200
    )
    row_counts = Counter(result_df.select("doc_id", "text").collect())
    assert row_counts == {(1, "b c d"): 1, (5, "a "): 300, (7, "x"): 1}


def test_all_hot_key_rows_are_packed_across_multiple_partitions(spark):
    corpus_df = create_documents_df(
        spark, [(5, DUPLICATE_TEXT)] * 400 + DISTINCT_DOCUMENTS
    )
    chunks_df = pack_documents(
        corpus_df, default_tokenizer_file(), END_ID, shard_bytes=40_000
    )
    hot_key_df = chunks_df.withColumn("task", spark_partition_id()).filter("doc_id = 5")
    n_tokens, n_partitions = hot_key_df.agg(
        F.sum("length"), count_distinct("task")
    ).first()
    assert n_tokens == 400 * len(encode_token_ids(DUPLICATE_TEXT)) and n_partitions > 1


def test_hot_key_duplicates_produce_one_contamination_report_row(spark):
    corpus_df = create_documents_df(
        spark, [(5, DUPLICATE_TEXT)] * 400 + DISTINCT_DOCUMENTS[:1]
    )
    benchmark_df = create_df(spark, SCHEMAS["benchmark"], [(1, DUPLICATE_TEXT)])
    report_df = find_benchmark_passages(
        corpus_df, benchmark_df, part_bytes=5000, max_broadcast_parts=0
    )
    actual = report_df.select("doc_id", "n_hit", size("passages")).collect()
    assert sorted(actual) == [(5, 20, 1), (10, 0, 0)]
