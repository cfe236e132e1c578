"""Helpers for building small test corpora and validating packed sequences."""

import random
from collections import defaultdict
from functools import cache
from zlib import crc32

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.helpers import create_df, read_table_rows
from weatherframe.llm.tables import END_ID, default_tokenizer_file

# Output and intermediate column names used by the transforms, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    score secrets host path rule verdict n_words n_removed n_lines n_dropped class_id n_links row
    block shard order original found text_hash signature digest pivot cell floor place start offset
    key conversation turns state features _route a.b
""".split()


def with_conflicting_columns(df):
    extra_columns = (
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns)


def create_documents_df(spark, texts):
    """Create a documents DataFrame from a dict or a list of ``(doc_id, text)`` pairs."""
    rows = list(texts.items() if isinstance(texts, dict) else texts)
    return create_df(spark, "doc_id bigint, text string", rows)


def create_url_rules_df(spark, rules):
    return create_df(spark, "host string, path string, verdict string", rules)


def read_document_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def generate_text(seed, n_words, n_distinct=5000):
    """Generate synthetic text that is deterministic for a given seed."""
    return " ".join(
        f"w{n}" for n in random.Random(seed).choices(range(n_distinct), k=n_words)
    )


@cache
def tokenizer(path=None):
    return Tokenizer.from_file(path or default_tokenizer_file())


def encode_token_ids(text, path=None):
    return [*tokenizer(path).encode(text or "", add_special_tokens=False).ids, END_ID]


def assert_valid_packing(chunks, texts, sequence_tokens):
    """Assert that every token is in exactly one chunk and that sequences have no gaps.

    Returns the length of each sequence in tokens.
    """
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for chunk in chunks:
        by_document[chunk["doc_id"]].append(chunk)
        by_sequence[chunk["sequence_id"]].append(chunk)
    assert by_document.keys() == texts.keys()
    for doc_id, doc_chunks in by_document.items():
        token_ids = np.array(encode_token_ids(texts[doc_id]), "<u4")
        assert _assert_contiguous(doc_chunks, "start") == len(token_ids)
        for chunk in doc_chunks:
            assert chunk["doc_tokens"] == len(token_ids)
            assert chunk["ids_crc32"] == crc32(
                token_ids[chunk["start"] :][: chunk["length"]].tobytes()
            )
    lengths = [
        _assert_contiguous(sequence_chunks, "offset")
        for sequence_chunks in by_sequence.values()
    ]
    assert max(lengths) <= sequence_tokens
    return lengths


def _assert_contiguous(chunks, position_column):
    end = 0
    for chunk in sorted(chunks, key=lambda chunk: chunk[position_column]):
        assert chunk[position_column] == end and chunk["length"] > 0
        end += chunk["length"]
    return end
