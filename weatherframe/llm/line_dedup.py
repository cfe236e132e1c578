"""Cross-document line deduplication, with a pair of Bloom filters as a prefilter."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, replace, when
from xxhash import xxh3_64_intdigest

from weatherframe.llm.arrays import splitmix64
from weatherframe.llm.blocks import DocumentBlocks, get_candidate_mask
from weatherframe.operators.keyed import lookup_join

_CANDIDATE_SCHEMA = (
    "block long, key binary, spread_as string, n_documents long, first_id long"
)


class BloomFilter:
    """A probabilistic set of hashes that allows false positives but no false negatives."""

    def __init__(self, n_keys: int, bits_per_key: int = 12, n_hashes: int = 5) -> None:
        self._bytes = np.zeros(n_keys * bits_per_key // 8 + 1, np.uint8)
        self._salts = np.arange(1, n_hashes + 1, dtype=np.uint64)[:, None] << np.uint64(
            32
        )

    def _bytes_and_masks(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = (
            splitmix64(hashes + self._salts) % np.uint64(8 * len(self._bytes))
        ).view(np.int64)
        return bits >> 3, (1 << (bits & 7)).astype(np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self._bytes, *self._bytes_and_masks(hashes))

    def has(self, hashes: np.ndarray) -> np.ndarray:
        byte_indices, masks = self._bytes_and_masks(hashes)
        return (self._bytes[byte_indices] & masks).all(axis=0)


class DuplicateBloomFilter:
    """Detects likely duplicates with one filter for seen hashes and one for repeated hashes."""

    def __init__(self, n_keys: int) -> None:
        self._once = BloomFilter(n_keys)
        self._twice = BloomFilter(n_keys)

    def add(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        inverse, unique_hashes = pd.factorize(hashes)
        is_repeated = (np.bincount(inverse, counts) > 1) | self._once.has(unique_hashes)
        self._twice.add(unique_hashes[is_repeated])
        self._once.add(unique_hashes)

    def seems_repeated(self, hashes: np.ndarray) -> np.ndarray:
        return self._twice.has(hashes)


def remove_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    block_bytes: int | None = None,
) -> DataFrame:
    """Drop lines that appear in at least ``min_documents`` documents.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A-Z; blank lines are always kept. With ``keep_first``, a line's first occurrence
    in the document with the smallest id is also kept. Returns every row with its deduplicated
    ``text``, original line count ``n_lines`` and dropped line count ``n_dropped``.

    The first pass builds the Bloom filters. The second shuffles only the candidate duplicates,
    once per block, and counts them by their full text. The third drops confirmed duplicates.

    A null or empty text counts as one blank line and is unchanged. Rows with the same id count as
    one document. For null ids, each distinct text is a document, ordered after all non-null ids.
    Rows that tie for first all keep their occurrence. Empty input produces empty output.
    """
    if min_documents < 2:
        raise ValueError("A line is repeated only if at least two documents have it.")
    n_lines = octet_length("text") - octet_length(replace("text", lit("\n"))) + 1
    blocks = DocumentBlocks(documents, block_bytes, n_lines)
    n_shards = blocks.n_shards

    def hash_block_lines(block: pa.Table) -> np.ndarray:
        return _hash_lines(_extract_line_keys(block))

    def count_candidates(block: pa.Table, replies: pa.Table) -> pa.Table:
        lines = _extract_line_keys(block)
        candidate_lines = lines.filter(
            get_candidate_mask(_hash_lines(lines), replies, n_shards)
        )
        by_key = candidate_lines.group_by(
            ["block", "key", "spread_as"], use_threads=False
        )
        block_counts = by_key.aggregate([("order", "count"), ("order", "min")])
        return block_counts.rename_columns(
            ["block", "key", "spread_as", "n_documents", "first_id"]
        )

    candidates = blocks.apply(
        count_candidates,
        _CANDIDATE_SCHEMA,
        blocks.suspects(hash_block_lines, DuplicateBloomFilter),
    )
    counts = (
        _deduplicate_split_documents(candidates)
        if blocks.has_spread_rows()
        else candidates
    )
    confirmed_duplicates = (
        counts.groupBy("key")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            F.min("first_id").alias("first_id"),
        )
        .where(col("n_documents") >= min_documents)
        .select("key", "first_id")
    )
    return blocks.rewrite(
        lambda block, duplicates: _drop_lines(block, duplicates, keep_first),
        "text string, n_lines long, n_dropped long",
        lookup_join(
            candidates.select("block", "key"), confirmed_duplicates, ["key"], "inner"
        ),
    )


def _deduplicate_split_documents(candidates: DataFrame) -> DataFrame:
    """Count a document that spans multiple blocks only once per line key."""
    n_documents = when(col("spread_as").isNull(), F.sum("n_documents")).otherwise(1)
    return candidates.groupBy("key", "spread_as").agg(
        n_documents.alias("n_documents"), F.min("first_id").alias("first_id")
    )


def _encode_texts(block: pa.Table) -> list[bytes | None]:
    return block["text"].cast(pa.large_binary()).to_pylist()


def _normalize_line(line: bytes) -> bytes:
    return line.strip().lower()


def _extract_line_keys(block: pa.Table) -> pa.Table:
    """Return one row per distinct (document, normalized non-blank line) pair in a block."""
    row_indices = {}
    for row, (doc_id, text) in enumerate(
        zip(block["doc_id"].to_pylist(), _encode_texts(block))
    ):
        doc_key = text if doc_id is None else doc_id
        for key in filter(None, map(_normalize_line, (text or b"").split(b"\n"))):
            row_indices[doc_key, key] = row
    lines = block.select(["block", "order", "spread_as"])
    lines = lines.take(pa.array(row_indices.values(), pa.int64()))
    return lines.append_column(
        "key", pa.array([key for _, key in row_indices], pa.binary())
    )


def _hash_lines(lines: pa.Table) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, lines["key"].to_pylist()), np.uint64)


def _drop_lines(block: pa.Table, duplicates: pa.Table, keep_first: bool) -> dict:
    first_ids = dict(
        zip(duplicates["key"].to_pylist(), duplicates["first_id"].to_pylist())
    )
    texts, n_lines, n_dropped = [], [], []
    for doc_id, text in zip(block["order"].to_pylist(), _encode_texts(block)):
        lines = (text or b"").split(b"\n")
        kept_lines = []
        seen_keys = set()
        for line in lines:
            key = _normalize_line(line)
            if key not in first_ids:
                kept_lines.append(line)
            elif keep_first and first_ids[key] == doc_id and key not in seen_keys:
                kept_lines.append(line)
                seen_keys.add(key)
        texts.append(text and b"\n".join(kept_lines))
        n_lines.append(len(lines))
        n_dropped.append(len(lines) - len(kept_lines))
    return {
        "text": pa.array(texts, pa.string()),
        "n_lines": n_lines,
        "n_dropped": n_dropped,
    }
