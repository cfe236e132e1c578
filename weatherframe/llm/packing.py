"""Pack related documents into fixed-length training sequences."""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from weatherframe.llm.arrays import (
    iter_sorted_groups,
    lengths_to_offsets,
    release_memory,
    to_binary,
)
from weatherframe.llm.bm25 import Bm25Index
from weatherframe.llm.frames import (
    text_bytes,
    configure_arrow_batch_size,
    sanitize_utf8_text,
    with_partition_hash,
)
from weatherframe.llm.tokens import TokenEncoder

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
SHARD_BYTES = 4 * 2**20

# Shards in the same task share an encoder, which gets faster as its word cache warms up.
_SHARDS_PER_TASK = 8
_SEQUENCES_PER_SHARD = 2**32
_N_BUCKETS = 2**16


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 4096,
    query_terms: int = 64,
    shard_bytes: int = SHARD_BYTES,
    related_by: Sequence[str] = (),
) -> DataFrame:
    """Pack lexically similar documents into sequences of ``sequence_length`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Documents are partitioned
    into shards of about ``shard_bytes``, each with its own BM25 index; larger shards give closer
    neighbors. Documents with the same ``related_by`` values, such as language and site, are
    co-located in as few shards as possible, so likely neighbors share an index.

    Each sequence starts with a seed document. The shard's unused documents are ranked against the
    seed's ``query_terms`` highest-weighted terms and appended in that order, with ties broken by
    the smaller id. A document that overflows is split, and its remainder seeds the next sequence,
    so only the last sequence of a shard needs padding.

    Returns one row per piece: a slice of ``length`` tokens, beginning at ``start`` in a document
    of ``doc_tokens`` tokens, placed at ``offset`` in sequence ``sequence_id``. ``ids`` holds the
    token ids as little-endian 32-bit integers. Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just ``end_id``. Duplicate rows and rows with a null id are
    packed normally. Empty input produces empty output. ``tokenizer_file`` is read on the machine
    that submits the job.
    """
    configure_arrow_batch_size(documents.sparkSession)
    tokenizer_spec = Path(tokenizer_file).read_text(encoding="utf-8")
    sharded, n_shards = _assign_shards(documents, related_by, shard_bytes)
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_shards / _SHARDS_PER_TASK), min(n_shards, n_cores))

    def pack_shard(shard: pa.Table, encoder: TokenEncoder) -> pa.RecordBatch:
        texts = shard["text"].combine_chunks()
        encoded = encoder.encode(texts)
        release_memory()
        token_ids = np.insert(
            encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], end_id
        )
        doc_lengths = np.diff(encoded.offsets).astype(np.int64) + 1
        score_fn = partial(Bm25Index(texts).scores, query_terms=query_terms)
        pieces = sorted(_fill_sequences(doc_lengths, score_fn, sequence_length))
        doc_indices, starts, lengths, positions = np.array(pieces).T
        first_sequence_id = shard["shard"][0].as_py() * _SEQUENCES_PER_SHARD
        return pa.record_batch(
            {
                "doc_id": shard["doc_id"].combine_chunks().take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "sequence_id": first_sequence_id + positions // sequence_length,
                "offset": positions % sequence_length,
                "ids": to_binary(
                    token_ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
                ),
            }
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(
            partial(pack_shard, encoder=TokenEncoder(tokenizer_spec)),
            iter_sorted_groups(batches, "shard"),
        )
        release_memory()

    return (
        sharded.repartitionById(
            n_tasks, (col("shard") * n_tasks / n_shards).cast("int")
        )
        .sortWithinPartitions("shard", "doc_id", "text")
        .mapInArrow(pack_partition, PIECE_SCHEMA)
    )


def _assign_shards(
    documents: DataFrame, related_by: Sequence[str], shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return the documents with a ``shard`` column, and the number of shards.

    Documents are hashed into a fixed number of buckets. Cumulative sizes give each bucket a byte
    range, and the total range is split evenly into shards. Each document gets a pseudorandom
    offset within its bucket's range, so a large bucket spans multiple shards.
    """
    bucket = pmod(xxhash64(lit(0), *related_by), lit(_N_BUCKETS)).alias("bucket")
    bucketed = documents.select(
        col("doc_id").cast("long"), col("text").cast("string"), bucket
    )
    sizes = bucketed.groupBy("bucket").agg(F.sum(text_bytes()).alias("size")).toArrow()
    sizes = sizes.sort_by("bucket")
    starts = lengths_to_offsets(sizes["size"].to_numpy())
    n_bytes = max(int(starts[-1]), 1)
    n_shards = math.ceil(n_bytes / shard_bytes)
    ranges = documents.sparkSession.createDataFrame(
        sizes.append_column("start", [starts[:-1]])
    )
    byte_offset = col("start") + pmod("draw", "size")
    shard = call_function("div", byte_offset, lit(math.ceil(n_bytes / n_shards))).alias(
        "shard"
    )
    with_ranges = with_partition_hash(bucketed).join(broadcast(ranges), "bucket")
    return with_ranges.select("doc_id", sanitize_utf8_text(), shard), n_shards


def _fill_sequences(
    doc_lengths: np.ndarray, score_fn: Callable[[int], np.ndarray], sequence_length: int
) -> Iterator[tuple[int, int, int, int]]:
    """Greedily pack a shard, yielding (document index, start, length, position) for each piece."""
    is_packed = np.zeros(len(doc_lengths), bool)
    scores = np.zeros(len(doc_lengths))
    position = 0
    for _ in range(len(doc_lengths)):
        doc_index = int(scores.argmax())
        is_packed[doc_index], scores[doc_index] = True, -1
        start = 0
        end = int(doc_lengths[doc_index])
        is_seed = False
        while start < end:
            offset = position % sequence_length
            length = min(end - start, sequence_length - offset)
            yield doc_index, start, length, position
            start = start + length
            position = position + length
            is_seed = offset == 0
        if is_seed:
            scores = np.where(is_packed, -1, score_fn(doc_index))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with unpadded ``ids``, ``n_tokens`` and ordered ``doc_ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    doc_ids = col("pieces.doc_id")
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id", "n_tokens", doc_ids.alias("doc_ids"), token_ids.alias("ids")
        )
    )
