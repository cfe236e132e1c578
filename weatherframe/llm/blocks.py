"""Multi-pass processing of a corpus that is shuffled once, with sketches sized to the corpus.

A fixed-size sketch saturates as the corpus grows, and one that scales with it cannot be broadcast.
The sketch is therefore split into task-local shards. Each block of documents sends every shard a
sparse partial sketch: per key, a four-byte hash code that identifies its buckets, and a count. The
shard merges these into its buckets, then replies to each block with its candidate duplicate keys.
"""

import math
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, struct
from pyspark.sql.types import StructType

from weatherframe.llm.arrays import (
    byte_lengths,
    from_binary,
    lengths_to_offsets,
    iter_chunk_bounds,
    to_binary,
)
from weatherframe.llm.frames import text_bytes, with_partition_hash
from weatherframe.operators.frames import get_shuffle_partitions

REPLY_SCHEMA = "block long, shard int, flags binary"

_BLOCK_BYTES_RANGE = (4 * 2**20, 64 * 2**20)
_KEYS_PER_MESSAGE = 64
_KEYS_PER_CHUNK = 2**18


class DuplicateSketch(Protocol):
    """A sketch that detects duplicate hash codes, allowing false positives but no false negatives."""

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None: ...

    def seems_repeated(self, codes: np.ndarray) -> np.ndarray: ...


class DocumentBlocks:
    """Documents hash-partitioned by ``doc_id`` into blocks of about ``block_bytes`` of text.

    A block's rows and their order are deterministic across passes and task retries. Duplicate
    texts are distributed evenly over the blocks, as are the rows of a skewed id, which are marked
    by ``spread_as``. ``n_keys`` estimates the number of keys per row and is used to size the sketch.

    A shard handles up to ``block_bytes`` keys, and a task needs about 25 times ``block_bytes`` of
    memory. Every block writes to every shard, so to avoid tiny messages the default block size
    scales with the square root of the corpus size: from 4 MB (up to 250 GB) to 64 MB (70 TB and up).
    """

    def __init__(
        self, documents: DataFrame, block_bytes: int | None, n_keys: Column
    ) -> None:
        totals = documents.agg(F.sum(text_bytes()), F.sum(n_keys)).first()
        total_bytes, total_keys = (total or 1 for total in totals)
        default_block_bytes = np.clip(
            math.isqrt(_KEYS_PER_MESSAGE * total_bytes), *_BLOCK_BYTES_RANGE
        )
        block_bytes = block_bytes or int(default_block_bytes)
        n_cores = documents.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(math.ceil(total_bytes / block_bytes), n_cores)
        n_tasks = min(get_shuffle_partitions(documents), n_blocks)
        self.n_shards = max(math.ceil(total_keys / block_bytes), n_tasks)
        self._shard_keys = math.ceil(total_keys / self.n_shards)
        projected_df = documents.select(
            col("doc_id").cast("long").alias("doc_id"),
            col("text").cast("string").alias("text"),
            struct("*").withField("text", lit("")).alias("original"),
        )
        block_id = pmod("draw", lit(n_blocks)).alias("block")
        self._rows = with_partition_hash(projected_df).select(
            block_id, "spread_as", *projected_df.columns
        )

    def has_spread_rows(self) -> bool:
        """Return whether rows with the same ``doc_id`` may span multiple blocks."""
        return not self._rows.where(col("spread_as").isNotNull()).isEmpty()

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        side_input_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, sorted by id and cogrouped with ``side_input_df`` if given.

        Each block has an extra ``order`` column: its ``doc_id``, with nulls mapped to sort last.
        """
        grouped = self._rows.groupBy("block")
        if side_input_df is None:
            return grouped.applyInArrow(lambda block: func(_sort_block(block)), schema)
        cogrouped = grouped.cogroup(side_input_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, side_input: func(_sort_block(block), side_input), schema
        )

    def rewrite(
        self, func: Callable[..., dict], columns_ddl: str, side_input_df: DataFrame
    ) -> DataFrame:
        """Add or replace the columns that ``func`` computes from each block and its side input."""
        added_schema = StructType.fromDDL(columns_ddl)
        rewritten_df = self.apply(
            lambda block, side_input: pa.table(
                {"original": block["original"], **func(block, side_input)}
            ),
            StructType([self._rows.schema["original"], *added_schema]),
            side_input_df,
        )
        row = col("original")
        for name in added_schema.names:
            row = row.withField(name, col(name))
        return rewritten_df.select(row.alias("row")).select("row.*")

    def suspects(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        sketch_factory: Callable[[int], DuplicateSketch],
    ) -> DataFrame:
        """Merge all blocks' 64-bit keys into a sharded sketch and flag candidate duplicates.

        Decode the replies with :func:`get_candidate_mask`.
        """
        n_shards = self.n_shards
        keys_per_shard = self._shard_keys

        def build_sparse_sketch(block: pa.Table) -> pa.Table:
            key_indices, unique_keys = pd.factorize(extract_keys(block))
            counts = np.minimum(np.bincount(key_indices), 255).astype(np.uint8)
            return ShardRouter(unique_keys, n_shards).send(
                block, codes=unique_keys.astype(np.uint32), counts=counts
            )

        def merge_and_query_sketch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sketch = sketch_factory(keys_per_shard)
            for batch in batches:
                for start, end in iter_chunk_bounds(
                    byte_lengths(batch["counts"]), _KEYS_PER_CHUNK
                ):
                    query_start = end - batch["asking"][start:end].true_count
                    inserts = batch[start:query_start]
                    queries = batch[query_start:end]
                    counts = from_binary(inserts["counts"], np.uint8)
                    sketch.add(from_binary(inserts["codes"], np.uint32), counts)
                    flags = sketch.seems_repeated(
                        from_binary(queries["codes"], np.uint32)
                    )
                    yield from build_replies(
                        queries, flags, byte_lengths(queries["counts"])
                    ).to_batches()

        # Each message is shuffled once and read twice (insert, then query), so a task only needs
        # to keep its sketch shard in memory.
        return (
            self.apply(
                build_sparse_sketch,
                "block long, shard int, codes binary, counts binary",
            )
            .repartitionById(n_shards, "shard")
            .withColumn("asking", explode(lit([False, True])))
            .sortWithinPartitions("asking")
            .mapInArrow(merge_and_query_sketch, REPLY_SCHEMA)
        )


class ShardRouter:
    """Routes a block's keys to shards by their upper 32 bits and maps replies back to the keys."""

    def __init__(self, keys: np.ndarray, n_shards: int) -> None:
        shard_ids = (keys >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
        self._order = np.argsort(
            shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable"
        )
        self._shards, key_counts = np.unique(
            shard_ids.astype(np.int32), return_counts=True
        )
        self._offsets = lengths_to_offsets(key_counts)

    def send(self, block: pa.Table, **values: np.ndarray) -> pa.Table:
        """Build one message per shard, packing the values for its keys into binary columns."""
        block_ids = np.full(len(self._shards), block["block"][0].as_py())
        payloads = {
            name: to_binary(array[self._order], self._offsets)
            for name, array in values.items()
        }
        return pa.table({"block": block_ids, "shard": self._shards, **payloads})

    def receive(self, replies: pa.Table) -> np.ndarray:
        """Decode shard replies into one flag per key, in the original key order."""
        flags = np.empty(len(self._order), bool)
        flags[self._order] = from_binary(replies.sort_by("shard")["flags"], bool)
        return flags


def build_replies(
    messages: pa.Table, flags: np.ndarray, key_counts: np.ndarray
) -> pa.Table:
    """Build a reply to each message with one flag per key, splitting flags by ``key_counts``."""
    packed_flags = to_binary(flags.view(np.uint8), lengths_to_offsets(key_counts))
    return pa.table(
        {"block": messages["block"], "shard": messages["shard"], "flags": packed_flags}
    )


def get_candidate_mask(
    keys: np.ndarray, replies: pa.Table, n_shards: int
) -> np.ndarray:
    """Return a candidate duplicate mask for the keys a block sent to :meth:`DocumentBlocks.suspects`."""
    key_indices, unique_keys = pd.factorize(keys)
    return ShardRouter(unique_keys, n_shards).receive(replies)[key_indices]


def _sort_block(block: pa.Table) -> pa.Table:
    order = block["doc_id"].fill_null(np.iinfo(np.int64).max)
    sort_keys = [("order", "ascending"), ("text", "ascending")]
    return block.append_column("order", order).sort_by(sort_keys)
