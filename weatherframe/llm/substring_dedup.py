"""Cross-document substring deduplication with a count-min sketch prefilter."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from weatherframe.llm.arrays import (
    byte_lengths,
    from_binary,
    iter_sorted_groups,
    splitmix64,
    iter_text_chunks,
)
from weatherframe.llm.blocks import (
    REPLY_SCHEMA,
    DocumentBlocks,
    ShardRouter,
    build_replies,
    get_candidate_mask,
)
from weatherframe.llm.frames import text_bytes
from weatherframe.llm.words import TokenizedTexts, window_hashes

_BYTES_PER_WORD = 6
_CANDIDATE_SCHEMA = "block long, shard int, high binary, low binary, doc_ids binary"


class CountMinSketch:
    """Approximate counts, capped at 255. Never undercounts; overcounts about 1% of unique keys."""

    def __init__(self, n_keys: int, depth: int = 3, cells_per_key: float = 4) -> None:
        self._counters = np.zeros((depth, int(n_keys * cells_per_key) + 1), np.uint8)

    def _rows_and_cells(
        self, keys: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row_seed, row in enumerate(self._counters, 1):
            hashes = splitmix64(keys + np.uint64(row_seed << 32)) >> np.uint64(32)
            yield row, (hashes * np.uint64(len(row)) >> np.uint64(32)).view(np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        for row, cells in self._rows_and_cells(keys):
            inverse, unique_cells = pd.factorize(cells)
            row[unique_cells] = np.minimum(
                row[unique_cells] + np.bincount(inverse, counts), 255
            )

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        return np.min([row[cells] for row, cells in self._rows_and_cells(keys)], axis=0)

    def seems_repeated(self, keys: np.ndarray) -> np.ndarray:
        return self.estimate(keys) > 1


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 50, block_bytes: int | None = None
) -> DataFrame:
    """Remove all words covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, and repeats within a document are ignored. Returns every row with its
    deduplicated ``text``, original word count ``n_words`` and removed word count ``n_removed``.

    The first pass merges the count-min sketches of all blocks. The second groups only the windows
    with an estimated count above one, using a 96-bit fingerprint in addition to the bits that
    select the shard. The sketch never undercounts, so there are no false negatives. Each block
    deduplicates its windows before the shuffle. The third pass rewrites the texts.

    Null texts and texts shorter than a window are unchanged. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Empty input produces empty output.
    """
    blocks = DocumentBlocks(documents, block_bytes, text_bytes() / _BYTES_PER_WORD)
    n_shards = blocks.n_shards

    def hash_block_windows(block: pa.Table) -> np.ndarray:
        tokenized_chunks = map(TokenizedTexts, iter_text_chunks(block["text"]))
        return np.concatenate(
            [
                _compute_window_keys(words, window_words, seed=0)
                for words in tokenized_chunks
            ]
        )

    def emit_candidates(block: pa.Table, estimates: pa.Table) -> pa.Table:
        return _CandidateWindows(block, estimates, window_words, n_shards).claims()

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for candidates in iter_sorted_groups(batches, "shard"):
            yield from _flag_duplicate_candidates(candidates).to_batches()

    def deduplicate_block(block: pa.Table, replies: pa.Table) -> dict:
        is_exact = replies["exact"]
        windows = _CandidateWindows(
            block, replies.filter(pc.invert(is_exact)), window_words, n_shards
        )
        return _remove_duplicate_windows(
            block["text"], windows.seen_earlier(replies.filter(is_exact)), window_words
        )

    # Two passes read the estimates. Repartition so both reuse the shuffle instead of recomputing.
    estimates = blocks.suspects(hash_block_windows, CountMinSketch).repartition("block")
    candidates = blocks.apply(
        emit_candidates, _CANDIDATE_SCHEMA, estimates
    ).repartitionById(n_shards, "shard")
    replies = estimates.withColumn("exact", lit(False)).union(
        candidates.mapInArrow(verify_candidates, REPLY_SCHEMA).withColumn(
            "exact", lit(True)
        )
    )
    return blocks.rewrite(
        deduplicate_block, "text string, n_words long, n_removed long", replies
    )


class _CandidateWindows:
    """A block's windows that the sketch flags as possible duplicates, grouped by fingerprint."""

    def __init__(
        self, block: pa.Table, estimates: pa.Table, width: int, n_shards: int
    ) -> None:
        low_chunks = []
        high_chunks = []
        window_counts = []
        for words in map(TokenizedTexts, iter_text_chunks(block["text"])):
            low_chunks.append(_compute_window_keys(words, width, seed=0))
            high_chunks.append(_compute_window_keys(words, width, seed=1))
            window_counts.append(np.maximum(words.counts - width + 1, 0))
        low = np.concatenate(low_chunks)
        high = np.concatenate(high_chunks)
        doc_ids = np.repeat(block["order"].to_numpy(), np.concatenate(window_counts))

        self._block = block
        self._chosen = get_candidate_mask(low, estimates, n_shards)
        low = low[self._chosen]
        high = high[self._chosen]
        self._doc_ids = doc_ids[self._chosen]
        self._group, first_indices = _factorize_pairs(high, low)
        self._low, self._high, self._first_ids = (
            low[first_indices],
            high[first_indices],
            self._doc_ids[first_indices],
        )
        self._routes = ShardRouter(self._low, n_shards)

    def claims(self) -> pa.Table:
        """Return each distinct candidate window with its minimum document id in this block."""
        low = self._low.astype(np.uint32)
        return self._routes.send(
            self._block, high=self._high, low=low, doc_ids=self._first_ids
        )

    def seen_earlier(self, replies: pa.Table) -> np.ndarray:
        """Return a mask of this block's windows that also occur under a smaller id in any block."""
        seen_in_other_block = self._routes.receive(replies)[self._group]
        is_duplicate = self._chosen.copy()
        is_duplicate[self._chosen] = seen_in_other_block | (
            self._first_ids[self._group] < self._doc_ids
        )
        return is_duplicate


def _compute_window_keys(words: TokenizedTexts, width: int, seed: int) -> np.ndarray:
    return window_hashes(words.hashes(seed), width)[words.window_starts(width)]


def _factorize_pairs(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a group id per pair, assigned in order of appearance, and each group's first index."""
    group_ids = pd.factorize(pd.factorize(high)[0] * len(low) + pd.factorize(low)[0])[0]
    return group_ids, np.flatnonzero(
        np.diff(np.maximum.accumulate(group_ids), prepend=-1)
    )


def _flag_duplicate_candidates(candidates: pa.Table) -> pa.Table:
    """Flag each block's candidate windows that also occur under a smaller document id."""
    high = from_binary(candidates["high"], np.uint64)
    low = from_binary(candidates["low"], np.uint32)
    doc_ids = from_binary(candidates["doc_ids"], np.int64)
    group_ids, first_indices = _factorize_pairs(high, low)
    min_doc_ids = doc_ids[first_indices]
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return build_replies(
        candidates,
        min_doc_ids[group_ids] < doc_ids,
        byte_lengths(candidates["low"]) // low.itemsize,
    )


def _remove_duplicate_windows(
    texts: pa.Array, is_duplicate: np.ndarray, width: int
) -> dict:
    """Remove the words covered by duplicate windows. ``is_duplicate`` has one flag per window."""
    deduped_texts, n_words, n_removed = [], [], []
    for chunk in iter_text_chunks(texts):
        words = TokenizedTexts(chunk)
        starts = words.window_starts(width)
        chunk_mask, is_duplicate = np.split(is_duplicate, [len(starts)])
        coverage_deltas = np.zeros(len(words) + 1, np.int32)
        coverage_deltas[starts[chunk_mask]] += 1
        coverage_deltas[starts[chunk_mask] + width] -= 1
        is_covered = np.cumsum(coverage_deltas) > 0
        for row, text in enumerate(chunk.cast(pa.large_binary()).to_pylist()):
            remove_mask = is_covered[words.first[row] : words.first[row + 1]]
            n_words.append(len(remove_mask))
            n_removed.append(np.count_nonzero(remove_mask))
            deduped_texts.append(
                _remove_words(words, row, remove_mask) if n_removed[-1] else text
            )
    return {
        "text": pa.array(deduped_texts, pa.string()),
        "n_words": n_words,
        "n_removed": n_removed,
    }


def _remove_words(words: TokenizedTexts, row: int, remove_mask: np.ndarray) -> bytes:
    """Return the text at ``row`` with the masked words and their trailing whitespace removed."""
    start = words.text_starts[row]
    end = words.text_starts[row + 1] - 1
    word_starts = np.append(words.starts[words.first[row] : words.first[row + 1]], end)
    bounds = [
        start,
        *word_starts[np.diff(remove_mask, prepend=False, append=False)],
        end,
    ]
    return b"".join(
        words.data[left:right] for left, right in zip(bounds[::2], bounds[1::2])
    )
