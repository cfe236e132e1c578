"""Random indexing word vectors, and pooling into one feature vector per text.

Each word has a sparse random index vector derived from its hash. Its context vector is the sum of
its neighbours' index vectors across the corpus (Sahlgren, "An Introduction to Random Indexing",
2005). Words are hashed into a fixed number of table rows, so the table does not grow with the
corpus. Runs of symbols count as words, and case is preserved.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weatherframe.llm.arrays import (
    from_binary,
    splitmix64,
    segment_ids,
    iter_text_chunks,
    to_binary,
)
from weatherframe.llm.frames import configure_arrow_batch_size
from weatherframe.llm.words import ALPHANUMERIC_OR_SYMBOLS, TokenizedTexts

_SIGNS = (1, -1, 1, -1)
_N_STRIPES = 64
_WORDS_PER_BATCH = 2**13


def learn_word_vectors(
    documents: DataFrame,
    table_bits: int = 15,
    dimensions: int = 64,
    context_words: int = 2,
) -> np.ndarray:
    """Learn a table of ``2**table_bits`` unit vectors from the full ``text`` of every document.

    Each task accumulates a local table. The tables are summed by stripe in a two-stage aggregation,
    and only the total is collected. Integer sums keep the result independent of partitioning.
    """
    configure_arrow_batch_size(documents.sparkSession)
    shape = (2**table_bits, dimensions)
    index_dims = _index_vector_dimensions(*shape)
    stripe_bounds = np.arange(_N_STRIPES + 1) * np.prod(shape) // _N_STRIPES

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(np.prod(shape), np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                rows, text_indices = _hash_words_to_rows(texts, shape[0])
                for distance in range(1, context_words + 1):
                    pair_starts = np.flatnonzero(
                        text_indices[distance:] == text_indices[:-distance]
                    )
                    left_rows = rows[pair_starts]
                    right_rows = rows[pair_starts + distance]
                    for target_rows, context_rows in (
                        (left_rows, right_rows),
                        (right_rows, left_rows),
                    ):
                        for dims, sign in zip(index_dims, _SIGNS):
                            np.add.at(
                                sums,
                                target_rows * dimensions + dims[context_rows],
                                sign,
                            )
        if sums.any():
            stripes = to_binary(sums, stripe_bounds)
            yield pa.record_batch({"stripe": np.arange(_N_STRIPES), "sums": stripes})

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for stripe, sums in zip(batch["stripe"].to_pylist(), batch["sums"]):
                totals[stripe] = totals.get(stripe, 0) + np.frombuffer(
                    sums.as_buffer(), np.int64
                )
        for stripe, total in totals.items():
            yield pa.record_batch({"stripe": [stripe], "sums": [total.tobytes()]})

    schema = "stripe long, sums binary"
    partial_sums = documents.select(col("text").cast("string")).mapInArrow(
        sum_contexts, schema
    )
    # The rebalance hint splits each stripe across as many tasks as its size requires.
    subtotals = partial_sums.hint("rebalance", "stripe").mapInArrow(sum_stripes, schema)
    totals = (
        subtotals.repartition("stripe")
        .mapInArrow(sum_stripes, schema)
        .toArrow()
        .sort_by("stripe")
    )
    contexts = (
        from_binary(totals["sums"], np.int64)
        if len(totals)
        else np.zeros(np.prod(shape))
    )

    # Frequent words dominate every context vector, so subtract the mean. Add each word's own index
    # vector to distinguish words that occur in the same contexts.
    contexts = _l2_normalize(contexts.reshape(shape))
    index_vectors = np.zeros(shape)
    for dims, sign in zip(index_dims, _SIGNS):
        index_vectors[np.arange(shape[0]), dims] += sign
    return _l2_normalize(
        _l2_normalize(contexts - contexts.mean(axis=0)) + _l2_normalize(index_vectors)
    ).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return one row per text: its mean-pooled word vector followed by three summary features.

    These are the norm of the mean, the mean similarity of adjacent words (both high for repetitive
    text) and ``1 / sqrt(n_words + 1)``. A text with no words has a zero mean vector.
    """
    rows, text_indices = _hash_words_to_rows(texts, len(vectors))
    sums = np.zeros((len(texts), vectors.shape[1]))
    similarity = np.zeros(len(texts))
    for start in range(0, len(rows), _WORDS_PER_BATCH):
        overlapping_slice = slice(start, start + _WORDS_PER_BATCH + 1)
        batch_vectors = vectors[rows[overlapping_slice]]
        batch_text_indices = text_indices[overlapping_slice]
        unique_text_indices, text_starts = np.unique(
            batch_text_indices[:_WORDS_PER_BATCH], return_index=True
        )
        for text_index, text_vectors in zip(
            unique_text_indices,
            np.split(batch_vectors[:_WORDS_PER_BATCH], text_starts[1:]),
        ):
            sums[text_index] += text_vectors.sum(axis=0)
        dot_products = np.einsum("ij,ij->i", batch_vectors[:-1], batch_vectors[1:]) * (
            batch_text_indices[:-1] == batch_text_indices[1:]
        )
        similarity += np.bincount(batch_text_indices[:-1], dot_products, len(texts))
    n_words = np.bincount(text_indices, minlength=len(texts))
    means = sums / np.maximum(n_words, 1)[:, None]
    similarity /= np.maximum(n_words, 1)
    summary_features = np.linalg.norm(means, axis=1), similarity, (n_words + 1) ** -0.5
    return np.column_stack([means, *summary_features]).astype(np.float32)


def _hash_words_to_rows(texts: pa.Array, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector table row and the text index for each word in ``texts``."""
    words = TokenizedTexts(texts, ALPHANUMERIC_OR_SYMBOLS)
    return (words.hashes() & np.uint64(n_rows - 1)).view(np.int64), segment_ids(
        words.counts
    )


def _index_vector_dimensions(n_rows: int, dimensions: int) -> np.ndarray:
    """Return the dimension that each entry of ``_SIGNS`` occupies in each row's index vector."""
    hashes = splitmix64(np.arange(1, len(_SIGNS) * n_rows + 1))
    return (
        (hashes % np.uint64(dimensions)).astype(np.int16).reshape(len(_SIGNS), n_rows)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
