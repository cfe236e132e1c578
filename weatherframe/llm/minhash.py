"""Text shingling, MinHash LSH banding and exact Jaccard similarity."""

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from weatherframe.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    iter_text_chunks,
    concat_ranges,
)
from weatherframe.llm.words import TokenizedTexts, window_hashes

_CELLS_PER_CHUNK = 2**22


class Banding(NamedTuple):
    """LSH parameters: two texts are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the longest bands (fewest false positives) that reach ``recall`` at ``threshold``."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}."
    )


class Shingles:
    """Ordered 64-bit hashes of the word n-grams in a batch of texts, with per-text ``counts``.

    Texts are lowercased and split on ASCII whitespace. A text shorter than one shingle is padded,
    so every text has at least one shingle.
    """

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        hashes, counts = [], []
        for chunk in iter_text_chunks(texts):
            words = TokenizedTexts(pc.utf8_lower(chunk))
            offsets = lengths_to_offsets(np.maximum(words.counts, shingle_words))
            padded = np.zeros(offsets[-1], np.uint64)
            padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
            counts.append(np.diff(offsets) - shingle_words + 1)
            hashes.append(
                window_hashes(padded, shingle_words)[
                    concat_ranges(offsets[:-1], counts[-1])
                ]
            )
        self.hashes = np.concatenate(hashes)
        self.counts = np.concatenate(counts)

    def band_hashes(self, banding: Banding) -> np.ndarray:
        """Return one row per text with a hash of each signature band, seeded by the band index."""
        values = self.hashes.astype(np.uint32)
        starts = lengths_to_offsets(self.counts)[:-1]
        factors = splitmix64(np.arange(1, math.prod(banding) + 1)).astype(
            np.uint32
        ) | np.uint32(1)
        signature = np.array(
            [np.minimum.reduceat(values * factor, starts) for factor in factors]
        )
        hashes = splitmix64(np.arange(1, banding.bands + 1))[:, None]
        for row in signature.reshape(banding.rows, banding.bands, -1):
            hashes = splitmix64(hashes + row)
        return hashes.T.view(np.int64)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact pairwise Jaccard similarity between the ``left`` and ``right`` texts."""
        n_texts = len(self.counts)
        pairs = np.sort(
            pd.factorize(self.hashes)[0] * n_texts + segment_ids(self.counts)
        )
        shingle_ids, text_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], n_texts
        )
        set_sizes = np.bincount(text_ids)

        # Multiply incidence matrices to get intersection sizes. Unshared shingles need no column.
        is_shared = np.bincount(shingle_ids) > 1
        pair_mask = is_shared[shingle_ids]
        columns = (np.cumsum(is_shared) - 1)[shingle_ids[pair_mask]]
        text_ids = text_ids[pair_mask]
        intersections = np.zeros((len(left), len(right)))
        n_columns = np.count_nonzero(is_shared)
        chunk_width = max(_CELLS_PER_CHUNK // n_texts, 1)
        for start in range(0, n_columns, chunk_width):
            chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
            incidence = np.zeros(
                (n_texts, min(chunk_width, n_columns - start)), np.float32
            )
            incidence[text_ids[chunk], columns[chunk] - start] = 1
            intersections += incidence[left] @ incidence[right].T
        similarity = intersections / (
            set_sizes[left, None] + set_sizes[right] - intersections
        )
        return np.where(left[:, None] == right, 1, similarity)
