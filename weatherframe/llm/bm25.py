"""Inverted index for ranking the documents of one shard with BM25."""

import numpy as np
import pyarrow as pa

from weatherframe.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    iter_text_chunks,
    concat_ranges,
)
from weatherframe.llm.words import ALPHANUMERIC, TokenizedTexts

# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalization).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75


class Bm25Index:
    """Inverted index of lowercased alphanumeric words. Texts are identified by input position."""

    def __init__(self, texts: pa.Array) -> None:
        self._n_texts = len(texts)
        text_mask = np.uint64(2 ** self._n_texts.bit_length() - 1)
        tokenized = (
            TokenizedTexts(chunk, ALPHANUMERIC, fold_case=True)
            for chunk in iter_text_chunks(texts)
        )
        hashes, lengths = map(
            np.concatenate,
            zip(*((words.hashes(), words.counts) for words in tokenized)),
        )

        # Pack the text index into the low bits of the word hash so one sort orders all postings.
        occurrences = hashes & ~text_mask | segment_ids(lengths).view(np.uint64)
        postings, tf = np.unique(occurrences, return_counts=True)
        self._texts = (postings & text_mask).astype(np.min_scalar_type(text_mask))
        self._n_postings = np.unique(postings & ~text_mask, return_counts=True)[1]
        self._first_posting = lengths_to_offsets(self._n_postings)

        terms = segment_ids(self._n_postings)
        idf = np.log1p(
            (self._n_texts - self._n_postings + 0.5) / (self._n_postings + 0.5)
        )
        length_norm = (
            1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * lengths / max(lengths.mean(), 1)
        )
        saturated_tf = (
            tf * (_SATURATION + 1) / (tf + _SATURATION * length_norm[self._texts])
        )
        self._weights = (idf[terms] * saturated_tf).astype(np.float32)

        shared = np.flatnonzero(self._n_postings[terms] > 1)
        by_text = shared[np.argsort(self._texts[shared], kind="stable")]
        self._own_terms, self._own_weights = terms[by_text], self._weights[by_text]
        self._first_own = lengths_to_offsets(
            np.bincount(self._texts[shared], minlength=self._n_texts)
        )

    def scores(self, seed_index: int, query_terms: int) -> np.ndarray:
        """Score all texts against the seed text's top-weighted terms that also occur in others."""
        seed_slice = slice(self._first_own[seed_index], self._first_own[seed_index + 1])
        terms = self._own_terms[seed_slice]
        if len(terms) > query_terms:
            weights = self._own_weights[seed_slice]
            top_indices = np.flatnonzero(
                weights >= np.partition(weights, -query_terms)[-query_terms]
            )
            terms = terms[
                top_indices[
                    np.argsort(-weights[top_indices], kind="stable")[:query_terms]
                ]
            ]
        postings = concat_ranges(self._first_posting[terms], self._n_postings[terms])
        return np.bincount(
            self._texts[postings], self._weights[postings], self._n_texts
        )
