"""A task-local inverted index of benchmark windows, keyed by their rarest shingles."""

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from weatherframe.llm.arrays import (
    segment_ids,
    iter_chunk_bounds,
    iter_text_chunks,
    rank_within_key,
    concat_ranges,
)
from weatherframe.llm.words import ALPHANUMERIC, TokenizedTexts, window_hashes

_SHINGLES_PER_CHUNK = 2**20


class MatchConfig(NamedTuple):
    """Criteria for matching a document span to a benchmark passage.

    Items are split into sliding windows of ``window_words`` words; a shorter item is one window.
    A span of the same length matches if it contains at least the ``containment`` fraction of the
    window's distinct shingles, each ``shingle_words`` long. With ``word_for_word``, the words must
    also match exactly. Use a very large ``window_words`` to match whole items.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    word_for_word: bool = True


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return TokenizedTexts(texts, ALPHANUMERIC, fold_case=True)


class BenchmarkWindows:
    """Sliding windows over benchmark items, with an integer id for each distinct shingle."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        self.words = words = split_words(items["text"])
        n_words = np.minimum(words.counts, config.window_words)
        n_windows = np.where(n_words > 0, words.counts - n_words + 1, 0)
        self.item = segment_ids(n_windows)
        self.start = concat_ranges(words.first[:-1], n_windows)
        self.n_words = n_words[self.item]
        self.n_shingles = np.maximum(self.n_words - config.shingle_words + 1, 1)

        # An item shorter than the shingle width becomes a single, shorter shingle.
        shingle_widths = np.repeat(
            np.minimum(n_words, config.shingle_words), words.counts
        )
        self.widths = np.unique(shingle_widths).tolist()
        word_hashes = words.hashes()
        shingle_hashes = np.zeros(len(words), np.uint64)
        for width in self.widths:
            starts = words.window_starts(width)
            starts = starts[shingle_widths[starts] == width]
            shingle_hashes[starts] = window_hashes(word_hashes, width)[starts]
        self.shingle_at, unique_hashes = pd.factorize(shingle_hashes)
        self.known = pd.Index(unique_hashes)

    def shingles_in(self, words: TokenizedTexts) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each width with the shingle id at every word position, or -1 if unknown."""
        word_hashes = words.hashes()
        for width in self.widths:
            starts = words.window_starts(width)
            shingle_ids = np.full(len(words), -1)
            shingle_ids[starts] = self.known.get_indexer(
                window_hashes(word_hashes, width)[starts]
            )
            yield width, shingle_ids

    def frequencies_in(self, batches: Iterable[pa.Array]) -> np.ndarray:
        """Count the occurrences of each benchmark shingle across batches of texts."""
        counts = np.zeros(len(self.known), np.int64)
        for texts in batches:
            for words in map(split_words, iter_text_chunks(texts)):
                for _, shingle_ids in self.shingles_in(words):
                    np.add.at(counts, shingle_ids[shingle_ids >= 0], 1)
        return counts


class PrefixIndex:
    """An inverted index from shingles to windows, for prefix filtering.

    If a match may omit n of a window's shingles, the window is indexed by its n + 1 rarest ones.
    """

    def __init__(
        self, windows: BenchmarkWindows, frequencies: np.ndarray, config: MatchConfig
    ) -> None:
        self._windows = windows
        self._word_for_word = config.word_for_word
        n_known = len(frequencies)
        # Rank 0 is the rarest shingle. A trailing sentinel maps unknown shingles to rank -1.
        self._rank = np.append(np.argsort(np.argsort(frequencies, kind="stable")), -1)
        self._needed = np.zeros(len(windows.item), np.int64)
        postings = [np.empty((2, 0), np.int64)]
        for start, end in iter_chunk_bounds(windows.n_shingles, _SHINGLES_PER_CHUNK):
            sizes = windows.n_shingles[start:end]
            ranks = self._rank[
                windows.shingle_at[concat_ranges(windows.start[start:end], sizes)]
            ]
            window, rank = np.divmod(
                np.sort(pd.unique(segment_ids(sizes) * n_known + ranks)), n_known
            )
            n_distinct = np.bincount(window)
            min_overlap = np.maximum(
                np.ceil(np.round(config.containment * n_distinct, 9)), 1
            )
            in_prefix = rank_within_key(window) <= (n_distinct - min_overlap)[window]
            postings.append(np.stack([rank[in_prefix], start + window[in_prefix]]))
            self._needed[start:end] = min_overlap
        rank, window = np.concatenate(postings, axis=1)
        self._listed = window[np.argsort(rank, kind="stable")]
        self._n_listed = np.bincount(rank, minlength=n_known + 1)
        self._end_listed = np.cumsum(self._n_listed)

    def prefixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the benchmark item index and shingle hash of every posting."""
        shingle_ids = np.argsort(self._rank[:-1])[segment_ids(self._n_listed)]
        return (
            self._windows.item[self._listed],
            self._windows.known.to_numpy()[shingle_ids],
        )

    def matches(self, words: TokenizedTexts) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, start word, exclusive end word) for each matching span."""
        for width, shingle_ids in self._windows.shingles_in(words):
            ranks = self._rank[shingle_ids]
            hits = np.flatnonzero(self._n_listed[ranks])
            checked_until = {}
            for position, text in zip(hits.tolist(), words.texts_of(hits).tolist()):
                text_start, text_end = words.first[text : text + 2].tolist()
                for window in self._listed_under(ranks[position]):
                    n_words = min(
                        int(self._windows.n_words[window]), text_end - text_start
                    )
                    size = n_words - width + 1
                    min_overlap = self._needed[window]
                    # Length filter: a text shorter than the window may have too few shingles.
                    if size < min_overlap:
                        continue
                    first = max(
                        text_start, position - size + 1, checked_until.get(window, 0)
                    )
                    last = min(position, text_end - n_words)
                    context = ranks[first : last + size]
                    # Positional filter: the other shared shingles must rank after the rarest one.
                    if (
                        first > last
                        or np.count_nonzero(context >= ranks[position]) < min_overlap
                    ):
                        continue
                    checked_until[window] = last + 1
                    for start in self._containing(
                        window, context.tolist(), size, first
                    ):
                        if self._spelled_alike(window, words, start, n_words):
                            item = self._windows.item[window]
                            yield text, item, start - text_start, start - text_start + n_words

    def _listed_under(self, rank: int) -> list[int]:
        end = self._end_listed[rank]
        return self._listed[end - self._n_listed[rank] : end].tolist()

    def _containing(
        self, window: int, ranks: list[int], size: int, offset: int
    ) -> Iterator[int]:
        """Yield the start of each span of ``size`` shingles that meets the containment threshold.

        ``offset`` is the word position of the first element of ``ranks``.
        """
        start = self._windows.start[window]
        n_shingles = self._windows.n_shingles[window]
        targets = set(
            self._rank[self._windows.shingle_at[start : start + n_shingles]].tolist()
        )
        min_overlap = int(self._needed[window])
        match_counts = Counter()
        for i, incoming_rank in enumerate(ranks):
            if incoming_rank in targets:
                match_counts[incoming_rank] += 1
            if i + 1 >= size:
                if len(match_counts) >= min_overlap:
                    yield offset + i + 1 - size
                outgoing_rank = ranks[i + 1 - size]
                match_counts[outgoing_rank] -= 1
                if match_counts[outgoing_rank] <= 0:
                    del match_counts[outgoing_rank]

    def _spelled_alike(
        self, window: int, words: TokenizedTexts, start: int, n_words: int
    ) -> bool:
        if not self._word_for_word:
            return True
        window_start = self._windows.start[window]
        window_length = self._windows.n_words[window]
        expected_words = self._windows.words.spelled(
            window_start, window_start + window_length
        )
        return expected_words == words.spelled(start, start + n_words)
