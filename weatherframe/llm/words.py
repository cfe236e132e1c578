"""Vectorized word tokenization and sliding-window hashing, without a Python object per word."""

import numpy as np
import pyarrow as pa

from weatherframe.llm.arrays import splitmix64, lengths_to_offsets, concat_ranges

# An alphabet maps each UTF-8 byte to a class. A word is a run of one class; class 0 is a delimiter.
NON_BLANK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
ALPHANUMERIC_OR_SYMBOLS = bytes(a + b for a, b in zip(NON_BLANK, ALPHANUMERIC))

_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across texts. Null text has no words.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at ``data[text_starts[t]]`` and
    has ``counts[t]`` words starting at index ``first[t]``. ``fold_case`` lowercases ASCII letters.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NON_BLANK, fold_case: bool = False
    ):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = b" ".join([b"", *encoded, b" " * 8])
        self.data = data.lower() if fold_case else data
        byte_classes = np.frombuffer(data.translate(alphabet), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        start_indices = np.flatnonzero(byte_classes[boundaries] != 0)
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def spelled(self, start: int, end: int) -> list[bytes]:
        """Return the bytes of each word in the index range ``[start, end)``."""
        bounds = zip(self.starts[start:end].tolist(), self.ends[start:end].tolist())
        return [self.data[left:right] for left, right in bounds]

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - width + 1, 0))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each full word. Different seeds give independent hashes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunks = (
                uint64_view[offsets] & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return splitmix64(chunks ^ splitmix64(remaining_bytes + (seed << 32)))

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_chunks)
        offsets = self.starts[word_indices] + 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            hash_chunks(offsets, self.ends[word_indices] - offsets),
        )
        return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each sliding window of ``width`` hashes, indexed by window start.

    Each iteration merges two windows, at most doubling the width covered.
    """
    current_width = 1
    while current_width < width:
        shift = min(current_width, width - current_width)
        hashes = splitmix64(hashes[:-shift] * _HASH_MULTIPLIER + hashes[shift:])
        current_width += shift
    return hashes
