"""Encoding of texts as token ids with a ``tokenizers`` vocabulary."""

import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from weatherframe.llm.arrays import byte_lengths, iter_chunk_bounds, to_lists

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# A plain word is a run of these letters, a run of this punctuation, or letters then punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = '!"#$%&()*+,-./:;=?@|'
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]*[{re.escape(_PUNCTUATION)}]*$"
_PROBE_TEXT = f" {_LETTERS}{_PUNCTUATION}  Tokens, it's 2026\tÉté!\n\nThe end. "

_MAX_CACHED_WORDS = 2**20
_WORDS_PER_STRING = 200
_BYTES_PER_CALL = 2**16


class TokenEncoder:
    """Produces exactly the tokenizer's ids, without special tokens. Null text yields no ids.

    If the tokenizer has an end-of-word suffix and ignores case and whitespace, a word's encoding is
    independent of its context. Each distinct word is then encoded once and cached, which is several
    times faster. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab().items() if suffix else ()
        self._word_ends = np.array(
            [token_id for token, token_id in vocabulary if token.endswith(suffix)]
        )
        self.by_word = bool(suffix) and self._agrees_on(pa.array([_PROBE_TEXT]))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        texts = texts.fill_null("").cast(pa.string())
        return self._word_by_word(texts) if self.by_word else self._whole(texts)

    def _agrees_on(self, texts: pa.Array) -> bool:
        runs = pa.array([_LETTERS, _PUNCTUATION])
        runs_are_single_words = len(self._runs(runs)) == len(runs)
        return runs_are_single_words and self._word_by_word(texts) == self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], _TOKEN_IDS_TYPE)]
        for start, end in iter_chunk_bounds(byte_lengths(texts) + 64, _BYTES_PER_CALL):
            batch = texts[start:end].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(encoded)

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        unique_words = words.dictionary
        is_plain = pc.match_substring_regex(unique_words, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain,
            pc.ascii_lower(pc.ascii_rtrim(unique_words, _PUNCTUATION)),
            unique_words,
        )
        suffixes = pc.if_else(is_plain, pc.utf8_ltrim(unique_words, _LETTERS), "")
        cache_indices = self._learn(pa.concat_arrays([stems, suffixes]))
        ids_by_part = self._known_ids.take(cache_indices.reshape(2, -1).T.ravel())
        ids_by_word = to_lists(
            ids_by_part.values, ids_by_part.offsets.to_numpy()[::2]
        ).take(words.indices)
        return to_lists(
            ids_by_word.values, ids_by_word.offsets.take(word_lists.offsets)
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of every input word."""
        if len(self._known) > _MAX_CACHED_WORDS:
            self._forget()
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, words]).dictionary_encode()
        new_words = dict_encoded.dictionary[n_cached:]
        is_run = np.asarray(
            pc.match_substring_regex(new_words, _PLAIN_WORD_PATTERN)
        ) & (byte_lengths(new_words) > 0)
        ids = pa.concat_arrays(
            [
                self._whole(new_words.filter(~is_run)),
                self._runs(new_words.filter(is_run)),
            ]
        )
        ordered_ids = ids.take(np.argsort(np.argsort(is_run, kind="stable")))
        self._known = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays([self._known_ids, ordered_ids])
        return dict_encoded.indices[n_cached:].to_numpy()

    def _runs(self, runs: pa.Array) -> pa.ListArray:
        """Encode letter or punctuation runs as joined strings; each has one end-of-word token."""
        offsets = np.append(np.arange(0, len(runs), _WORDS_PER_STRING), len(runs))
        ids = self._whole(pc.binary_join(to_lists(runs, offsets), " ")).flatten()
        return to_lists(
            ids, np.append(0, np.flatnonzero(np.isin(ids, self._word_ends)) + 1)
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )
