"""Test word tokenization and hashing against a regex-based reference."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from weatherframe.llm.arrays import iter_sorted_groups, iter_text_chunks
from weatherframe.llm.frames import configure_arrow_batch_size
from weatherframe.llm.words import (
    ALPHANUMERIC,
    NON_BLANK,
    TokenizedTexts,
    window_hashes,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB9 \t\n\x0b\x1c\x00_.é\u00a0😀", max_size=60), max_size=5
)


@pytest.mark.parametrize(
    "alphabet, fold_case, split",
    [
        (NON_BLANK, False, plain.words_of),
        (ALPHANUMERIC, True, plain.alphanumeric_words),
    ],
)
@settings(deadline=None, derandomize=True, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(alphabet, fold_case, split, texts, width):
    tokenized = TokenizedTexts(pa.array(texts * 2, pa.string()), alphabet, fold_case)
    expected = [split(text) for text in texts * 2]
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert tokenized.spelled(0, len(tokenized)) == [
        word.encode() for words in expected for word in words
    ]
    windows = [
        window for words in expected for window in plain.sliding_windows(words, width)
    ]
    hashes = window_hashes(tokenized.hashes(), width)[
        tokenized.window_starts(width)
    ].tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        "x" * position + "y" + "x" * (199 - position) for position in range(200)
    ]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == 200


def test_chunking_does_not_split_individual_texts():
    texts = ["a" * 300_000, None, "b" * 2_000_000, "", "c"]
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts))]
    assert len(chunks) > 1 and sum(chunks, []) == texts


@pytest.mark.parametrize("own_setting, expected", [(None, "4m"), ("32m", "32m")])
def test_arrow_batch_size_is_reduced_unless_already_configured(
    spark, own_setting, expected
):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if own_setting:
        session.conf.set(config_key, own_setting)
    configure_arrow_batch_size(session)
    assert session.conf.get(config_key) == expected


def test_sorted_groups_can_span_batches():
    batches = [
        pa.record_batch({"key": pa.array(k, pa.int8())})
        for k in ([1, 2], [], [2], [2, 3])
    ]
    assert [
        group["key"].to_pylist() for group in iter_sorted_groups(batches, "key")
    ] == [[1], [2, 2, 2], [3]]
