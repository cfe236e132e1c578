"""Tests for benchmark decontamination, using a synthetic benchmark."""

import math
from functools import partial

import pytest

from tests.helpers import create_df
from tests.llm import plain
from tests.llm.helpers import create_documents_df, generate_text
from weatherframe.llm.decontamination import drop_contaminated, find_benchmark_passages
from weatherframe.llm.prefix_index import MatchConfig


@pytest.fixture(params=[100, 0], ids=["broadcast", "shuffled"])
def find_passages(request):
    return partial(find_benchmark_passages, max_broadcast_parts=request.param)


def create_benchmark_df(spark, items):
    return create_df(spark, "item_id bigint, text string", items)


def get_matched_positions(row):
    return {
        pos for passage in row.passages for pos in range(passage.start, passage.end)
    }


@pytest.mark.parametrize("part_bytes", [10**6, 400])
def test_matches_reference_implementation_on_small_vocabulary(
    spark, find_passages, part_bytes
):
    texts = {n: generate_text(n, n % 70, n_distinct=4) for n in range(200)}
    items = [(n, generate_text(-n, 5 + n, n_distinct=4)) for n in range(1, 20)]
    items += [(20, "W3, w3"), (21, "w0 " * 9), (22, "w9")]
    input_dfs = create_documents_df(spark, texts), create_benchmark_df(spark, items)
    actual = find_passages(*input_dfs, MatchConfig(7), part_bytes=part_bytes).collect()
    expected = plain.find_benchmark_matches(texts, items, 7)
    assert {
        row.doc_id: (get_matched_positions(row), row.item_ids) for row in actual
    } == expected
    assert all(row.n_hit == len(get_matched_positions(row)) for row in actual)


@pytest.mark.parametrize("containment", [0.6, 1.0])
def test_candidate_filters_keep_all_spans_meeting_containment_threshold(
    spark, find_passages, containment
):
    texts = {n: generate_text(n, n % 40, n_distinct=5) for n in range(150)}
    items = [(n, generate_text(1000 + n, 3 + n, n_distinct=5)) for n in range(12)]

    def iter_matched_positions(words, item_words):
        item_bigrams = set(plain.sliding_windows(item_words, 2))
        span_size = min(len(item_words), len(words))
        for start, span in enumerate(plain.sliding_windows(words, span_size)):
            shared_bigrams = item_bigrams & set(plain.sliding_windows(span, 2))
            if len(shared_bigrams) >= math.ceil(
                round(containment * len(item_bigrams), 9)
            ):
                yield from range(start, start + span_size)

    expected = {
        doc_id: {
            pos
            for _, item in items
            for pos in iter_matched_positions(text.split(), item.split())
        }
        for doc_id, text in texts.items()
    }
    whole_item_config = MatchConfig(10**6, 2, containment, word_for_word=False)
    report_df = find_passages(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        whole_item_config,
    )
    assert {
        row.doc_id: get_matched_positions(row) for row in report_df.collect()
    } == expected
    assert any(expected.values())


def test_contamination_threshold_is_five_percent_of_words(spark, find_passages):
    item = generate_text(1, 13)
    texts = {1: "x " * 247 + item, 2: "x " * 248 + item, 3: item.partition(" ")[2]}
    texts[4] = "x " * 500_000 + item.upper().replace(" ", "_")
    corpus_df = create_documents_df(spark, texts)
    report_df = find_passages(corpus_df, create_benchmark_df(spark, [(1, item)]))
    actual = sorted(report_df.select("doc_id", "n_hit", "contaminated").collect())
    assert actual == [(1, 13, True), (2, 13, False), (3, 0, False), (4, 13, False)]
    assert sorted(
        row.doc_id for row in drop_contaminated(corpus_df, report_df).collect()
    ) == [2, 3, 4]


def test_handles_nulls_duplicates_and_punctuation_only_text(spark, find_passages):
    rows = [(1, None), (2, "?!"), (3, "a b"), (3, "a b"), (None, "c"), (None, "d")]
    items = [(1, None), (2, "..."), (9, "a b"), (9, "a b"), (10, "b"), (None, "c")]
    corpus_df = create_documents_df(spark, rows)
    report_df = find_passages(corpus_df, create_benchmark_df(spark, items))
    actual_df = report_df.select("doc_id", "n_words", "n_hit", "item_ids").orderBy(
        "doc_id", "n_hit"
    )
    null_id_rows = [(None, 1, 0, []), (None, 1, 1, [])]
    assert actual_df.collect() == [
        *null_id_rows,
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 2, 2, ["10", "9"]),
    ]
    assert {row.text for row in drop_contaminated(corpus_df, report_df).collect()} == {
        None,
        "?!",
        "d",
    }


def test_empty_benchmark_flags_no_documents(spark, find_passages):
    report_df = find_passages(
        create_documents_df(spark, {1: "a b c"}), create_benchmark_df(spark, [])
    )
    assert report_df.select("n_words", "n_hit", "contaminated").collect() == [
        (3, 0, False)
    ]


def test_empty_corpus_returns_no_rows(spark, find_passages):
    assert (
        find_passages(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, "a b c")])
        ).collect()
        == []
    )
