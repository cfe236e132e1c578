"""Test near-duplicate clustering on synthetic documents against an all-pairs reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_df
from tests.llm import plain
from tests.llm.helpers import create_documents_df, generate_text
from weatherframe.llm import jaccard_join
from weatherframe.llm.components import connected_components
from weatherframe.llm.jaccard_join import deduplicate_by_cluster, similarity_classes
from weatherframe.llm.minhash import Banding, Shingles, choose_banding


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def collect_clusters(spark, texts, **options):
    rows = similarity_classes(create_documents_df(spark, texts), **options).collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.class_id, row.n_links) for row in rows}


def test_chooses_strictest_banding_that_meets_target_recall():
    assert choose_banding(0.8, 0.9999, 192) == (31, 6)
    assert (
        Banding(30, 6).recall(0.8) < 0.9999
        and Banding(192 // 7, 7).recall(0.8) < 0.9999
    )
    with pytest.raises(ValueError):
        choose_banding(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    full_texts = [generate_text(seed, 104) for seed in range(1000)]
    prefixes = [" ".join(text.split()[:84]) for text in full_texts]
    left, right = (
        Shingles(pa.array(t), 5).band_hashes(Banding(31, 6))
        for t in (full_texts, prefixes)
    )
    assert (left == right).mean() == pytest.approx(0.8**6, abs=0.01)
    assert (left == right).any(axis=1).all() and not (
        left == np.roll(right, 1, axis=0)
    ).any()


@pytest.mark.parametrize("slice_shingles", [2**19, 10_000])
def test_finds_all_links_in_large_clusters_and_chains(spark, slice_shingles):
    texts = {n: generate_text(n, 120) for n in range(300)}
    texts |= {
        1000 + n: apply_random_edits(texts[7], n % 250, n % 5) for n in range(400)
    }
    chain_words = generate_text(-999, 900).split()
    texts |= {
        2000 + n * 37 % 61: " ".join(chain_words[10 * n : 10 * n + 120])
        for n in range(61)
    }
    clusters = collect_clusters(spark, texts, slice_shingles=slice_shingles)
    assert clusters == plain.compute_similarity_clusters(texts)
    assert {clusters[doc_id][0] for doc_id in range(2000, 2061)} == {2000}


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_cluster_avoids_pairwise_comparison(spark, monkeypatch, count_links):
    original_verify = jaccard_join._verify
    candidate_counts = []

    def count_and_verify(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", count_and_verify)
    template = generate_text(1, 300)
    texts = {n: f"{template} number{n}" for n in range(10, 3010)}
    texts |= {
        1: apply_random_edits(template, 1, 6),
        2: apply_random_edits(apply_random_edits(template, 1, 6), 2, 6),
    }
    actual = similarity_classes(
        create_documents_df(spark, texts), count_links=count_links
    ).collect()
    link_counts = dict.fromkeys(texts, 3000) | {1: 3001, 2: 1}
    assert sorted(actual) == [
        (n, 1, link_counts[n])[: 2 + count_links] for n in sorted(texts)
    ]
    assert sum(candidate_counts) < 3 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1, 104).split()
    texts = {1: " ".join(words), 2: " ".join(words[:84]), 3: " ".join(words[21:])}
    assert collect_clusters(spark, texts) == {1: (1, 1), 2: (1, 1), 3: (3, 0)}


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 300_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Été  b"),
        (5, "été\tB"),
        (6, "été b c"),
    ]
    rows += [
        (7, long_text),
        (7, long_text),
        (8, apply_random_edits(long_text, 1, 500)),
        (9, long_text[:100_000]),
        (None, long_text),
    ]
    expected = {1: (1, 2), 2: (1, 2), 3: (1, 2), 4: (4, 1), 5: (4, 1), 6: (6, 0)}
    assert collect_clusters(spark, rows) == expected | {7: (7, 1), 8: (7, 1), 9: (9, 0)}


def test_deduplication_keeps_one_document_per_cluster(spark):
    corpus = create_documents_df(spark, [(3, "a"), (2, "a"), (4, "b"), (None, "a")])
    deduplicated_df = deduplicate_by_cluster(corpus, similarity_classes(corpus))
    assert {row.doc_id for row in deduplicated_df.collect()} == {2, 4, None}


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((900, n) for n in range(500, 800)), (1000, 1000)]
    roots = dict(
        connected_components(
            create_df(spark, "node bigint, root bigint", edges)
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 800), 900], 500
    )
