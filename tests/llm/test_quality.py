"""Test quality classifier training and scoring on synthetic texts."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_df
from tests.llm.helpers import create_documents_df, generate_text
from weatherframe.llm.network import fit_temperature, fit_mlp
from weatherframe.llm.quality import (
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from weatherframe.llm.word_vectors import learn_word_vectors, pool_word_vectors


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id bigint, quality int", rows)


def make_example_text(seed, n_words=80):
    """Generate a text. Every fourth seed gives low-quality text: a list or one repeated word."""
    text = generate_text(seed, n_words, n_distinct=300)
    return {0: text.replace(" ", " | "), 4: f"w{seed} " * n_words}.get(seed % 8, text)


@pytest.fixture(scope="module")
def model(spark):
    corpus = create_documents_df(
        spark, [(n, make_example_text(n)) for n in (1, *range(600))] + [(None, "x")]
    )
    labels = [(n, int(n % 4 > 0)) for n in range(600)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (9999, 0),
    ]
    return train_quality_model(
        corpus, create_labels_df(spark, [*labels, (None, 0)]), max_training_rows=400
    )


def test_classifies_held_out_texts(spark, model):
    holdout_df = create_documents_df(
        spark, {n: make_example_text(n) for n in range(600, 1000)}
    )
    accepted_ids = {
        row.doc_id for row in filter_by_quality(holdout_df, model).collect()
    }
    assert len(accepted_ids ^ {n for n in range(600, 1000) if n % 4}) <= 4


def test_scoring_handles_edge_case_rows_and_uses_full_text(spark, model):
    junk_after_prose = f"{make_example_text(1, 2000)} {make_example_text(8, 300_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, junk_after_prose),
        (4, make_example_text(1)),
        (4, make_example_text(1)),
        (None, ""),
    ]
    scores = [
        row.score
        for row in score_quality(create_documents_df(spark, rows), model).collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[3] == pytest.approx(
        scores[4]
    )
    assert scores[2] < 0.5 < scores[3]


@pytest.mark.parametrize(
    "known, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (1, 0)], 1 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, known, score):
    corpus = create_documents_df(spark, {1: "a b", 2: None})
    scored_df = score_quality(
        corpus, train_quality_model(corpus, create_labels_df(spark, known))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)


def test_word_vectors_reflect_shared_context_regardless_of_partitioning(spark):
    texts = ["heavy rain falls", "heavy snow falls", "fresh bread smells"] * 5
    corpus = create_documents_df(spark, list(enumerate(texts)))
    vectors = learn_word_vectors(corpus.coalesce(1))
    assert (vectors == learn_word_vectors(corpus.repartition(4))).all()
    rain, snow, bread = pool_word_vectors(pa.array(["rain", "snow", "bread"]), vectors)[
        :, : vectors.shape[1]
    ]
    assert rain @ snow > rain @ bread + 0.25


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(3000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    network = fit_mlp(features[:2000], labels[:2000])
    assert (
        (network.probabilities(features[2000:]) >= 0.5) == labels[2000:]
    ).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    outcomes = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, outcomes) == pytest.approx(3, rel=0.1)
