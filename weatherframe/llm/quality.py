"""Text quality scoring with pooled word vectors and a small MLP classifier."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from weatherframe.llm.arrays import from_binary, to_binary
from weatherframe.llm.frames import measured, sample_by_id, with_text_udf_column
from weatherframe.llm.network import MlpClassifier, fit_mlp
from weatherframe.llm.word_vectors import learn_word_vectors, pool_word_vectors

MAX_TRAINING_ROWS = 50_000


class QualityModel(NamedTuple):
    """A fixed-size word vector table (8 MB by default) and the classifier trained on top of it."""

    word_vectors: np.ndarray
    network: MlpClassifier


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Train a binary text quality classifier from ``labels`` (doc_id, quality of 0 or 1).

    Word vectors are learned unsupervised from all documents. The classifier is fitted and
    calibrated on at most ``max_training_rows`` labelled documents, sampled by id hash. Only their
    pooled vectors, about 270 bytes each, are collected to the driver.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Documents and labels
    are deduplicated by id, and conflicting labels resolve to 0. Unless both classes are present,
    the model predicts a constant score, which is 0.5 for an empty training set.
    """
    vectors = learn_word_vectors(documents)
    n_features = pool_word_vectors(pa.array([""]), vectors).shape[1]

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_binary(
            pool_word_vectors(texts, vectors).ravel(),
            np.arange(len(texts) + 1) * n_features,
        )

    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = sample_by_id(valid_labels, "doc_id", max_training_rows)
    labelled_docs = documents.select("doc_id", "text").join(
        measured(sampled_labels), "doc_id"
    )
    examples = (
        with_text_udf_column(labelled_docs, "features", extract_features, "binary")
        .groupBy(xxhash64("doc_id").alias("draw"), "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = from_binary(examples["features"], np.float32).reshape(-1, n_features)
    return QualityModel(vectors, fit_mlp(features, examples["quality"].to_numpy()))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column: the probability of high quality, based only on the full text.

    Null text is treated as empty. Every row is scored, regardless of its id or any duplicates.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.network.probabilities(pool_word_vectors(texts, model.word_vectors)),
            pa.float64(),
        )

    return with_text_udf_column(documents, "score", score, "double")


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    scored = score_quality(documents.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") >= min_score).select("row.*")
