"""Logistic regression classifier for document quality, using full-text statistics and hashed word features."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import shuffle_key
from riskframe.llm.batches import to_byte_buffer, map_blocks, text_or_empty
from riskframe.llm.words import distinct, hash_words, hash_shingles
from riskframe.operators.matrices import to_arrays, to_matrix

# Maximum number of labelled documents randomly sampled for training. Their features take 12 MB.
MAX_TRAINING_ROWS = 20_000

# Byte classes whose frequencies are features. Two extra classes cover the remaining ASCII and all non-ASCII bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:",
    "!?",
    "'\"()-",
)
_NUM_STATISTICS = len(_BYTE_CLASSES) + 2 + 6
_WORD_BUCKETS = 128

_L2_PENALTY = 1.0
_MAX_ITERATIONS = 50


@dataclass(frozen=True)
class QualityClassifier:
    """Fitted weights for `extract_text_features`, and the fraction of good documents in the training set."""

    weights: np.ndarray
    intercept: float
    good_share: float

    def log_odds(self, text: Column | str) -> Column:
        """Return the log-odds that a document is good, based only on its text. Null is treated as empty."""
        return map_blocks(
            lambda texts: pa.array(
                (extract_text_features(texts) * self.weights).sum(axis=1)
                + self.intercept
            ),
            text_or_empty(text),
            "double",
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    key: str,
    text: str,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityClassifier:
    """Fit on a deterministic sample of the documents in `labels`, which has one `label` from 0 to 1 per `id`.

    With no labelled documents, the classifier predicts a probability of 0.5 for every text.
    """
    texts = docs.select(docs[key].alias("id"), text_or_empty(text).alias("text"))
    matched_labels = labels.join(texts.select("id").distinct(), "id", "left_semi")
    sampled_labels = matched_labels.orderBy(shuffle_key("quality", "id"), "id").limit(
        max_training_rows
    )
    features = map_blocks(
        lambda block: to_arrays(extract_text_features(block)),
        F.col("text"),
        "array<float>",
    )
    training_rows = texts.join(F.broadcast(sampled_labels), "id").select(
        "id", "label", features.alias("features")
    )
    sample = (
        training_rows.groupBy("id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("id")
    )
    if not sample.num_rows:
        return QualityClassifier(np.zeros(_NUM_STATISTICS + _WORD_BUCKETS), 0.0, 0.5)
    return _fit_logistic(
        to_matrix(sample["features"].combine_chunks()), sample["label"].to_numpy()
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute byte class frequencies, repetition metrics, lengths and hashed word frequencies for each text.

    Relative frequencies are square-root transformed to stabilise their variance.
    """
    byte_to_class = np.where(
        np.arange(256) < 128, len(_BYTE_CLASSES), len(_BYTE_CLASSES) + 1
    )
    for class_id, chars in enumerate(_BYTE_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    data, offsets = to_byte_buffer(texts)

    byte_counts = np.zeros((len(texts), 256))
    word_counts = np.zeros((len(texts), _WORD_BUCKETS))
    repeats = np.zeros((len(texts), 3))
    for row, words in enumerate(hash_words(texts)):
        byte_counts[row] = np.bincount(
            data[offsets[row] : offsets[row + 1]], minlength=256
        )
        word_counts[row] = np.bincount(
            words.view(np.int64) & (_WORD_BUCKETS - 1), minlength=_WORD_BUCKETS
        )
        trigrams = hash_shingles(words, 3)
        adjacent_repeats = np.count_nonzero(words[1:] == words[:-1])
        repeats[row] = (
            adjacent_repeats,
            len(words) - len(distinct(words)),
            len(trigrams) - len(distinct(trigrams)),
        )

    n_bytes = byte_counts.sum(axis=1, keepdims=True) + 1
    n_words = word_counts.sum(axis=1, keepdims=True) + 1
    class_counts = byte_counts @ np.eye(byte_to_class.max() + 1)[byte_to_class]
    ratios = np.hstack(
        [
            class_counts / n_bytes,
            repeats / n_words,
            word_counts.max(axis=1, keepdims=True) / n_words,
        ]
    )
    log_lengths = np.log(np.hstack([n_words, n_bytes / n_words]))
    return np.hstack(
        [np.sqrt(ratios), log_lengths, np.sqrt(word_counts / n_words)]
    ).astype(np.float32)


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> QualityClassifier:
    """Fit an L2-regularised logistic regression using the damped Newton method.

    Text statistics are standardised but word frequencies are not, so the many word features only have an effect when
    there are many labels.
    """
    mean = features.mean(axis=0, dtype=float)
    scale = np.ones(features.shape[1])
    scale[:_NUM_STATISTICS] = np.maximum(
        features[:, :_NUM_STATISTICS].std(axis=0), 0.05
    )
    design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])

    def loss(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + _L2_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probabilities = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + _L2_PENALTY * weights
        )
        if np.abs(step).max() < 1e-5:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    coefficients = weights[:-1] / scale
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)
    return QualityClassifier(
        coefficients, float(weights[-1] - coefficients @ mean), float(positive_rate)
    )
