"""Text quality classifier: a linear SVM on n-grams with naive Bayes scaling (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams in two feature namespaces: words and word shapes. Shapes
generalise to words and languages missing from the sample. Each binary feature is scaled by its log-count ratio
between positive and negative examples. The model is fitted on a bounded sample; scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.llm import arrays
from tallyworks.llm.characters import code_points_at, match_char_class
from tallyworks.llm.frames import (
    Arrays,
    quoted_col,
    compute_columns,
    iter_slices,
    utf8_col,
)
from tallyworks.llm.training_sample import (
    SampleLimits,
    text_metadata_columns,
    draw_sample,
)
from tallyworks.llm.words import Words
from tallyworks.operators.skew import lookup_join

LONGEST_WORD_NGRAM, LONGEST_SHAPE_NGRAM = 2, 3
# Word and shape n-grams are hashed into separate ranges of feature indices.
FEATURE_HASH_BITS = 18
NUM_FEATURES = 2 << FEATURE_HASH_BITS
MAX_EPOCHS = 30
TOLERANCE = 0.05
# Sigmoid slope, chosen so that a text on the SVM's positive margin scores 0.95.
SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """Hashed n-gram feature `weights`, premultiplied by the log-count ratios, and the `bias` term."""

    weights: np.ndarray
    bias: float


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    cost: float = 1.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the classifier on a sample of the documents labelled 1 (high quality) or 0 (low quality) in `labels`.

    Other labels, null ids and null texts are ignored. A text with both labels is an example of both classes.
    If the sample has only one class, the model always predicts it; if the sample is empty, every score is 0.5.

    Args:
        cost: the SVM's C parameter, which weights the hinge loss against the regularisation term.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"), utf8_col(text_column).alias("text")
    )
    doc_labels = labels.select(
        quoted_col(id_column).alias("id"),
        quoted_col(label_column).try_cast("int").alias("label"),
    )
    doc_labels = doc_labels.filter(
        col("id").isNotNull() & col("label").isin(0, 1)
    ).distinct()
    sample = draw_sample(
        lookup_join(
            texts.select("id", *text_metadata_columns(col("text"))), doc_labels, ["id"]
        ),
        texts,
        limits,
    )
    model = _fit(sample, cost)
    arrays.release_memory()
    return model


def _fit(sample: pa.Table, cost: float) -> QualityModel:
    targets = 2.0 * np.asarray(sample["label"]) - 1
    if len(set(targets)) < 2:
        return QualityModel(
            np.zeros(NUM_FEATURES, np.float32), float(targets[:1].sum())
        )

    examples = []
    for (batch,) in iter_slices([sample["text"]]):
        indices, values, offsets = extract_features(batch)
        examples += [
            (indices[start:end], values[start:end]) for start, end in pairwise(offsets)
        ]
    ratios = log_count_ratios([indices for indices, _ in examples], targets)
    for indices, values in examples:
        values *= ratios[indices]
    weights, bias = dual_coordinate_descent(examples, targets, NUM_FEATURES, cost)
    return QualityModel((weights * ratios).astype(np.float32), bias)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a `score` from 0 to 1 computed on the full text, and `predicted`: 1 if the score is at least 0.5, else 0.

    A null or empty text has no n-grams, so its score depends only on the bias.
    """

    def predict(texts: pa.Array) -> Arrays:
        indices, values, offsets = extract_features(texts)
        margins = (
            arrays.row_sums(np.float64(values) * model.weights[indices], offsets)
            + model.bias
        )
        scores = 0.5 + 0.5 * np.tanh(SCORE_SLOPE * margins / 2)
        return scores, np.int32(scores >= 0.5)

    return docs.withColumns(
        compute_columns(predict, "score double, predicted int", utf8_col(text_column))
    )


def extract_features(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature indices, values and per-text offsets. Word and shape features are L2-normalised separately."""
    words = Words(texts)
    hashes = words.hashes()
    rows = arrays.owners(words.offsets)
    namespaces = [
        (hashes, LONGEST_WORD_NGRAM),
        (_extract_word_shapes(words, hashes, rows), LONGEST_SHAPE_NGRAM),
    ]
    keys = [
        (2 * row + namespace) << FEATURE_HASH_BITS
        | (ngrams >> np.uint64(64 - FEATURE_HASH_BITS)).view(np.int64)
        for namespace, (tokens, max_n) in enumerate(namespaces)
        for row, ngrams in _hash_ngrams(tokens, rows, max_n)
    ]
    keys = np.sort(np.concatenate(keys))
    keys = keys[arrays.run_offsets(keys)[:-1]]
    offsets = np.searchsorted(keys, np.arange(2 * len(texts) + 1) << FEATURE_HASH_BITS)
    counts = np.diff(offsets)
    return (
        np.int32(keys & (NUM_FEATURES - 1)),
        np.repeat(np.float32(np.maximum(counts, 1) ** -0.5), counts),
        offsets[::2],
    )


def log_count_ratios(
    feature_indices: list[np.ndarray], targets: np.ndarray
) -> np.ndarray:
    """Return each feature's log ratio of relative frequency in positive vs. negative examples, with add-one smoothing."""
    counts = {target: np.ones(NUM_FEATURES) for target in (1, -1)}
    for indices, target in zip(feature_indices, targets):
        counts[target][indices] += 1
    positive_freq, negative_freq = (
        counts[target] / counts[target].sum() for target in (1, -1)
    )
    return np.log(positive_freq / negative_freq).astype(np.float32)


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    num_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit a hinge-loss SVM on sparse examples and return its weights and bias (Hsieh et al., 2008).

    The weights are a linear combination of the examples, with dual variables between 0 and `cost`. These are optimised
    one at a time until convergence or `MAX_EPOCHS`. The bias is the weight of a constant feature equal to 1.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    alphas = np.zeros(len(examples))
    squared_norms = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            gradient = targets[i] * (weights.take(indices) @ values + bias) - 1
            delta = (
                min(max(alphas[i] - gradient / squared_norms[i], 0), cost) - alphas[i]
            )
            if delta:
                alphas[i] += delta
                weights[indices] += delta * targets[i] * values
                bias += delta * targets[i]
                max_violation = max(max_violation, abs(delta) * squared_norms[i])
        if max_violation < TOLERANCE:
            break
    return weights, float(bias)


def _extract_word_shapes(
    words: Words, hashes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Hash each word's shape: its first and last character classes, and whether it repeats the previous word."""

    def get_char_classes(positions: np.ndarray) -> np.ndarray:
        code_points = code_points_at(words.data, positions)
        masks = [
            match_char_class(code_points, predicate)
            for predicate in (np.char.isupper, np.char.isalpha, np.char.isdigit)
        ]
        return np.select(masks, [ord("A"), ord("a"), ord("0")], code_points)

    is_repeat = np.ones(len(words), bool)
    is_repeat[arrays.run_offsets(rows, hashes)[:-1]] = False
    return arrays.combine(
        arrays.mix64(2 * get_char_classes(words.starts) + is_repeat),
        get_char_classes(words.ends - 1),
    )


def _hash_ngrams(
    tokens: np.ndarray, rows: np.ndarray, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and n-gram hashes for each n up to `max_n`, excluding n-grams that cross a text boundary."""
    ngrams = tokens
    yield rows, ngrams
    for shift in range(1, max_n):
        ngrams = arrays.combine(ngrams[:-1], tokens[shift:])
        is_same_row = rows[:-shift] == rows[shift:]
        yield rows[shift:][is_same_row], ngrams[is_same_row]
