"""Language identification using error-correcting output codes over character n-grams.

Each language has a codeword, and one logistic classifier per bit predicts that bit from the hashed n-grams of a
whole text. The classifiers are fitted on short passages of a bounded sample; prediction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyworks.llm import arrays, output_codes
from tallyworks.llm.characters import to_code_points, match_char_class
from tallyworks.llm.frames import Arrays, quoted_col, compute_columns, utf8_col
from tallyworks.llm.training_sample import (
    SampleLimits,
    text_metadata_columns,
    draw_sample,
)
from tallyworks.llm.words import Words

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_HASH_BITS = 18
# The 32-bit multiplier for Fibonacci hashing.
NGRAM_BASE = np.uint32(0x9E3779B1)
# Cap the effective text length in feature scaling so that long mixed-language texts stay ambiguous.
FULL_EVIDENCE_LENGTH = 100
CHARACTERS_PER_BATCH = 2**16

DEFAULT_SAMPLE_BOUND = SampleLimits(texts=20_000, text_bytes=8 * 2**20)
WORDS_PER_PASSAGE = 6
PASSAGES_PER_BATCH = 2_048
LEARNING_RATE = 1.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: `languages`, their `code` matrix and `bit_weights`, and classifier `weights` per hashed n-gram."""

    languages: tuple[str, ...]
    code: np.ndarray
    bit_weights: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    sample_limits: SampleLimits = DEFAULT_SAMPLE_BOUND,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a sample of rows with both text and a label. If there are none, the model has no languages."""
    texts = docs.select(
        utf8_col(text_column).alias("text"),
        quoted_col(label_column).cast("string").alias("label"),
    )
    sample = draw_sample(
        texts.select("label", *text_metadata_columns(col("text"))), texts, sample_limits
    )
    languages, labels = np.unique(
        np.array(sample["label"].to_pylist(), object), return_inverse=True
    )
    code = output_codes.build_code_matrix(len(languages))

    passages, source_rows = _split_into_passages(sample["text"])
    order = np.random.default_rng(0).permutation(len(passages))
    passages = passages.take(order)
    labels = labels[source_rows[order]]
    weights, margins = _fit_bit_classifiers(passages, code, labels)
    arrays.release_memory()
    return LanguageModel(
        tuple(languages), code, output_codes.bit_weights(code, margins, labels), weights
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score_gap: float = 0.2,
    text_column: str = "text",
) -> DataFrame:
    """Add the predicted language `lang_pred`, its `score` from 0 to 1, and an `ambiguous` flag.

    A text is ambiguous if its top two scores differ by less than `min_score_gap`. Ties go to the language that
    sorts first. Texts that are null or contain no letters are labelled `und`, scored 0 and flagged as ambiguous,
    as are all texts if the model has no languages.
    """

    def predict(texts: pa.Array) -> Arrays:
        letters, offsets = _extract_letters(texts)
        valid_rows = np.flatnonzero(
            arrays.row_sums(letters != 0, offsets) & bool(model.languages)
        )
        predictions = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        score_gaps = np.full(len(texts), -np.inf)
        if len(valid_rows):
            margins = _compute_margins(
                model.weights, list(_hash_ngrams(letters, offsets)), offsets
            )[valid_rows]
            predictions[valid_rows], scores[valid_rows], score_gaps[valid_rows] = (
                output_codes.decode(model.code, model.bit_weights, margins)
            )
        return (
            pa.array([*model.languages, UNDETERMINED]).take(predictions),
            scores,
            score_gaps < min_score_gap,
        )

    schema = "lang_pred string, score double, ambiguous boolean"
    return docs.withColumns(compute_columns(predict, schema, utf8_col(text_column)))


def _extract_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's lowercased letters as a ragged array, with a 0 separator after every run of letters."""
    code_points, offsets = to_code_points(pc.utf8_lower(texts))
    code_points = np.insert(code_points, offsets[1:], 0)
    offsets = offsets + np.arange(len(offsets))
    is_letter = match_char_class(code_points, np.char.isalpha)
    selected_indices = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    return (code_points * is_letter)[selected_indices], np.searchsorted(
        selected_indices, offsets
    )


def _hash_ngrams(letters: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, yield the feature index of the n-gram ending at each character. Texts are left-padded with zeros."""
    text_starts = offsets[:-1][np.diff(offsets) > 0]
    hashes = np.ones(len(letters), np.uint32)
    for _ in range(MAX_NGRAM_LENGTH):
        hashes = (hashes * NGRAM_BASE + letters) * NGRAM_BASE
        yield hashes >> np.uint32(32 - FEATURE_HASH_BITS)
        letters = np.roll(letters, 1)
        letters[text_starts] = 0


def _compute_feature_scales(offsets: np.ndarray) -> np.ndarray:
    """Compute the length normalization factor for each text's n-gram features."""
    lengths = np.maximum(np.diff(offsets), 1)[:, None]
    return np.sqrt(np.minimum(lengths, FULL_EVIDENCE_LENGTH)) / lengths


def _compute_margins(
    weights: np.ndarray, feature_indices: list[np.ndarray], offsets: np.ndarray
) -> np.ndarray:
    """Compute every classifier's margin for each text."""
    sums = np.zeros((len(offsets) - 1, weights.shape[1]))
    for start in range(0, offsets[-1], CHARACTERS_PER_BATCH):
        stop = min(start + CHARACTERS_PER_BATCH, offsets[-1])
        contributions = weights.take(feature_indices[0][start:stop], axis=0)
        for indices in feature_indices[1:]:
            contributions += weights.take(indices[start:stop], axis=0)
        sums += arrays.row_sums(contributions, offsets.clip(start, stop) - start)
    return sums * _compute_feature_scales(offsets)


def _split_into_passages(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts into passages of up to `WORDS_PER_PASSAGE` words and return them with their source row indices."""
    words = Words(texts)
    rows = arrays.owners(words.offsets)
    first_word_indices = np.flatnonzero(
        (np.arange(len(words)) - words.offsets[rows]) % WORDS_PER_PASSAGE == 0
    )
    passage_offsets = np.append(words.starts[first_word_indices], len(words.data))
    return (
        arrays.to_binary(words.data, passage_offsets).cast(pa.large_string()),
        rows[first_word_indices],
    )


def _fit_bit_classifiers(
    passages: pa.Array, code: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit logistic regressions in one AdaGrad epoch. Return the weights and each passage's pre-update margins."""
    weights = np.zeros((2**FEATURE_HASH_BITS, code.shape[1]), np.float32)
    squared_gradient_sums = np.full(weights.shape, 0.01, np.float32)
    margins = np.zeros((len(passages), code.shape[1]), np.float32)
    batch_size = min(PASSAGES_PER_BATCH, len(passages) // 64 + 1)
    for start in range(0, len(passages), batch_size):
        batch = slice(start, start + batch_size)
        letters, offsets = _extract_letters(passages[batch])
        feature_indices = list(_hash_ngrams(letters, offsets))
        target_bits = code[labels[batch]]
        margins[batch] = _compute_margins(weights, feature_indices, offsets)
        residuals = (
            target_bits
            * np.exp(-np.logaddexp(0, target_bits * margins[batch]))
            * _compute_feature_scales(offsets)
        )

        feature_indices, rows = np.concatenate(feature_indices).astype(
            np.int64
        ), np.tile(arrays.owners(offsets), len(feature_indices))
        is_active = np.bincount(feature_indices, minlength=len(weights)) > 0
        active_features = np.flatnonzero(is_active)
        compact_indices = (np.cumsum(is_active) - 1)[feature_indices]
        for bit, bit_residuals in enumerate(residuals.T):
            gradient = np.bincount(
                compact_indices, bit_residuals.take(rows), len(active_features)
            )
            squared_gradient_sums[active_features, bit] += gradient**2
            weights[active_features, bit] += (
                LEARNING_RATE
                * gradient
                / np.sqrt(squared_gradient_sums[active_features, bit])
            )
    return weights, margins
