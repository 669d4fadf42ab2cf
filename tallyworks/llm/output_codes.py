"""Error-correcting output codes (Dietterich and Bakiri, 1995) with loss-weighted decoding (Escalera et al., 2010).

Each class has a codeword of +1 and -1 values, and one binary classifier per bit produces that bit's margin.
"""

from __future__ import annotations

import math

import numpy as np

MAX_EXHAUSTIVE_CLASSES = 5
BITS_PER_DOUBLING = 8
NUM_RANDOM_CODE_TRIALS = 200


def build_code_matrix(num_classes: int) -> np.ndarray:
    """Build one codeword per class: an exhaustive code for few classes, otherwise the best of many balanced random codes."""
    if num_classes <= MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 2 ** max(num_classes - 1, 0))
        return np.float32(2 * (splits >> np.arange(num_classes)[:, None] & 1) - 1)
    rng = np.random.default_rng(0)
    num_bits = math.ceil(BITS_PER_DOUBLING * math.log2(num_classes))
    balanced_splits = np.tile(
        np.float32(np.arange(num_classes) % 2 * 2 - 1)[:, None], num_bits
    )
    return max(
        (rng.permuted(balanced_splits, axis=0) for _ in range(NUM_RANDOM_CODE_TRIALS)),
        key=least_distance,
    )


def least_distance(code: np.ndarray) -> int:
    """Return the minimum Hamming distance between codewords. Fewer than half that many bit errors are correctable."""
    agreement = (code @ code.T)[np.triu_indices(len(code), 1)]
    return int(code.shape[1] - agreement.max()) // 2


def bit_weights(
    code: np.ndarray, margins: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Weight each bit by its classifier's accuracy on each class, normalized to sum to 1 per class."""
    correct_counts = np.ones(code.shape)
    np.add.at(correct_counts, labels, margins * code[labels] > 0)
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def decode(
    code: np.ndarray, weights: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of margins, return the class with the lowest weighted logistic loss, its probability and score gap.

    The score gap is the difference between the top two probabilities. All bits use the same features, so the odds
    between two classes depend on the mean, not the sum, of the margins where their codewords differ.
    """
    distances = sum(
        np.logaddexp(0, -bit * margins) @ (weights * (code == bit)).T for bit in (1, -1)
    )
    inverse_temperature = code.shape[1] / least_distance(code) if len(code) > 1 else 1
    exp_scores = np.exp(
        (distances.min(axis=1, keepdims=True) - distances) * inverse_temperature
    )
    sorted_probs = np.sort(
        np.pad(exp_scores / exp_scores.sum(axis=1, keepdims=True), ((0, 0), (1, 0)))
    )
    return (
        distances.argmin(axis=1),
        sorted_probs[:, -1],
        sorted_probs[:, -1] - sorted_probs[:, -2],
    )
