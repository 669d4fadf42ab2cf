"""Cross-polytope LSH with fast Hadamard rotations and multiprobe (Andoni et al., 2015)."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

MIN_WIDTH = 64
NUM_PROBE_VERTICES = 4
BUCKETS_PER_VECTOR = 100
CALIBRATION_PAIRS = 2_000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    width = len(columns)
    source = np.ascontiguousarray(columns / math.sqrt(width))
    target = np.empty(columns.shape, columns.dtype)
    for level in range(width.bit_length() - 1):
        inputs = source.reshape(2**level, 2, -1)
        outputs = target.reshape(2**level, 2, -1)
        np.add(inputs[:, 0], inputs[:, 1], out=outputs[:, 0])
        np.subtract(inputs[:, 0], inputs[:, 1], out=outputs[:, 1])
        source, target = target, source
    return source


class CrossPolytopeHash:
    """LSH tables that bucket a vector by its nearest signed axis after each of several rotations.

    `axes` specifies how many of the `width` axes are considered for each rotation.
    """

    def __init__(
        self, width: int, axes: Sequence[int], tables: int, probes: int, seed: int = 0
    ):
        self.width = width
        self.axes = axes
        self.tables = tables
        self.probes = min(probes, NUM_PROBE_VERTICES ** len(axes))
        # A rotation is three rounds of sign flips and transforms. The first densifies the vector, so it is shared.
        rng = np.random.default_rng(seed)
        signs = np.float32([-1, 1])
        self._first_signs = rng.choice(signs, (width, 1))
        self._signs = rng.choice(signs, (tables, len(axes), 2, width, 1))

    @classmethod
    def sized_for(
        cls, count: int, dimensions: int, cosine: float, recall: float, probes: int
    ) -> CrossPolytopeHash:
        """Size the tables for `count` vectors so a pair with similarity `cosine` collides with probability `recall`.

        Larger inputs get more buckets to limit false positives, and more tables to maintain recall. A pair's
        per-table collision probability depends only on its angle, so it is estimated from random pairs.
        """
        width = max(MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        axes = [width]
        while (
            growth_factor := BUCKETS_PER_VECTOR
            * count
            / math.prod(2 * num_axes for num_axes in axes)
        ) > 1:
            axes.append(
                min(max(math.ceil(growth_factor / 2), NUM_PROBE_VERTICES // 2), width)
            )
        left, orthogonal = np.random.default_rng(0).standard_normal(
            (2, CALIBRATION_PAIRS, width), np.float32
        )
        left = normalize_vectors(left)
        orthogonal = normalize_vectors(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = cosine * left + (1 - cosine**2) ** 0.5 * orthogonal
        single_table = cls(width, axes, 1, probes)
        left_keys, right_keys = (
            single_table.buckets(side)[:, 0] for side in (left, right)
        )
        misses = np.count_nonzero(
            ~(
                probes_hit_bucket(left_keys, right_keys)
                | probes_hit_bucket(right_keys, left_keys)
            )
        )
        num_tables = math.ceil(
            math.log(1 - recall) / math.log((misses + 1) / (CALIBRATION_PAIRS + 2))
        )
        return cls(width, axes, num_tables, probes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return, per vector and table, the primary bucket followed by those most likely to hold a near neighbor."""
        columns = hadamard_transform(np.float32(vectors.T) * self._first_signs)
        buckets = np.empty((len(vectors), self.tables, self.probes), np.int64)
        for table, rotations in enumerate(self._signs):
            keys = np.zeros((len(vectors), 1), np.int64)
            costs = np.zeros((len(vectors), 1), np.float32)
            for sign_flips, num_axes in zip(rotations, self.axes):
                rotated = columns
                for signs in sign_flips:
                    rotated = hadamard_transform(rotated * signs)
                vertices, gaps = _nearest_vertices(rotated[:num_axes].T)
                keys = (
                    keys[:, :, None] * (2 * self.width) + vertices[:, None]
                ).reshape(len(vectors), -1)
                costs = (costs[:, :, None] + gaps[:, None]).reshape(len(vectors), -1)
                best_probes = np.argsort(costs, kind="stable")[:, : self.probes]
                keys = np.take_along_axis(keys, best_probes, 1)
                costs = np.take_along_axis(costs, best_probes, 1)
            buckets[:, table] = keys * self.tables + table
        return buckets

    def table_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return the hash table index of each bucket."""
        return buckets % self.tables


def probes_hit_bucket(
    query_buckets: np.ndarray, candidate_buckets: np.ndarray
) -> np.ndarray:
    """Return, per pair, whether the query probes the candidate's primary bucket within one table."""
    return (query_buckets == candidate_buckets[:, :1]).any(axis=1)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first so that squaring does not overflow or underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest_vertices(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest signed axes and the gap between each projection and the largest one."""
    rows = np.arange(len(rotated))
    projections = np.ascontiguousarray(np.hstack([rotated, -rotated]))
    vertices, top_projections = [], []
    for _ in range(NUM_PROBE_VERTICES):
        vertices.append(projections.argmax(axis=1))
        top_projections.append(projections[rows, vertices[-1]])
        projections[rows, vertices[-1]] = -np.inf
    return np.stack(vertices, axis=1), top_projections[0][:, None] - np.stack(
        top_projections, axis=1
    )
