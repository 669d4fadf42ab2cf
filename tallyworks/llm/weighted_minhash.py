"""Improved consistent weighted sampling (Ioffe, 2010), banded for locality-sensitive hashing."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import numpy as np

from tallyworks.llm.arrays import combine, mix64

TABLE_BITS = 12
ELEMENTS_PER_STEP = 1024


class WeightedMinHash:
    """Draws samples that match between two weighted sets with probability equal to their weighted Jaccard similarity.

    Each element needs three random numbers per sample. They come from three precomputed lookup tables, each indexed
    by different bits of the element's hash, which is several times faster than computing them on demand.
    """

    def __init__(self, bands: int, band_size: int, seed: int = 0):
        self.bands, self.band_size = bands, band_size
        rng = np.random.default_rng(seed)
        shape = (2**TABLE_BITS, bands * band_size)
        self._steps = rng.gamma(2, size=shape).astype(np.float32)
        self._shifts = rng.random(shape, np.float32)
        self._log_costs = np.log(rng.gamma(2, size=shape)).astype(np.float32)

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample for a set given as 64-bit element hashes with positive weights."""
        sample_indices = np.arange(self.bands * self.band_size)
        min_log_costs = np.full(len(sample_indices), np.inf)
        selected = np.zeros(len(sample_indices), np.uint64)
        levels = np.zeros(len(sample_indices))
        for start in range(0, len(elements), ELEMENTS_PER_STEP):
            batch = slice(start, start + ELEMENTS_PER_STEP)
            step, shift, log_cost = (
                table.take(
                    elements[batch].view(np.int64) >> (TABLE_BITS * table_index)
                    & (len(table) - 1),
                    axis=0,
                )
                for table_index, table in enumerate(
                    (self._steps, self._shifts, self._log_costs)
                )
            )
            level = np.floor(
                np.log(weights[batch]).astype(np.float32)[:, None] / step + shift
            )
            log_cost -= step * (level - shift + 1)
            argmin = log_cost.argmin(axis=0)
            improved = np.flatnonzero(log_cost[argmin, sample_indices] < min_log_costs)
            argmin = argmin[improved]
            min_log_costs[improved], selected[improved], levels[improved] = (
                log_cost[argmin, improved],
                elements[batch][argmin],
                level[argmin, improved],
            )
        return combine(selected, levels.astype(np.int64))

    def band_keys(
        self, elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return one LSH key per band for each set. Two sets share a key if all their samples in that band match."""
        samples = [
            self.samples(elements[start:end], weights[start:end])
            for start, end in pairwise(offsets)
        ]
        banded = np.array(samples, np.uint64).reshape(-1, self.bands, self.band_size)
        return reduce(
            combine, np.moveaxis(banded, 2, 0), mix64(np.arange(self.bands))
        ).view(np.int64)
