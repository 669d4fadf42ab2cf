"""Recompression (Jeż, 2015): parse text so that identical passages get identical symbols, except near their ends.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the alphabet into left
and right symbols, and replaces each adjacent left-right pair with another new symbol. A symbol's id (`name`) is a
hash of the symbols it replaces, and one bit of the id determines its side. All tasks therefore agree on both without
a shared dictionary, and no shuffle is needed between rounds.

Each symbol tracks its *context*: the span of words that determines it is formed at that position. A symbol whose
context lies inside a passage is *interior* to it, and is formed in every occurrence regardless of surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import combine, run_offsets

WINDOWS_PER_PARSE = 2**16
# Bits per field when a symbol's length, start and index are packed into one integer.
FIELD_BITS = 21
MAX_WINDOW = 2**19
SYMBOL_ID_BITS = 64


class Symbols(NamedTuple):
    """Parallel arrays of symbol ids (`name`), word spans `[start, end)` and context spans `[low, high)`."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray


def anchors(word_hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's symbol id and start position for each sliding window of `window` word hashes.

    The anchor is the window's longest interior symbol, with ties going to the rightmost. It depends only on the
    words in the window, so identical windows have the same anchor at the same relative offset.
    """
    num_windows = max(len(word_hashes) - window + 1, 0)
    ids = np.empty(num_windows, np.uint64)
    starts = np.empty(num_windows, np.int64)
    for start in range(0, num_windows, WINDOWS_PER_PARSE):
        end = min(start + WINDOWS_PER_PARSE, num_windows)
        symbols = Symbols(
            *map(
                np.concatenate,
                zip(
                    *iter_interior_symbols(
                        word_hashes[start : end + window - 1], window
                    )
                ),
            )
        )
        lengths = (symbols.end - symbols.start).astype(np.int64)
        priorities = (lengths << FIELD_BITS | symbols.start) << FIELD_BITS | np.arange(
            len(lengths)
        )
        window_ranges = np.maximum(symbols.high - window, 0), np.minimum(
            symbols.low + 1, end - start
        )
        anchor_idx = _max_over_covering_ranges(
            *window_ranges, priorities, end - start
        ) & (2**FIELD_BITS - 1)
        ids[start:end], starts[start:end] = (
            symbols.name[anchor_idx],
            symbols.start[anchor_idx].astype(np.int64) + start,
        )
    return ids, starts


def iter_interior_symbols(word_hashes: np.ndarray, window: int) -> Iterator[Symbols]:
    """Yield the single-word symbols, then each step's new symbols that are interior to some span of `window` words."""

    def is_interior(symbols: Symbols) -> np.ndarray:
        return (
            (symbols.high - symbols.low <= window)
            & (symbols.low >= 0)
            & (symbols.high <= len(word_hashes))
        )

    start = np.arange(len(word_hashes), dtype=np.int32)
    level = Symbols(word_hashes, start, start + 1, start, start + 1)
    yield level
    for side_bit in range(SYMBOL_ID_BITS):
        level, runs = _compress_runs(level, word_hashes)
        level, pairs = _compress_pairs(level, side_bit)
        for new_symbols in (runs, pairs):
            yield _select_symbols(new_symbols, np.flatnonzero(is_interior(new_symbols)))
        if not is_interior(level).any():
            return


def _compress_runs(level: Symbols, word_hashes: np.ndarray) -> tuple[Symbols, Symbols]:
    """Replace each run with one symbol, returning the compressed level and the new symbols."""
    # One adjacent word is usually enough to show that a neighbour differs. Otherwise, include the neighbour's full context.
    prev_low, next_high = _neighbour_contexts(level)
    may_equal_prev = word_hashes.take(level.start - 1) == word_hashes.take(
        level.end - 1
    )
    may_equal_next = word_hashes.take(level.end, mode="wrap") == word_hashes.take(
        level.start
    )
    low = np.where(may_equal_prev, prev_low, np.minimum(level.low, level.start - 1))
    high = np.where(may_equal_next, next_high, np.maximum(level.high, level.end + 1))

    offsets = run_offsets(level.name)
    merged = _merged(level._replace(low=low, high=high), offsets)
    run_lengths = np.diff(offsets)
    run_idx = np.flatnonzero(run_lengths > 1)
    merged.name[run_idx] = combine(merged.name[run_idx], run_lengths[run_idx])
    return merged, _select_symbols(merged, run_idx)


def _compress_pairs(level: Symbols, side_bit: int) -> tuple[Symbols, Symbols]:
    """Replace each adjacent left-right pair with one symbol, returning the compressed level and the new symbols."""
    is_right = (level.name & np.uint64(1 << side_bit)) != 0
    # A symbol's context must cover the neighbour it could pair with, even if no pair is formed.
    prev_low, next_high = _neighbour_contexts(level)
    low = np.where(is_right, prev_low, level.low)
    high = np.where(is_right, level.high, next_high)

    offsets = np.flatnonzero(
        np.concatenate([[True], is_right[:-1] | ~is_right[1:], [True]])
    )
    merged = _merged(level._replace(low=low, high=high), offsets)
    pair_idx = np.flatnonzero(np.diff(offsets) > 1)
    merged.name[pair_idx] = combine(
        merged.name[pair_idx], level.name[offsets[pair_idx] + 1]
    )
    return merged, _select_symbols(merged, pair_idx)


def _neighbour_contexts(level: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous symbol's context start and the next symbol's context end; out of bounds if there is no neighbour."""
    return np.concatenate([level.start[:1] - 1, level.low[:-1]]), np.concatenate(
        [level.high[1:], level.end[-1:] + 1]
    )


def _merged(level: Symbols, offsets: np.ndarray) -> Symbols:
    first, last = offsets[:-1], offsets[1:] - 1
    return Symbols(
        level.name[first],
        level.start[first],
        level.end[last],
        level.low[first],
        level.high[last],
    )


def _select_symbols(symbols: Symbols, indices: np.ndarray) -> Symbols:
    return Symbols(*(field[indices] for field in symbols))


def _max_over_covering_ranges(
    starts: np.ndarray, ends: np.ndarray, values: np.ndarray, size: int
) -> np.ndarray:
    """Return, for each position, the maximum value among the ranges that cover it.

    Uses a reverse sparse table: each range is the union of two power-of-two blocks, whose values propagate to their halves.
    """
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    table = np.zeros((levels.max() + 1, size), np.int64)
    for block_starts in (starts, ends - (1 << levels)):
        np.maximum.at(table.ravel(), levels * size + block_starts, values)
    for level in range(len(table) - 1, 0, -1):
        parents = table[level]
        children = table[level - 1]
        child_size = 1 << (level - 1)
        np.maximum(children, parents, out=children)
        np.maximum(
            children[child_size:], parents[:-child_size], out=children[child_size:]
        )
    return table[0]
