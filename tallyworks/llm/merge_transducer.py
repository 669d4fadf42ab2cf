"""Apply byte-pair encoding (BPE) merges using a streaming transducer with bounded lookahead.

Later symbols in a word can affect earlier tokens only through a chain of merges of increasing rank, each of
which reaches one token further back (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
The merge list alone bounds such chains, so a token is final once that many symbols have been read past its end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from tallyworks.llm.arrays import GOLDEN_GAMMA, ranges, run_offsets

# (left token, right token, merged token). A rule's rank is its index in the merge list.
MergeRule = tuple[int, int, int]

WINDOW_SIZE = 2**15
SLOTS_PER_RULE = 8
UNKNOWN = -1


class Tokens(NamedTuple):
    """A chunk of a token id stream, with each word's last token flagged. Merges never cross word boundaries."""

    ids: np.ndarray
    ends_word: np.ndarray


def compute_lookahead(rules: Sequence[MergeRule]) -> int:
    """Return the number of unmerged symbols that must follow a token to guarantee that it is final."""
    last_rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
    widths: dict[int, int] = {}
    # Maps each token to itself and the prefix tokens it was built from by merging to the right.
    prefixes: dict[int, set[int]] = {}
    # Maximum length of the unstable suffix so far, keyed by its leftmost token.
    lookahead_by_token: dict[int, int] = {}
    for rank, (left, right, merged) in enumerate(rules):
        if (
            max(last_rank_by_token.get(left, -1), last_rank_by_token.get(right, -1))
            >= rank
        ):
            raise ValueError(
                f"merge {rank} uses a token that a later merge makes, so no lookahead is sufficient"
            )
        right_lookahead = max(
            lookahead_by_token.get(token, 0) for token in prefixes.get(right, [right])
        )
        lookahead_by_token[left] = max(
            lookahead_by_token.get(left, 0), right_lookahead + widths.get(left, 1)
        )
        widths[merged] = widths.get(left, 1) + widths.get(right, 1)
        prefixes.setdefault(merged, {merged}).update(prefixes.get(left, [left]))
    return max(lookahead_by_token.values(), default=0)


class MergeTransducer:
    """Converts a stream of symbols into merged tokens, buffering at most `window + lookahead` symbols at a time."""

    def __init__(self, rules: Sequence[MergeRule], window: int = WINDOW_SIZE):
        self.window = window
        self.lookahead = compute_lookahead(rules)
        self._no_rule = len(rules)
        left, right, self._merged = np.array([*rules, (-1, -1, -1)], np.int64).T
        self._pairs = left << 32 | right
        self._slot_bits = (SLOTS_PER_RULE * len(rules) + 1).bit_length()
        self._rank_in_slot = np.full(
            2**self._slot_bits + len(rules), self._no_rule, np.int32
        )
        # Build a hash table with linear probing: insert rules in slot order, each into the next free slot.
        slots = self._slots(self._pairs[:-1])
        slot_order = np.argsort(slots)
        indices = np.arange(len(rules))
        self._rank_in_slot[
            np.maximum.accumulate(slots[slot_order] - indices) + indices
        ] = slot_order

    def transduce(self, stream: Iterable[Tokens]) -> Iterator[Tokens]:
        """Yield tokens as soon as they are stable. Chunks may split words, but the stream must end on a word boundary."""
        pending = np.empty(0, np.int32)
        for chunk in stream:
            for start in range(0, len(chunk.ids), self.window):
                window_slice = slice(start, start + self.window)
                symbols = np.concatenate([pending, chunk.ids[window_slice]])
                ends_word = np.concatenate(
                    [np.zeros(len(pending), bool), chunk.ends_word[window_slice]]
                )
                tokens, ends = self._merge(symbols, ends_word)
                last_word_end = np.flatnonzero(ends_word).max(initial=-1) + 1
                num_stable = np.searchsorted(
                    ends, max(last_word_end, len(symbols) - self.lookahead), "right"
                )
                yield Tokens(tokens[:num_stable], ends_word[ends[:num_stable] - 1])
                pending = symbols[ends[num_stable - 1] if num_stable else 0 :]
        if len(pending):
            raise ValueError("the stream ends inside a word")

    def _merge(
        self, symbols: np.ndarray, ends_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's merged tokens and end offsets. Each iteration applies the lowest-rank rule per word."""
        token_ending_at = np.full(len(symbols) + 1, UNKNOWN, np.int32)
        tokens = symbols.astype(np.int64)
        ends = np.arange(1, len(symbols) + 1, dtype=np.int32)
        is_last = np.append(ends_word[:-1], True)
        ranks = np.full(len(symbols), UNKNOWN, np.int32)
        word_lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
        ranks[is_last] = self._no_rule
        while len(tokens):
            unranked = np.flatnonzero(ranks == UNKNOWN)
            ranks[unranked] = self._ranks(tokens[unranked] << 32 | tokens[unranked + 1])
            word_ends = np.cumsum(word_lengths)
            min_ranks = np.minimum.reduceat(ranks, word_ends - word_lengths)
            target_ranks = np.repeat(min_ranks, word_lengths)
            is_active = target_ranks != self._no_rule
            finished = np.flatnonzero(~is_active)
            token_ending_at[ends[finished]] = tokens[finished]

            matches = _drop_overlapping_matches(
                np.flatnonzero(is_active & (ranks == target_ranks))
            )
            tokens[matches + 1] = self._merged[ranks[matches]]
            ranks[matches - 1] = ranks[matches + 1] = UNKNOWN
            ranks[word_ends - 1] = self._no_rule
            is_active[matches] = False
            remaining = np.flatnonzero(is_active)
            word_lengths = np.diff(
                np.cumsum(is_active, dtype=np.int32)[
                    word_ends[min_ranks != self._no_rule] - 1
                ],
                prepend=0,
            )
            tokens = tokens[remaining]
            ends = ends[remaining]
            ranks = ranks[remaining]
        ends = np.flatnonzero(token_ending_at != UNKNOWN)
        return token_ending_at[ends], ends

    def _ranks(self, pairs: np.ndarray) -> np.ndarray:
        slots = self._slots(pairs)
        ranks = self._rank_in_slot.take(slots)
        collisions = np.flatnonzero(
            (ranks != self._no_rule) & (self._pairs.take(ranks) != pairs)
        )
        while len(collisions):
            slots[collisions] += 1
            ranks[collisions] = probed_ranks = self._rank_in_slot[slots[collisions]]
            collisions = collisions[
                (probed_ranks != self._no_rule)
                & (self._pairs[probed_ranks] != pairs[collisions])
            ]
        return ranks

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (
            pairs.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)


def _drop_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Resolve overlapping matches in runs of a repeated token by keeping every other pair, starting from the left."""
    if not (np.diff(matches) == 1).any():
        return matches
    run_lengths = np.diff(run_offsets(matches - np.arange(len(matches))))
    return matches[ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0]
