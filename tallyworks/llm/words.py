"""Vectorized tokenization and word hashing for a batch of texts, without creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyworks.llm.arrays import (
    combine,
    from_binary,
    mix64,
    counts_to_offsets,
    ranges,
    row_sums,
)


class Words:
    """A batch of texts split into words on ASCII whitespace. A null text has no words.

    Attributes:
        data, text_offsets: the UTF-8 bytes of all texts, as a ragged array.
        starts, ends: the start and exclusive end byte offsets of each word in `data`.
        offsets, counts: the word offsets and word count of each text.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.data, self.text_offsets = from_binary(texts)
        is_word_byte = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed only from its bytes, which are read in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        block_counts = (self.ends - self.starts + 7) >> 3
        block_starts = np.repeat(self.starts, block_counts) + 8 * ranges(
            np.zeros_like(block_counts), block_counts
        )
        bytes_left = np.repeat(self.ends, block_counts) - block_starts
        blocks = uint64_view[block_starts] << (
            8 * np.maximum(8 - bytes_left, 0)
        ).astype(np.uint64)
        return mix64(
            row_sums(
                combine(mix64(blocks), bytes_left), counts_to_offsets(block_counts)
            )
        )

    def window_starts(self, size: int) -> np.ndarray:
        """Return the starting word index of every window of `size` consecutive words within a single text."""
        return ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))
