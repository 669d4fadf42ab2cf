"""Vectorized Unicode code point decoding and character class lookups for batches of text."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.llm.arrays import from_binary, counts_to_offsets


def to_code_points(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings to a ragged array of code points. Nulls become empty rows."""
    code_points = np.frombuffer(
        str(from_binary(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, counts_to_offsets(
        np.asarray(pc.utf8_length(texts).fill_null(0))
    )


def code_points_at(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Return the code point of the UTF-8 character that contains the byte at each offset."""
    code_points = data[byte_offsets].astype(np.int64)
    multibyte_indices = np.flatnonzero(code_points >= 0x80)
    starts = byte_offsets[multibyte_indices]
    for _ in range(3):
        starts = starts - (data[starts] < 0xC0)
    lead_bytes = data[starts].astype(np.int64)
    continuation_counts = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    values = lead_bytes & (0x3F >> continuation_counts)
    for i in (1, 2, 3):
        values = np.where(
            continuation_counts >= i,
            values << 6 | data.take(starts + i, mode="clip") & 0x3F,
            values,
        )
    code_points[multibyte_indices] = values
    return code_points


def match_char_class(
    code_points: np.ndarray, predicate: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Test code points with a predicate such as `np.char.isalpha`, evaluated once per character via a lookup table."""
    max_code_point = min(int(code_points.max(initial=0)), sys.maxunicode)
    return predicate(np.arange(max_code_point + 1, dtype="<u4").view("<U1")).take(
        code_points, mode="clip"
    )
