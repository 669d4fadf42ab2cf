"""Pre-tokenise text into words for byte-pair encoding (BPE), as configured by a tokenizer file."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyworks.llm import arrays
from tallyworks.llm.characters import match_char_class

# Split pattern for tokenizers that drop whitespace. The others use the library's built-in pattern, which keeps it.
DROP_WHITESPACE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
)

# Byte-level vocabularies encode printable bytes as themselves, and other bytes as code points starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)), 0x100)
)

# Possible UTF-8 lead bytes of a whitespace character.
SPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
APOSTROPHE_OR_NON_LATIN_PATTERN = r"[^\t-\r -&(-~\x{a1}-\x{24f}]"
INNER_WHITESPACE_PATTERN = r"[\t-\r]|. "


def spelled_bytes(token: str) -> bytes:
    """Decode a byte-level vocabulary token to its raw bytes."""
    return token.translate(CODE_POINT_TO_BYTE).encode("latin-1")


def chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space not followed by whitespace, returning the chunks and per-text offsets.

    Words never span these boundaries, so a chunk produces the same tokens regardless of context.
    """
    data, text_offsets = arrays.from_binary(texts)
    is_space_lead_byte = np.isin(np.arange(256), SPACE_LEAD_BYTES)
    space_positions = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[~is_space_lead_byte[data[space_positions + 1]]]] = (
        is_boundary[text_offsets]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary(data, boundaries), np.searchsorted(boundaries, text_offsets)


class PreTokenizer:
    """Extracts special tokens from chunks, then normalises the remaining text and splits it into words.

    The general case is delegated to the `tokenizers` library, which has its own Unicode tables. Plain Latin chunks
    take a vectorised fast path: they are already normalised, and their words end where the character class changes.
    """

    def __init__(self, spec: dict, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._lowercases = _lowercases(
            _get_component_steps(spec["normalizer"], "normalizers")
        )
        self._keeps_space = _keeps_space(
            _get_component_steps(spec["pre_tokenizer"], "pretokenizers")
        )
        self._special_ids = {
            _get_token_content(token): token["id"] for token in spec["added_tokens"]
        }
        special_patterns = [
            re.escape(token)
            for token in sorted(self._special_ids, key=len, reverse=True)
        ]
        self._special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self._not_plain = "|".join(
            [APOSTROPHE_OR_NON_LATIN_PATTERN, *special_patterns]
            + [INNER_WHITESPACE_PATTERN] * self._keeps_space
        )

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, list[int]]:
        """Return the words, per-text offsets and special token ids. An empty word is a placeholder for the next special id."""
        is_plain = ~np.asarray(pc.match_substring_regex(texts, self._not_plain))
        plain_words, plain_rows = self._plain_words(texts.filter(is_plain))

        fallback_words = []
        fallback_rows = []
        special_ids = []
        for row, text in zip(
            np.flatnonzero(~is_plain), texts.filter(~is_plain).to_pylist()
        ):
            for part in self._special.split(text):
                if part in self._special_ids:
                    special_ids.append(self._special_ids[part])
                    fallback_words.append(b"")
                else:
                    normalized = (
                        part
                        if self._normalizer is None
                        else self._normalizer.normalize_str(part)
                    )
                    fallback_words += [
                        spelled_bytes(word)
                        for word, _ in self._splitter.pre_tokenize_str(normalized)
                    ]
            fallback_rows += [row] * (len(fallback_words) - len(fallback_rows))

        rows = np.concatenate(
            [np.flatnonzero(is_plain)[plain_rows], np.array(fallback_rows, np.int64)]
        )
        words = pa.concat_arrays(
            [plain_words, pa.array(fallback_words, pa.large_binary())]
        )
        offsets = arrays.counts_to_offsets(np.bincount(rows, minlength=len(texts)))
        return words.take(np.argsort(rows, kind="stable")), offsets, special_ids

    def _plain_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split plain Latin texts, returning the words and the row index of each word."""
        data, offsets = arrays.from_binary(texts)
        joined = str(np.insert(data, offsets[1:], 0), "utf-8")
        joined = joined.lower() if self._lowercases else joined
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        is_numeric = match_char_class(code_points, np.char.isnumeric)
        is_separator = code_points <= ord(" ")
        char_classes = (
            match_char_class(code_points, np.char.isalpha)
            + 2 * is_numeric.view(np.uint8)
            + 4 * is_separator.view(np.uint8)
        )
        is_word_start = char_classes != np.roll(char_classes, 1)
        if self._keeps_space:
            keep_mask = code_points != 0
            prev_code_points = np.roll(code_points, 1)
            is_word_start = (is_word_start & (prev_code_points != ord(" "))) | (
                prev_code_points == 0
            )
        else:
            keep_mask = ~is_separator
            is_word_start = is_word_start | is_numeric

        data = np.frombuffer(
            str(code_points[keep_mask], "utf-32-le").encode(), np.uint8
        )
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        rows = np.cumsum(code_points == 0, dtype=np.int32)[is_word_start & keep_mask]
        return (
            arrays.to_binary(
                data, np.append(char_starts[is_word_start[keep_mask]], len(data))
            ),
            rows,
        )


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _get_token_content(token: dict) -> str:
    if " " in token["content"] or any(
        token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
    ):
        raise ValueError(
            f"the added token {token['content']!r} is not matched literally"
        )
    return token["content"]


def _lowercases(steps: list[dict]) -> bool:
    lowercase = {"type": "Lowercase"}
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    if any(
        step not in (lowercase, collapse_whitespace, {"type": "NFC"}) for step in steps
    ):
        raise ValueError(f"unsupported normalizer: {steps}")
    return lowercase in steps


def _keeps_space(steps: list[dict]) -> bool:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == DROP_WHITESPACE_PATTERN
        ):
            return False
    raise ValueError(f"unsupported pre-tokenizer: {steps}")
