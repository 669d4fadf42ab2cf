"""A byte-pair tokenizer file, compiled into an encoder and a decoder that tasks can carry."""

from __future__ import annotations

import codecs
import json
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyworks.llm import arrays
from tallyworks.llm.merge_transducer import WINDOW_SIZE, MergeTransducer, Tokens
from tallyworks.llm.pretokenizer import (
    CODE_POINT_TO_BYTE,
    PRINTABLE_BYTES,
    PreTokenizer,
    chunks,
    spelled_bytes,
)

REMEMBERED_BYTES = 32 * 2**20
CHUNK_BYTES_PER_BATCH = 2**19
IDS_PER_STEP = 2**16


def read_spec(path: str) -> dict:
    """The content of a file in the JSON format of the `tokenizers` library."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Turns texts into token ids. It remembers the ids of a bounded number of chunks, as most chunks recur."""

    def __init__(self, spec: dict, window: int = WINDOW_SIZE):
        model = spec["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("only plain byte-level BPE models are supported")
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        spellings = sorted(
            map(chr, [*PRINTABLE_BYTES, *CODE_POINT_TO_BYTE]), key=spelled_bytes
        )

        self.transducer = MergeTransducer(rules, window)
        self._pretokenizer = PreTokenizer(spec, Tokenizer.from_str(json.dumps(spec)))
        self._inner_symbols = np.array(
            [vocabulary[spelling] for spelling in spellings], np.int32
        )
        self._final_symbols = np.array(
            [vocabulary[spelling + suffix] for spelling in spellings], np.int32
        )
        self._known = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, as a ragged array. A null text has none."""
        parts, offsets = chunks(texts)
        parts = parts.dictionary_encode()
        ids, part_offsets = arrays.from_binary(
            self._recall(parts.dictionary).take(parts.indices), np.int32
        )
        return ids, part_offsets[offsets]

    def _recall(self, parts: pa.Array) -> pa.Array:
        """The packed ids of distinct chunks. When memory is full, only the chunks asked for last are kept."""
        places = np.array(pc.index_in(parts, self._known).fill_null(-1))
        new = np.flatnonzero(places < 0)
        places[new] = len(self._known) + np.arange(len(new))
        unknown = parts.take(new)
        steps = arrays.bounded_slices(arrays.lengths(unknown), CHUNK_BYTES_PER_BATCH)
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *(self._transduce(unknown[step]) for step in steps)]
        )
        self._known = pa.concat_arrays([self._known, unknown])
        ids = self._known_ids.take(places)
        if self._known.nbytes + self._known_ids.nbytes > REMEMBERED_BYTES:
            self._known, self._known_ids = parts, ids
        return ids

    def _transduce(self, parts: pa.Array) -> pa.Array:
        words, word_offsets, special_ids = self._pretokenizer.words(
            parts.cast(pa.large_string())
        )
        data, offsets = arrays.from_binary(words)
        is_special = np.diff(offsets) == 0
        symbols = self._inner_symbols[data]
        ends_word = np.zeros(len(data), bool)
        last_bytes = offsets[1:][~is_special] - 1
        symbols[last_bytes], ends_word[last_bytes] = (
            self._final_symbols[data[last_bytes]],
            True,
        )
        # A special token is a word of one symbol.
        specials = offsets[:-1][is_special]
        stream = Tokens(
            np.insert(symbols, specials, special_ids),
            np.insert(ends_word, specials, True),
        )
        nothing = Tokens(stream.ids[:0], stream.ends_word[:0])
        tokens = Tokens(
            *map(np.concatenate, zip(nothing, *self.transducer.transduce([stream])))
        )
        token_offsets = np.concatenate([[0], np.flatnonzero(tokens.ends_word) + 1])
        return arrays.to_binary(tokens.ids, token_offsets[word_offsets])


class Decoder:
    """Turns token ids back into text, special tokens included. An id that the vocabulary lacks gives nothing.

    With a byte-level decoder in the file, a token stands for the bytes it spells. Without a decoder, the text is
    the tokens themselves with spaces between them.
    """

    def __init__(self, spec: dict):
        kind = (spec["decoder"] or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder: {kind}")
        self.separator, to_bytes = (b"", spelled_bytes) if kind else (b" ", str.encode)
        meanings = {
            number: to_bytes(token) for token, number in spec["model"]["vocab"].items()
        }
        meanings |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        numbers = range(max(meanings) + 2)
        table = [
            self.separator + meanings[number] if number in meanings else b""
            for number in numbers
        ]
        self._bytes = pa.array(table, pa.large_binary())

    def bytes_of(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of each id, separator first, as a ragged array."""
        is_listed = (ids >= 0) & (ids < len(self._bytes))
        return arrays.from_binary(
            self._bytes.take(np.where(is_listed, ids, len(self._bytes) - 1))
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each row of a ragged array of ids."""
        pieces: list[list[str]] = [[] for _ in offsets[1:]]
        machine = IncrementalUtf8Decoder(len(self.separator))
        for start in range(0, len(ids), IDS_PER_STEP):
            stop = min(start + IDS_PER_STEP, len(ids))
            data, places = self.bytes_of(ids[start:stop])
            rows = range(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, stop),
            )
            cuts = places[
                offsets[rows.start : rows.stop + 1].clip(start, stop) - start
            ].tolist()
            for row, (first, end) in zip(rows, pairwise(cuts)):
                pieces[row].append(machine.feed(data[first:end].tobytes()))
                if offsets[row + 1] <= stop:
                    pieces[row].append(machine.finish())
        return ["".join(row) for row in pieces]


class IncrementalUtf8Decoder:
    """A state machine that turns bytes into text as they arrive.

    Its state is how many leading bytes are still to be dropped, and up to three bytes of an unfinished
    character. Bytes that cannot become a character give U+FFFD.
    """

    def __init__(self, leading_bytes: int = 0):
        self._leading_bytes = self._to_drop = leading_bytes
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """The characters that these bytes complete."""
        data, self._to_drop = self._unfinished + data[self._to_drop :], max(
            self._to_drop - len(data), 0
        )
        text, used = codecs.utf_8_decode(data, "replace", False)
        self._unfinished = data[used:]
        return text

    def finish(self) -> str:
        """What is left at the end of a text. The machine is then ready for the next one."""
        text = self._unfinished.decode(errors="replace")
        self._to_drop, self._unfinished = self._leading_bytes, b""
        return text
