import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallyworks.llm import bpe, tokenizer
from tallyworks.llm.merge_transducer import MergeTransducer, Tokens, compute_lookahead
from tallyworks.llm.tokenizer import IncrementalUtf8Decoder, Decoder, Encoder, read_spec
from tallyworks.sources.tables import create_dataframe
from tests.llm.support import (
    assert_keeps_clashing_columns,
    documents,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import assert_rows_equal

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's 12½ o'clock;  they'LL\u00a0say \u2003 so",
    "ΟΔΟΣ İstanbul ẞ e\u0301 \u0301x 中文 😀\x00\x1c\u0085",
    "a<|endoftext|><|endoftext|> <|ENDOFTEXT|> <|startoftext|",
    "a" * 70_001,
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


def apply_merges_sequentially(rules, symbols):
    for left, right, merged in rules:
        pos = 0
        while pos < len(symbols):
            if symbols[pos : pos + 2] == [left, right]:
                symbols[pos : pos + 2] = [merged]
            pos += 1
    return symbols


def make_single_word_tokens(symbols):
    return Tokens(np.array(symbols), np.arange(len(symbols)) == len(symbols) - 1)


@pytest.mark.parametrize("seed", range(25))
def test_lookahead_is_sufficient_for_random_merges_with_single_symbol_window(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 3 + seed:
        pairs.setdefault(
            tuple(rng.randrange(rng.randint(3, 3 + len(pairs))) for _ in "lr"),
            3 + len(pairs),
        )
    rules = [(*pair, merged) for pair, merged in pairs.items()]
    symbols = rng.choices(range(3), k=300)
    emitted = MergeTransducer(rules, window=1).transduce(
        [make_single_word_tokens(symbols)]
    )
    assert [
        token for chunk in emitted for token in chunk.ids
    ] == apply_merges_sequentially(rules, symbols)


def test_merge_chain_requires_full_lookahead():
    # The last symbol determines how all preceding symbols are merged.
    rules = [(symbol, symbol + 1, 100 + symbol) for symbol in reversed(range(9))]
    assert compute_lookahead(rules) == 9
    assert (
        apply_merges_sequentially(rules, list(range(9)))[0]
        != apply_merges_sequentially(rules, list(range(10)))[0]
    )
    with pytest.raises(ValueError, match="no lookahead"):
        compute_lookahead([(5, 0, 6), (0, 1, 5)])


def test_emits_tokens_incrementally_for_unbounded_word():
    transducer = MergeTransducer([(0, 1, 2), (2, 2, 3)], window=100)
    stream = iter(lambda: Tokens(np.array([0, 1] * 50), np.zeros(100, bool)), None)
    emitted = [
        token
        for _, chunk in zip(range(50), transducer.transduce(stream))
        for token in chunk.ids
    ]
    assert emitted == [3] * ((5000 - transducer.lookahead) // 4)


def test_encode_matches_reference_with_small_window_and_cache(
    path, library, monkeypatch
):
    monkeypatch.setattr(tokenizer, "REMEMBERED_BYTES", 20_000)
    rng = random.Random(0)
    encoder = Encoder(read_spec(path), window=257)
    latin_chars = [*map(chr, range(0x260)), *"  \nabZ1." * 40]
    unicode_chars = [
        chr(code_point)
        for code_point in range(0, 0x20000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    batches = [
        EDGE_CASE_TEXTS,
        ["".join(rng.choices("etaoinshr", k=5_000))],
        EDGE_CASE_TEXTS,
    ]
    for alphabet in (latin_chars, unicode_chars + [" "] * 3000, latin_chars):
        batches.append(
            ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)]
        )
    for texts in batches:
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in library.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_decode_matches_reference_across_chunk_boundaries(path, library, monkeypatch):
    monkeypatch.setattr(tokenizer, "IDS_PER_STEP", 3)
    rng = random.Random(1)
    rows = [
        [rng.randrange(rng.choice([256, 52_000])) for _ in range(rng.randrange(9))]
        for _ in range(2000)
    ]
    actual = Decoder(read_spec(path)).decode(
        np.array(sum(rows, [])), np.cumsum([0, *map(len, rows)])
    )
    assert actual == library.decode_batch(rows, skip_special_tokens=False)


def test_utf8_decoder_emits_character_on_final_byte():
    decoder = IncrementalUtf8Decoder()
    assert [decoder.feed(bytes([byte])) for byte in "a😀é".encode()[:-1]] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
    ]
    assert (decoder.finish(), decoder.feed(b"b")) == ("\ufffd", "b")


def test_dataframe_round_trip_matches_reference(spark, path, library):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (1, "twice"), (1, "twice")]
    rows.append((9, "international organisations " * 160_000))
    docs = with_clashing_columns(documents(spark, rows))
    ids = [library.encode(text or "", add_special_tokens=False).ids for _, text in rows]
    expected = list(
        zip(
            [doc_id for doc_id, _ in rows],
            ids,
            library.decode_batch(ids, skip_special_tokens=False),
        )
    )
    for actual in (
        bpe.round_trip(docs, path).collect(),
        bpe.decode(bpe.encode(docs, path), path).collect(),
    ):
        assert_rows_equal(
            [(row.doc_id, row.ids, row.decoded) for row in actual], expected
        )
        assert_keeps_clashing_columns(actual)


def test_decode_skips_null_and_unknown_ids(spark, path):
    df = create_dataframe(
        spark, zip([None, [], [None, -5, 10**6, 64]]), "ids array<int>"
    )
    assert_rows_equal(bpe.decode(df, path).select("decoded"), zip(["", "", "a"]))


def test_encoder_rejects_unsupported_normalizer(path):
    with pytest.raises(ValueError, match="unsupported normalizer"):
        Encoder(read_spec(path) | {"normalizer": {"type": "NFKC"}})
