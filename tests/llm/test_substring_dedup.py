import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyworks.llm import arrays, recompression
from tallyworks.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    assert_keeps_clashing_columns,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force_substring_dedup(rows, window):
    doc_words = [split_words(text) for _, text in rows]
    doc_ngrams = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams):
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield doc_id, len(words), len(removed_indices), [
            word for index, word in enumerate(words) if index not in removed_indices
        ]


def random_text_with_repeats(rng, vocab_size, window):
    """Generate random words mixed with runs, short cycles and shared excerpts, each about one window long."""
    source = random_words(random.Random(0), 600, vocab_size)
    words = []
    for _ in range(rng.randrange(6)):
        start = rng.randrange(500)
        length = window + rng.randint(-2, 3)
        cycle = random_words(rng, rng.randint(1, 4), 5) * window
        words += rng.choice(
            [source[start:], cycle, random_words(rng, length, vocab_size)]
        )[:length]
    return words


@pytest.mark.parametrize("vocabulary", [2, 3, 50, 10**6])
@pytest.mark.parametrize("window", [1, 4, 12, 35])
def test_identical_windows_share_anchor_regardless_of_position(
    monkeypatch, vocabulary, window
):
    monkeypatch.setattr(recompression, "WINDOWS_PER_PARSE", 997)
    rng = random.Random(window)
    word_ids = [
        int(word[1:])
        for _ in range(200)
        for word in random_text_with_repeats(rng, vocabulary, window)
    ]
    anchor_ids, starts = recompression.anchors(arrays.mix64(np.array(word_ids)), window)
    anchors_by_window = defaultdict(set)
    for window_start, (anchor_id, anchor_start) in enumerate(zip(anchor_ids, starts)):
        assert 0 <= anchor_start - window_start < window
        anchors_by_window[tuple(word_ids[window_start : window_start + window])].add(
            (anchor_id, anchor_start - window_start)
        )
    assert len(anchors_by_window) < len(anchor_ids) and all(
        len(anchors) == 1 for anchors in anchors_by_window.values()
    )


def test_anchors_are_shared_by_adjacent_windows_and_rarely_collide():
    anchor_ids, starts = recompression.anchors(
        arrays.mix64(np.random.default_rng(0).integers(0, 1000, 50_000)), 35
    )
    assert len(set(starts)) < len(starts) / 6 and len(set(anchor_ids)) > 0.95 * len(
        set(starts)
    )


@pytest.mark.parametrize("vocabulary, window", [(10**6, 35), (2, 14), (30, 3)])
def test_dedup_matches_brute_force(spark, vocabulary, window):
    rng = random.Random(vocabulary)
    rows = [
        (doc_id, " ".join(random_text_with_repeats(rng, vocabulary, window)))
        for doc_id in range(150)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, " \n"),
        (None, rows[3][1]),
        (None, "é\u00a0b \x00"),
        (5, rows[6][1]),
        rows[7],
    ]
    rows += [(300 + i, rows[9][1]) for i in range(70)]
    rows.append(
        (
            400,
            "\t".join(
                random_words(rng, 200_000) + split_words(rows[11][1]) + ["x" * 100_000]
            ),
        )
    )
    actual = remove_duplicate_substrings(documents(spark, rows), window).collect()
    assert_rows_equal(
        [(r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in actual],
        brute_force_substring_dedup(rows, window),
    )


def test_dedup_preserves_remaining_whitespace_and_reports_removed_spans(spark):
    rows = [
        (1, " one\n\na b c  two\tthree a b c\n"),
        (2, "a\nb\nc"),
        (3, " as  it\nwas "),
        (4, None),
    ]
    actual = remove_duplicate_substrings(
        with_clashing_columns(documents(spark, rows)), window=3
    ).collect()
    expected = [
        (1, " one\n\ntwo\tthree", [(1, 3), (6, 3)]),
        (2, "", [(0, 3)]),
        (*rows[2], []),
        (4, None, []),
    ]
    assert_rows_equal(
        [(row.doc_id, row.text, row.removed_spans) for row in actual], expected
    )
    assert_keeps_clashing_columns(actual)
