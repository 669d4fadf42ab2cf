import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyworks.llm import packing
from tallyworks.llm.configuration_lp import (
    solve_knapsack,
    plan_bins,
    round_to_bins,
    solve_relaxation,
)
from tallyworks.sources.tables import create_dataframe
from tests.llm.support import (
    assert_keeps_clashing_columns,
    documents,
    random_words,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import assert_rows_equal


def validate_and_count_bins(bins, histogram, capacity):
    """Assert that the bins hold exactly the histogram's items within capacity, and return the bin count."""
    packed_counts = Counter()
    for configuration, num_bins in bins:
        assert sum(configuration) <= capacity and num_bins > 0
        for length in configuration:
            packed_counts[length] += num_bins
    assert packed_counts == histogram
    return sum(num_bins for _, num_bins in bins)


def assert_contiguous(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity


@pytest.mark.parametrize("seed", range(10))
def test_knapsack_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(3, 30, 4)
    prices = rng.random(4)
    limits = np.minimum(rng.integers(0, 7, 4), 50 // sizes)
    optimal_value = max(
        prices @ counts
        for counts in product(*(range(n + 1) for n in limits))
        if sizes @ counts <= 50
    )
    counts = solve_knapsack(sizes, prices, limits, 50)
    assert (
        prices @ counts == pytest.approx(optimal_value)
        and sizes @ counts <= 50
        and (counts <= limits).all()
    )


def test_lp_outperforms_best_fit_at_large_item_counts():
    histogram = {180: 10**12, 119: 10**12, 110: 10**12}
    assert sum(solve_relaxation(histogram, 409).values()) == pytest.approx(10**12)
    assert (
        validate_and_count_bins(plan_bins(histogram, 409), histogram, 409) <= 10**12 + 1
    )
    assert (
        validate_and_count_bins(round_to_bins({}, histogram, 409), histogram, 409)
        > 1.15 * 10**12
    )


def test_packing_is_near_optimal_for_realistic_document_lengths():
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 1, 20_000).astype(int) % 4096 + 1
    ).tolist()
    histogram = Counter(lengths)
    assert (
        validate_and_count_bins(plan_bins(histogram, 4096), histogram, 4096)
        <= math.ceil(sum(lengths) / 4096) + 1
    )


@pytest.mark.parametrize("seed", range(20))
def test_packs_each_item_exactly_once_for_small_histograms(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 10, 100])
    histogram = Counter(rng.randint(1, capacity) for _ in range(seed**2 // 4))
    assert (
        validate_and_count_bins(plan_bins(histogram, capacity), histogram, capacity)
        <= histogram.total()
    )


def test_shards_frequent_lengths_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [3] * 600 + [4] * 300 + [10, 10, None, 0, -1, 11]
    pieces = create_dataframe(
        spark, [(length, "old") for length in lengths], "length int, offset string"
    )
    actual = packing.pack_pieces(with_clashing_columns(pieces), 10).collect()
    assigned = [piece for piece in actual if piece.sequence_id is not None]
    assert (
        Counter(piece.length for piece in actual) == Counter(lengths)
        and len(assigned) == 902
    )
    assert len({piece.sequence_id for piece in assigned}) == 302
    assert_contiguous(assigned, 10)
    assert_keeps_clashing_columns(actual)


def test_assembled_sequences_contain_all_document_pieces(spark):
    rng = random.Random(1)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(20)))) for doc_id in range(60)
    ]
    rows += [
        (60, None),
        (None, ""),
        (61, "a " * 63),
        (62, "a " * 64),
        (63, "a " * 20_000),
        rows[0],
    ]
    packed = packing.pack_pieces(
        packing.tokenize_and_split(
            documents(spark, rows), tokenizer_path(), 64, end_id=1
        ),
        64,
    )
    assembled = packing.assemble_sequences(packed).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }

    expected = []
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    pieces = packed.collect()
    actual = [
        (*piece[:3], sequences[piece.sequence_id][piece.offset :][: piece.length])
        for piece in pieces
    ]
    assert_rows_equal(actual, expected)
    assert_contiguous(pieces, 64)
