"""TF-IDF weights for word shingles, using exact document frequencies over the whole corpus.

There are about as many shingles as words, so they are not shuffled as individual rows. Instead, the distinct texts
are materialised in blocks. Shingles are counted within each block, and `hash_counts` provides the corpus-wide totals
for the few that appear in more than one document.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length

from tallyworks.llm import arrays
from tallyworks.llm.frames import Arrays, OutputSchema, compute_columns
from tallyworks.llm.hash_counts import HashCounts, count_duplicate_hashes, lookup_totals
from tallyworks.llm.words import Words
from tallyworks.plans.lineage import materialize

BLOCK_BYTES = 4 * 2**20
TEXT_BYTES_PER_BUCKET = 6 * 2**20


class WeightedShingles(NamedTuple):
    """Each text's distinct shingles and weights, sorted by hash. `is_shared` flags those that also occur in another text."""

    row: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray
    is_shared: np.ndarray


def materialize_blocks(texts: DataFrame) -> DataFrame:
    """Materialise `texts` with a unique `node` id and a `block` id that groups adjacent rows into a few megabytes of `text`."""

    def assign_block_id(_: pa.Array, node_ids: pa.Array) -> Arrays:
        return [pa.repeat(node_ids[0], len(node_ids))]

    block = compute_columns(
        assign_block_id, "block long", col("text"), col("node"), limit=BLOCK_BYTES
    )
    return materialize(
        texts.withColumn("node", monotonically_increasing_id()).withColumns(block),
        "zstd",
    )


def map_weighted_shingles(
    texts: DataFrame,
    size: int,
    idf_power: float,
    func: Callable[[pa.Table, WeightedShingles], Arrays],
    schema: str,
) -> DataFrame:
    """Apply `func` to each block and its weighted shingles, returning a DataFrame with the given `schema`.

    `texts` must come from `materialize_blocks`, with one row per distinct `text` and its count in `copies`. For term
    frequency tf, document frequency df and n documents, the weight is `tf * (1 + ln((1 + n) / (1 + df)))**idf_power`.
    """
    num_docs, text_bytes = texts.agg(
        F.sum("copies"), F.sum(octet_length("text"))
    ).first()
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        math.ceil((text_bytes or 0) / TEXT_BYTES_PER_BUCKET), num_partitions
    )
    output_schema = OutputSchema(schema)

    def process_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        rows, shingles, term_freqs = count_shingles(block["text"], size)
        copies = np.asarray(block["copies"])[rows]
        offsets = arrays.run_offsets(shingles)
        doc_freqs = np.maximum(
            np.repeat(lookup_totals(shingles[offsets[:-1]], totals), np.diff(offsets)),
            copies,
        )
        weights = (
            term_freqs * (1 + np.log((1 + num_docs) / (1 + doc_freqs))) ** idf_power
        )
        return output_schema.table(
            func(block, WeightedShingles(rows, shingles, weights, doc_freqs > copies))
        )

    duplicate_counts = count_duplicate_hashes(
        texts.select("block", "text", "copies"),
        partial(_count_document_frequencies, size),
        num_buckets,
    )
    blocks = texts.select("block", "node", "text", "copies").groupBy("block")
    return blocks.cogroup(duplicate_counts.groupBy("block")).applyInArrow(
        process_block, output_schema.spark
    )


def count_shingles(
    texts: pa.Array | pa.ChunkedArray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash and count of every distinct shingle in each text, sorted by hash.

    A shingle is `size` consecutive lowercased words. A text with at least one but fewer than `size` words is one shingle.
    """
    words = Words(pc.utf8_lower(texts))
    # Zero-pad between texts so that short texts still produce a full shingle.
    text_starts = words.offsets[:-1] + size * np.arange(len(texts))
    padded = np.zeros(len(words) + size * len(texts), np.uint64)
    padded[arrays.ranges(text_starts, words.counts)] = words.hashes()
    shingles = padded
    for shift in range(1, size):
        shingles = shingles[:-1] * arrays.GOLDEN_GAMMA + padded[shift:]

    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    shingles = arrays.mix64(shingles[arrays.ranges(text_starts, counts)])
    order = np.argsort(shingles, kind="stable")
    rows = arrays.owners(arrays.counts_to_offsets(counts))[order]
    shingles = shingles[order]
    offsets = arrays.run_offsets(shingles, rows)
    return rows[offsets[:-1]], shingles[offsets[:-1]], np.diff(offsets)


def _count_document_frequencies(size: int, block: pa.RecordBatch) -> HashCounts:
    """Return a block's distinct shingles and their document frequencies within the block."""
    rows, shingles, _ = count_shingles(block["text"], size)
    offsets = arrays.run_offsets(shingles)
    return HashCounts(
        shingles[offsets[:-1]],
        arrays.row_sums(np.asarray(block["copies"])[rows], offsets),
    )
