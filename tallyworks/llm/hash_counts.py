"""Exact global counts of 64-bit hashes across a table's blocks, when there are too many hashes to shuffle as rows.

Each block sends its local counts as packed requests to the buckets that own those hashes. Each bucket sums the
counts and responds to each block, returning only the few hashes whose total is greater than one.

Buckets form an aggregation tree that limits fan-in and fan-out to about `FAN_IN`. Each tier's senders are
partitioned into groups (`districts`), each with buckets covering the full hash range. In a tier with several
groups, a bucket holds only partial sums and requests the totals from the next tier, just as a block would. This
keeps many hashes in each row at any scale, and pre-aggregates a hash present in every block to avoid task skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyworks.llm import arrays
from tallyworks.llm.frames import Arrays, OutputSchema
from tallyworks.plans.lineage import materialize, materialized

FAN_IN = 8_192
REQUEST_SCHEMA = "bucket long, sender long, hashes binary, counts binary"
RESPONSE_SCHEMA = "sender long, hashes binary, counts binary"


class HashCounts(NamedTuple):
    """Distinct, uniformly distributed hashes in ascending order, with their counts."""

    hashes: np.ndarray
    counts: np.ndarray


class AggregationTier(NamedTuple):
    """A tier of `districts` sender groups, each of which range-partitions the hashes into `buckets` buckets."""

    districts: int
    buckets: int

    def above(self) -> AggregationTier:
        """Return the parent tier, which merges groups and splits their hash ranges by a factor of at most `FAN_IN`."""
        num_groups = math.ceil(self.districts / FAN_IN)
        return AggregationTier(
            num_groups, self.buckets * math.ceil(self.districts / num_groups)
        )

    def questions(
        self, sender: int, group_key: int, local_counts: HashCounts
    ) -> Arrays:
        """Build one request row per bucket that owns any of the hashes, in the group selected by `group_key`."""
        range_ids = (
            (local_counts.hashes >> np.uint64(32)) * np.uint64(self.buckets)
            >> np.uint64(32)
        ).astype(np.int64)
        offsets = arrays.run_offsets(range_ids)
        buckets = range_ids[offsets[:-1]] * self.districts + group_key % self.districts
        return (
            buckets,
            np.full(len(buckets), sender),
            *(arrays.to_binary(values, offsets) for values in local_counts),
        )


def count_duplicate_hashes(
    blocks: DataFrame, count: Callable[[pa.RecordBatch], HashCounts], buckets: int
) -> DataFrame:
    """Return materialized responses for `lookup_totals`: for each `block`, its hashes with a total greater than one.

    Args:
        blocks: a DataFrame in which the rows of each `block` are contiguous.
        count: returns the hash counts for a batch of rows from one block.
        buckets: the number of partitions needed for each partition of the counts to fit in one task.
    """
    tier = AggregationTier(buckets, 1).above()
    request_schema = OutputSchema(REQUEST_SCHEMA)

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = np.asarray(batch["block"])
            keys = arrays.mix64(block_ids)
            for start, end in pairwise(arrays.run_offsets(block_ids)):
                yield request_schema.batch(
                    tier.questions(
                        block_ids[start], int(keys[start]), count(batch[start:end])
                    )
                )

    return _answered(
        blocks.mapInArrow(emit_requests, request_schema.spark), tier
    ).withColumnRenamed("sender", "block")


def lookup_totals(hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Look up the total for each of a sender's distinct, sorted hashes in its responses, defaulting to one."""
    totals = np.ones(len(hashes), np.int64)
    duplicate_hashes, counts, _ = _unpack_counts(responses)
    totals[np.searchsorted(hashes, duplicate_hashes)] = counts
    return totals


def _answered(questions: DataFrame, tier: AggregationTier) -> DataFrame:
    request_schema = OutputSchema(REQUEST_SCHEMA)
    response_schema = OutputSchema(RESPONSE_SCHEMA)
    parent = tier.above()

    def compute_totals(requests: pa.Table) -> pa.Table:
        sums, inverse_indices = _sum_requests(requests)
        return response_schema.table(
            _build_responses(requests, sums.counts[inverse_indices])
        )

    def forward_partial_sums(requests: pa.Table) -> pa.Table:
        bucket = requests["bucket"][0].as_py()
        return request_schema.table(
            parent.questions(
                bucket, bucket % tier.districts, _sum_requests(requests)[0]
            )
        )

    def relay_totals(requests: pa.Table, responses: pa.Table) -> pa.Table:
        sums, inverse_indices = _sum_requests(requests)
        return response_schema.table(
            _build_responses(
                requests, lookup_totals(sums.hashes, responses)[inverse_indices]
            )
        )

    if tier.districts == 1:
        return materialize(
            questions.groupBy("bucket").applyInArrow(
                compute_totals, response_schema.spark
            )
        )
    with materialized(questions) as requests_df:
        by_bucket = requests_df.groupBy("bucket")
        totals = _answered(
            by_bucket.applyInArrow(forward_partial_sums, request_schema.spark), parent
        )
        return materialize(
            by_bucket.cogroup(totals.groupBy("sender")).applyInArrow(
                relay_totals, response_schema.spark
            )
        )


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return arrays.from_binary(rows["hashes"], np.uint64)[0], *arrays.from_binary(
        rows["counts"], np.int64
    )


def _sum_requests(requests: pa.Table) -> tuple[HashCounts, np.ndarray]:
    """Return the per-hash sums of a bucket's requests, and the index of each requested hash in those sums."""
    hashes, counts, _ = _unpack_counts(requests)
    order = np.argsort(hashes, kind="stable")
    run_offsets = arrays.run_offsets(hashes[order])
    inverse_indices = np.empty_like(order)
    inverse_indices[order] = arrays.owners(run_offsets)
    return (
        HashCounts(
            hashes[order[run_offsets[:-1]]], arrays.row_sums(counts[order], run_offsets)
        ),
        inverse_indices,
    )


def _build_responses(requests: pa.Table, totals: np.ndarray) -> Arrays:
    """Build one response row per request that contains a hash with a total greater than one."""
    hashes, offsets = arrays.from_binary(requests["hashes"], np.uint64)
    duplicate_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(duplicate_indices, offsets)
    senders, offsets = np.asarray(requests["sender"])[np.diff(offsets) > 0], np.unique(
        offsets
    )
    return senders, *(
        arrays.to_binary(values[duplicate_indices], offsets)
        for values in (hashes, totals)
    )
