"""Pack tokenised documents into training sequences, splitting only documents longer than a sequence.

Only the length histogram is collected to the driver. The packing plan built from it assigns a position to the nth
piece of each length. The sizes of both the histogram and the plan depend only on the sequence length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyworks.llm import arrays
from tallyworks.llm.bpe import TEXT_SLICE_BYTES
from tallyworks.llm.configuration_lp import Configuration, plan_bins
from tallyworks.llm.frames import (
    Arrays,
    quoted_col,
    flat_map_slices,
    utf8_col,
    get_column_type,
)
from tallyworks.llm.tokenizer import Encoder, read_spec
from tallyworks.plans.lineage import materialize
from tallyworks.sources.tables import create_dataframe

# Each row assigns pieces of one length, starting at `first_rank`, to consecutive sequences, `side_by_side` per sequence.
PLACEMENT_SCHEMA = "length long, first_rank long, pieces long, side_by_side long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split into pieces of `capacity` tokens; the last may be shorter.

    Returns:
        The document id, `piece` (zero-based index), `start` (token offset in the document), `length` and `ids`
        (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing only `end_id`.
        Every row is treated as a document, even if its id is null or duplicated.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = Encoder(read_spec(tokenizer_file))

    def encode_and_split(texts: pa.Array, doc_ids: pa.Array) -> Arrays:
        ids, offsets = encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        counts = (doc_lengths + capacity - 1) // capacity
        rows = arrays.owners(arrays.counts_to_offsets(counts))
        piece_idx = arrays.ranges(np.zeros_like(counts), counts)
        lengths = np.minimum(doc_lengths[rows] - piece_idx * capacity, capacity)
        return (
            doc_ids.take(rows),
            piece_idx,
            piece_idx * capacity,
            lengths,
            arrays.to_binary(ids, arrays.counts_to_offsets(lengths)),
        )

    texts = docs.select(
        utf8_col(text_column).alias("text"), quoted_col(id_column).alias("id")
    )
    schema = f"id {get_column_type(docs, id_column)}, piece int, start long, length long, ids binary"
    return flat_map_slices(
        texts, encode_and_split, schema, TEXT_SLICE_BYTES
    ).withColumnRenamed("id", id_column)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    order: Sequence[str] = (),
    length_column: str = "length",
) -> DataFrame:
    """Bin-pack pieces contiguously into sequences of at most `capacity` tokens, adding `sequence_id` and `offset`.

    Both columns are null if a piece's length is null or not between 1 and `capacity`. Pieces of equal length are
    interchangeable; within each shard, they are assigned positions sorted by the `order` columns.
    """
    length = quoted_col(length_column).cast("long")
    valid_length = (
        when(length.between(1, capacity), length).otherwise(0).alias("length")
    )
    row_id = monotonically_increasing_id().alias("number")
    materialized = materialize(
        pieces.select(struct("*").alias("row"), valid_length, row_id)
    )
    histogram = dict(materialized.groupBy("length").count().collect())
    ranked = _rank_within_length(materialized, histogram, order)

    bins = plan_bins(
        {size: count for size, count in histogram.items() if size}, capacity
    )
    plan = create_dataframe(
        pieces.sparkSession, _iter_placements(bins), PLACEMENT_SCHEMA
    ).withColumnRenamed("length", "planned")
    relative_rank = col("rank") - col("first_rank")
    join_condition = [
        col("length") == col("planned"),
        relative_rank >= 0,
        relative_rank < col("pieces"),
    ]
    sequence_id = col("first_sequence") + call_function(
        "div", relative_rank, col("side_by_side")
    )
    offset = col("first_offset") + relative_rank % col("side_by_side") * col("length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return (
        ranked.join(broadcast(plan), join_condition, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `length`, piece start `offsets` and concatenated token `ids`."""
    grouped = packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id")
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = grouped.agg(F.sum("length").alias("length"), sorted_pieces)
    return sequences.select(
        "sequence_id", "length", col("pieces.offset").alias("offsets"), ids.alias("ids")
    )


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], order: Sequence[str]
) -> DataFrame:
    """Add a zero-based `rank` within each length, sharding frequent lengths to the mean partition size to avoid skew."""
    rows_per_partition = sum(histogram.values()) / int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shard_counts = [
        (length, math.ceil(count / rows_per_partition))
        for length, count in histogram.items()
    ]
    shards = create_dataframe(
        pieces.sparkSession, shard_counts, "length long, shards long"
    )
    sharded = pieces.join(broadcast(shards), "length").withColumn(
        "shard", pmod(xxhash64("number"), "shards")
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        *(col("row")[name] for name in order), "number"
    )
    numbered = sharded.withColumn("place", row_number().over(shard_window)).join(
        shard_offsets, ["length", "shard"]
    )
    return numbered.select(
        "row", "length", (col("before") + col("place") - 1).alias("rank")
    )


def _iter_placements(
    bins: Sequence[tuple[Configuration, int]],
) -> Iterator[tuple[int, ...]]:
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for configuration, num_sequences in bins:
        offset = 0
        for length, pieces_per_sequence in Counter(configuration).items():
            yield length, next_rank[
                length
            ], num_sequences * pieces_per_sequence, pieces_per_sequence, first_sequence, offset
            next_rank[length] += num_sequences * pieces_per_sequence
            offset += length * pieces_per_sequence
        first_sequence += num_sequences
