"""Streaming vote counts per party, where a voter's newer vote retracts their previous one.

Each voter's current choice is kept in Spark's state store, so batch cost scales with the voters in that batch.
State is sharded with a few hundred voters per key, because one Python call per voter would be much slower.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructType

from tallyworks.operators.lookup import LookupTable
from tallyworks.sinks.keyed_table import KeyedTable
from tallyworks.sources.folder import Folder
from tallyworks.streaming.message_log import MESSAGE_ID_COLUMNS, MessageLog
from tallyworks.streaming.runner import Batch, RunningStream, StreamOptions
from tallyworks.votes.messages import parse_accepted_votes

STANDINGS_SCHEMA = (
    StructType()
    .add("partido", StringType())
    .add("votes", LongType())
    .add("stream", StringType())
)
# Sort key for a voter's latest ballot. Timestamps are passed as strings, which sort the same and cannot overflow in pandas.
BALLOT_COLUMNS = ["sent_at", *MESSAGE_ID_COLUMNS, "partido"]
SHARDS_PER_STATE_PARTITION = 128


class LiveTally:
    """Persisted vote totals. A stream with a new checkpoint starts from zero and supersedes all previous totals."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.standings = KeyedTable(spark, path, STANDINGS_SCHEMA, ["partido"])

    def read(self) -> DataFrame:
        """Return the current `votes` for each `partido` with at least one vote."""
        latest_stream_id = (
            self.standings.history().agg(max_by("stream", "revision")).scalar()
        )
        return (
            self.standings.read()
            .where((col("stream") == latest_stream_id) & (col("votes") > 0))
            .drop("stream")
        )

    def follow(
        self,
        log: MessageLog,
        parties: LookupTable,
        options: StreamOptions,
        num_shards: int | None = None,
    ) -> RunningStream:
        """Start a streaming query that counts the votes in `log`.

        Args:
            num_shards: Number of state keys to hash voters into; aim for about 500 voters per shard.
                Fixed on the first run. Defaults to a multiple of the number of state partitions.
        """

        def upsert_batch(batch: Batch) -> None:
            self.standings.upsert(batch.rows.withColumn("stream", lit(batch.stream)))

        votes = parse_accepted_votes(log.subscribe(self.spark), parties).where(
            col("cpf").isNotNull()
        )
        shard = pmod(
            xxhash64("cpf"), lit(self._shard_count(options, num_shards))
        ).alias("shard")
        sent_at = coalesce(col("sent_at").cast("string"), lit(""))
        ballots = votes.withColumn("sent_at", sent_at).select(
            shard, "cpf", *BALLOT_COLUMNS
        )
        deltas = (
            ballots.mapInPandas(_deduplicate_before_shuffle, ballots.schema)
            .groupBy("shard")
            .applyInPandasWithState(
                _compute_vote_deltas,
                "partido string, votes long",
                "choices string",
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        return RunningStream(
            deltas.groupBy("partido").agg(F.sum("votes").alias("votes")),
            upsert_batch,
            options,
        )

    def _shard_count(self, options: StreamOptions, requested_shards: int | None) -> int:
        shard_count_file = Folder(self.spark, options.checkpoint) / "shards"
        if not shard_count_file.exists():
            num_partitions = options.state_partitions or int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            shard_count_file.write_text(
                str(requested_shards or SHARDS_PER_STATE_PARTITION * num_partitions)
            )
        return int(shard_count_file.read_text())


def _deduplicate_before_shuffle(
    parts: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Keep the latest ballot per voter in each pandas batch to reduce shuffle skew from hot keys."""
    for ballots in parts:
        yield ballots.sort_values(BALLOT_COLUMNS).drop_duplicates("cpf", keep="last")


def _compute_vote_deltas(
    shard: tuple, parts: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update one shard's voter state and yield the net change in votes per party."""
    choices = json.loads(state.get[0]) if state.exists else {}
    deltas = Counter()
    for ballots in parts:
        for cpf, *ballot in zip(
            *(ballots[name].tolist() for name in ("cpf", *BALLOT_COLUMNS))
        ):
            if (previous_ballot := choices.get(cpf, [])) < ballot:
                deltas.subtract(previous_ballot[-1:])
                deltas[ballot[-1]] += 1
                choices[cpf] = ballot
    if deltas:
        state.update((json.dumps(choices, separators=(",", ":")),))
        yield pd.DataFrame({"partido": list(deltas), "votes": list(deltas.values())})
