"""The voter table: one current row per `cpf`, upserted from files and from the stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, struct, when

from tallyworks.functions.numbers import strictly_between
from tallyworks.ledger.reader import GroupReader
from tallyworks.operators.lookup import LookupTable
from tallyworks.sinks.keyed_table import BUCKET_COUNT_THRESHOLD, KeyedTable
from tallyworks.streaming.message_log import MESSAGE_ID_COLUMNS, MessageLog
from tallyworks.streaming.runner import Batch, RunningStream, StreamOptions
from tallyworks.votes.ballots import (
    BALLOT_SCHEMA,
    deduplicate_ballots,
    ballots_from_previous_poll,
    ballots_from_files,
    ballots_from_messages,
)
from tallyworks.votes.files import (
    checked_once,
    get_failed_files,
    extract_file_votes,
    report_problems,
)
from tallyworks.votes.messages import (
    filter_accepted,
    check_messages,
    raise_on_verdicts,
    filter_rejected,
)
from tallyworks.votes.schema import (
    REJECTED_MESSAGE_SCHEMA,
    UNKNOWN_AGE,
    VOTER_SCHEMA,
    Verdict,
)


class VoterTable:
    """Voter table that tracks each vote's origin, so a replayed or late vote never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.ballots = KeyedTable(
            spark,
            path,
            BALLOT_SCHEMA,
            ["cpf"],
            precedence=["origin"],
            buckets=BUCKET_COUNT_THRESHOLD,
        )

    def read(self) -> DataFrame:
        """Return the current row for each voter."""
        return self.ballots.read().select(*VOTER_SCHEMA.names)

    def add_earlier_poll(self, voters: DataFrame) -> None:
        """Upsert voters from a previous poll, one row per `cpf`. Any vote in the current poll takes precedence."""
        self.ballots.upsert(ballots_from_previous_poll(voters))

    def merge_files(
        self, files: DataFrame, parties: LookupTable, report_path: str
    ) -> DataFrame:
        """Upsert the votes in `files` (`file_name`, `arrived_at`, `body`) and return the whole table.

        The `outcome` column is 'inserted' for new voters, 'updated' for existing voters with a vote in the
        files, and 'kept' otherwise. Failed files and votes without `cpf` are reported to `report_path`.
        """
        with checked_once(
            files.select("file_name", "arrived_at", "body"), parties
        ) as validated_files:
            votes = extract_file_votes(validated_files, parties)
            missing_cpf_counts = (
                votes.filter(col("cpf").isNull())
                .groupBy("file_name", lit(Verdict.NO_CPF))
                .count()
            )
            report_problems(
                get_failed_files(validated_files).union(missing_cpf_counts), report_path
            )
            revision = self.ballots.upsert(
                deduplicate_ballots(ballots_from_files(votes))
            )

        outcome = (
            when(F.max("revision") < revision, "kept")
            .when(F.min("revision") < revision, "updated")
            .otherwise("inserted")
        )
        latest_ballot = F.max(
            struct("origin", "revision", "genero", "idade", "partido")
        )
        merged = (
            self.ballots.history()
            .groupBy("cpf")
            .agg(latest_ballot.alias("current"), outcome.alias("outcome"))
        )
        return merged.select("*", "current.*").select(*VOTER_SCHEMA.names, "outcome")

    def follow(
        self,
        log: MessageLog,
        parties: LookupTable,
        rejects_path: str,
        options: StreamOptions,
        reader: GroupReader | None = None,
        fail_on: Sequence[str] = (),
    ) -> RunningStream:
        """Start a streaming query that upserts each micro-batch of `log`.

        Rejected messages and votes without `cpf` go to the dead-letter table at `rejects_path`. Both tables are
        keyed, so writes are idempotent under redelivery and batch retries, and the query can be stateless.

        Args:
            reader: the consumer group used to restore and commit the stream's offsets.
            fail_on: verdicts that fail the batch before any of its rows are written, instead of being dead-lettered.
        """
        rejects_table = get_rejects_table(self.spark, rejects_path)
        reader = reader or GroupReader(self.spark)
        start_offsets = reader.start_offsets(
            options, rejects_table.folder, log.redelivers
        )
        record_offsets = reader.announcer(start_offsets)

        def upsert_batch(batch: Batch) -> None:
            record_offsets(batch)
            raise_on_verdicts(batch.rows, fail_on)
            rejects_table.upsert(filter_rejected(batch.rows))
            self.ballots.upsert(
                deduplicate_ballots(ballots_from_messages(filter_accepted(batch.rows)))
            )

        return RunningStream(
            check_messages(
                log.subscribe(self.spark, start_offsets), parties, need_cpf=True
            ),
            upsert_batch,
            options,
        )


def get_rejects_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the dead-letter table of messages rejected by `VoterTable.follow`, each with its `verdict`."""
    return KeyedTable(
        spark,
        path,
        REJECTED_MESSAGE_SCHEMA,
        MESSAGE_ID_COLUMNS,
        buckets=BUCKET_COUNT_THRESHOLD,
    )


def summarize_party_demographics(voters: DataFrame) -> DataFrame:
    """Return voter counts and the range of known ages for each party and gender."""
    age = nullif("idade", lit(UNKNOWN_AGE))
    return voters.groupBy("partido", "genero").agg(
        count("*").alias("people"),
        count_if(age.isNull()).alias("unknown_age"),
        count_if(strictly_between(age, 25, 50)).alias("over_25_under_50"),
        F.min(age).alias("youngest"),
        F.max(age).alias("oldest"),
    )
