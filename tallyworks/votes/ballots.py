"""Precedence rules for deduplicating each voter's votes.

A ballot is a vote with a `cpf` and an `origin`; the highest origin takes precedence. Messages override files,
and both override the previous poll. Within a channel, the latest vote is kept, with ties broken by source position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyworks.operators.ranking import last_per_key
from tallyworks.votes.schema import VOTER_SCHEMA

FILE_CHANNEL = 1
MESSAGE_CHANNEL = 2

ORIGIN_SCHEMA = (
    StructType()
    .add("channel", IntegerType())
    .add("time", TimestampNTZType())
    .add("source", StringType())
    .add("part", IntegerType())
    .add("position", LongType())
)
BALLOT_SCHEMA = StructType([*VOTER_SCHEMA, StructField("origin", ORIGIN_SCHEMA)])


def _to_ballots(votes: DataFrame, origin: Column) -> DataFrame:
    return votes.filter(col("cpf").isNotNull()).select(
        *VOTER_SCHEMA.names, origin.cast(ORIGIN_SCHEMA).alias("origin")
    )


def ballots_from_messages(votes: DataFrame) -> DataFrame:
    """Convert accepted messages with a `cpf` to ballots, with precedence by send time, then log position."""
    return _to_ballots(
        votes, struct(lit(MESSAGE_CHANNEL), "sent_at", "topic", "part_no", "msg_offset")
    )


def ballots_from_files(votes: DataFrame) -> DataFrame:
    """Convert file votes with a `cpf` to ballots, with precedence by arrival time, file name and position."""
    return _to_ballots(
        votes, struct(lit(FILE_CHANNEL), "arrived_at", "file_name", lit(0), "position")
    )


def ballots_from_previous_poll(voters: DataFrame) -> DataFrame:
    """Convert a previous poll's voters to ballots with a null origin, so any new vote overrides them."""
    return _to_ballots(voters, lit(None))


def deduplicate_ballots(ballots: DataFrame) -> DataFrame:
    """Return the highest-precedence ballot for each voter."""
    return last_per_key(ballots, ["cpf"], ["origin"])
