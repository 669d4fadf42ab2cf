"""Aggregate poll results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.sets import union_all
from tallyworks.votes.ballots import (
    deduplicate_ballots,
    ballots_from_files,
    ballots_from_messages,
)
from tallyworks.votes.files import validate_files, extract_file_votes
from tallyworks.votes.messages import parse_accepted_votes, deduplicate_messages


def resolve_voter_choices(
    messages: DataFrame, files: DataFrame, parties: LookupTable
) -> DataFrame:
    """Return one `partido` per `cpf`, deduplicating ballots across messages and files."""
    ballots = union_all(
        ballots_from_messages(parse_accepted_votes(messages, parties)),
        ballots_from_files(extract_file_votes(validate_files(files, parties), parties)),
    )
    return deduplicate_ballots(ballots.select("cpf", "partido", "origin")).drop(
        "origin"
    )


def tally(choices: DataFrame, parties: LookupTable) -> DataFrame:
    """Return the `votes` and `share` of every party, including parties with no votes."""
    vote_rows = union_all(
        choices.select("partido", lit(1).alias("votes")),
        parties.rows.select("partido", lit(0).alias("votes")),
    )
    totals = vote_rows.groupBy("partido").agg(F.sum("votes").alias("votes"))
    return totals.withColumn(
        "share", try_divide("votes", totals.agg(F.sum("votes")).scalar())
    )


def count_votes_per_code(votes: DataFrame) -> DataFrame:
    """Count loaded `votes` by `sigla` and assigned `partido`, without deduplicating by voter."""
    return votes.groupBy("sigla", "partido").agg(count("*").alias("votes"))


def count_party_switches(choices: DataFrame, voters: DataFrame) -> DataFrame:
    """Count the `voters` present in both polls by `earlier_partido` and current `partido`."""
    previous_choices = voters.select("cpf", col("partido").alias("earlier_partido"))
    return (
        choices.join(previous_choices, "cpf")
        .groupBy("earlier_partido", "partido")
        .agg(count("*").alias("voters"))
    )


def get_station_winners(messages: DataFrame, parties: LookupTable) -> DataFrame:
    """Return the party with the most accepted messages at each station (`msg_key`), including ties.

    The window runs over aggregated counts, so even the busiest station's partition has only one row per party.
    """
    votes = deduplicate_messages(
        parse_accepted_votes(messages, parties), "msg_key", "partido"
    )
    counts = votes.groupBy("msg_key", "partido").agg(count("*").alias("votes"))
    station_window = Window.partitionBy("msg_key")
    with_station_stats = counts.withColumns(
        {
            "station_votes": F.sum("votes").over(station_window),
            "most": F.max("votes").over(station_window),
        }
    )
    return with_station_stats.filter(col("votes") == col("most")).drop("most")
