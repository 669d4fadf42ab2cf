"""SCD Type 2 voter history, preserving the row versions that the keyed voter table overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct

from tallyworks.operators.numbering import numbered
from tallyworks.operators.sets import union_all
from tallyworks.operators.skew import lookup_join, split_by_hot_keys
from tallyworks.plans.lineage import materialize
from tallyworks.votes.ballots import (
    ORIGIN_SCHEMA,
    ballots_from_previous_poll,
    ballots_from_messages,
)
from tallyworks.votes.schema import VOTER_SCHEMA


def build_change_history(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Build the history of each `cpf` from its stored row and accepted `votes`, skipping unchanged rows.

    `version` starts at 1. `valid_from` is null for a stored row, and `valid_to` is null for the current version.
    Ballots for most voters are shuffled once. Hot keys are spread across multiple tasks to avoid skew.
    """
    # Materialize so that counting the ballots does not reparse the messages.
    ballots = materialize(
        union_all(
            ballots_from_previous_poll(voters), ballots_from_messages(votes)
        ).select(*VOTER_SCHEMA.names, "origin.*")
    )
    regular_ballots, hot_key_ballots = split_by_hot_keys(ballots, ["cpf"])
    return union_all(
        _history_by_window(regular_ballots), _history_by_range_sort(hot_key_ballots)
    )


def _history_by_window(ballots: DataFrame) -> DataFrame:
    """Build each voter's history in one task using a window. Duplicates sort together and are dropped as unchanged."""
    voter_window = Window.partitionBy("cpf").orderBy(
        *ORIGIN_SCHEMA.names, "genero", "idade", "partido"
    )
    # Lag each column separately: a lagged struct would be built before the shuffle and increase its size.
    previous = struct(
        *(lag(name).over(voter_window).alias(name) for name in VOTER_SCHEMA.names)
    )
    changes = ballots.withColumn("previous", previous).filter(
        ~struct(*VOTER_SCHEMA.names).eqNullSafe(col("previous"))
    )
    version = row_number().over(voter_window).cast("long")
    valid_to = lead("time").over(voter_window)
    versions = changes.withColumns(
        {"version": version, "valid_from": col("time"), "valid_to": valid_to}
    )
    return versions.select(
        "cpf", "version", "genero", "idade", "partido", "valid_from", "valid_to"
    )


def _history_by_range_sort(ballots: DataFrame) -> DataFrame:
    """Build history with a range sort and self-joins on row number, avoiding skew at the cost of extra shuffles."""
    states = numbered(ballots.distinct(), ["cpf", *ORIGIN_SCHEMA.names])
    state = struct(*VOTER_SCHEMA.names)
    previous_states = states.select(
        (col("place") + 1).alias("place"), state.alias("previous")
    )
    changes = states.join(previous_states, "place", "left").filter(
        ~state.eqNullSafe(col("previous"))
    )
    changes = changes.select(
        *VOTER_SCHEMA.names,
        col("time").alias("valid_from"),
        col("place").alias("state"),
    )

    versions = numbered(changes, ["state"])
    next_versions = versions.select(
        "cpf", (col("place") - 1).alias("place"), col("valid_from").alias("valid_to")
    )
    first_row_numbers = versions.groupBy("cpf").agg(F.min("place").alias("first_place"))
    joined = lookup_join(
        versions.join(next_versions, ["cpf", "place"], "left"),
        first_row_numbers,
        ["cpf"],
    )
    version = (col("place") - col("first_place") + 1).alias("version")
    return joined.select(
        "cpf", version, "genero", "idade", "partido", "valid_from", "valid_to"
    )
