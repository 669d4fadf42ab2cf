"""Data quality audits for the message log and reconciliation across vote sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    timestamp_add,
)
from pyspark.sql.types import ArrayType, StructType

from tallyworks.functions.evaluation import evaluate_once
from tallyworks.functions.json import (
    parse_array_permissive,
    quote_numbers,
    restore_number_literals,
)
from tallyworks.operators.lookup import LookupTable
from tallyworks.operators.running import with_running_aggregates
from tallyworks.operators.sets import compute_membership
from tallyworks.streaming.message_log import MESSAGE_ID_COLUMNS, PARTITION_COLUMNS
from tallyworks.votes.messages import (
    check_messages,
    deduplicate_messages,
    parse_messages,
)
from tallyworks.votes.parties import PENDING_NAME
from tallyworks.votes.schema import VOTE_SCHEMA, Verdict

LATE_AFTER_SECONDS = 60


def compute_partition_health(
    messages: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Return each partition's offset range and counts of distinct `messages`, `redelivered`, `gaps` and `late`.

    A message is late if it was sent more than `late_after_seconds` before a message with a lower offset.
    """
    offset = col("msg_offset")
    sent_at = col("sent_at")
    deduplicated = messages.groupBy(*MESSAGE_ID_COLUMNS).agg(
        count("*").alias("deliveries"), F.max(sent_at).alias("sent_at")
    )
    maxima = {"previous": offset, "newest": sent_at}
    with_maxima = with_running_aggregates(
        deduplicated,
        PARTITION_COLUMNS,
        "msg_offset",
        maxima=maxima,
        totals_from=messages,
    )
    return with_maxima.groupBy(*PARTITION_COLUMNS).agg(
        count("*").alias("messages"),
        F.sum(col("deliveries") - 1).alias("redelivered"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(offset > col("previous") + 1).alias("gaps"),
        count_if(
            sent_at < timestamp_add("SECOND", lit(-late_after_seconds), "newest")
        ).alias("late"),
    )


def find_unknown_codes(messages: DataFrame, parties: LookupTable) -> DataFrame:
    """Return the unknown or null codes that would fail a strict load, with message count and first send time."""
    unmatched = parties.attach(
        parse_messages(messages).filter("is_object"), "left_anti"
    )
    return (
        deduplicate_messages(unmatched, "sigla", "sent_at")
        .groupBy("sigla")
        .agg(count("*").alias("messages"), F.min("sent_at").alias("first_sent_at"))
    )


def build_pending_parties(messages: DataFrame, parties: LookupTable) -> DataFrame:
    """Build a placeholder party table row for each unknown code in `messages`."""
    unknown_codes = find_unknown_codes(messages, parties).filter(
        col("sigla").isNotNull()
    )
    return unknown_codes.select("sigla", lit(PENDING_NAME).alias("partido"))


def find_repeat_voters(messages: DataFrame) -> DataFrame:
    """Return each `cpf` that appears in more than one message, ignoring redeliveries."""
    with_cpf = parse_messages(messages).filter(col("cpf").isNotNull())
    per_voter = deduplicate_messages(with_cpf, "cpf", "sigla", "sent_at").groupBy("cpf")
    return per_voter.agg(
        count("*").alias("messages"),
        count_distinct("sigla").alias("codes"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    ).filter(col("messages") > 1)


def count_station_rejections(messages: DataFrame, parties: LookupTable) -> DataFrame:
    """Return the message count, rejection counts by reason and rejection rate for each station (`msg_key`)."""
    verdict = col("verdict")
    validated = deduplicate_messages(
        check_messages(messages, parties), "msg_key", verdict
    )
    return validated.groupBy("msg_key").agg(
        count("*").alias("messages"),
        *(count_if(verdict == reason).alias(reason) for reason in Verdict.REJECTIONS),
        (count_if(verdict != Verdict.OK) / count("*")).alias("rejected_share"),
    )


def reconcile_sources(
    files: DataFrame, messages: DataFrame, voters: DataFrame
) -> DataFrame:
    """Count the voter IDs (`cpfs`) in each combination of sources, including IDs from invalid votes."""
    body = col("body")
    voter_id_schema = StructType([VOTE_SCHEMA["cpf"]])
    files = files.withColumn(
        "votes", evaluate_once(parse_array_permissive(body, voter_id_schema))
    )
    files = restore_number_literals(
        files,
        "votes",
        ArrayType(voter_id_schema),
        parse_array_permissive(quote_numbers(body), voter_id_schema),
    )
    sources = {
        "in_files": files.select(inline("votes")),
        "in_messages": parse_messages(messages).select("cpf"),
        "in_voters": voters.select("cpf"),
    }
    membership = compute_membership(sources).filter(col("cpf").isNotNull())
    return membership.groupBy(*sources).agg(count("*").alias("cpfs"))
