"""Parse and validate vote messages. All transformations support both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, format_string, lit, when

from tallyworks.functions.evaluation import assert_condition
from tallyworks.functions.text import is_blank
from tallyworks.operators.lookup import LookupTable
from tallyworks.sources.json_lines import with_record
from tallyworks.streaming.message_log import MESSAGE_ID_COLUMNS
from tallyworks.votes.schema import UNKNOWN_AGE, VOTE_SCHEMA, RejectedInput, Verdict


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse `msg_value` and add the vote fields, `is_object` and `flaw` (the parse error, or null)."""
    is_object = col("record").isNotNull()
    parse_error = (
        when(col("mistyped"), Verdict.MISTYPED)
        .when(is_object, None)
        .when(is_blank(col("msg_value")), Verdict.EMPTY)
        .otherwise(Verdict.MALFORMED)
    )
    return with_record(messages, VOTE_SCHEMA, "msg_value").select(
        *messages.columns,
        *(f"record.{name}" for name in VOTE_SCHEMA.names),
        is_object.alias("is_object"),
        parse_error.alias("flaw"),
    )


def check_messages(
    messages: DataFrame, parties: LookupTable, need_cpf: bool = False
) -> DataFrame:
    """Add the vote fields, `partido` and `verdict`, retaining `msg_value` only for rejected messages.

    With `need_cpf`, votes with a null `cpf` are also rejected.
    """
    vote_verdict = (
        when(col("sigla").isNull(), Verdict.NO_CODE)
        .when(col("partido").isNull(), Verdict.UNKNOWN_CODE)
        .when(lit(need_cpf) & col("cpf").isNull(), Verdict.NO_CPF)
        .otherwise(Verdict.OK)
    )
    validated = parties.attach(parse_messages(messages)).withColumn(
        "verdict", coalesce("flaw", vote_verdict)
    )
    return validated.withColumn(
        "msg_value", when(col("verdict") != Verdict.OK, col("msg_value"))
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the messages that passed validation, filling null ages with `UNKNOWN_AGE`."""
    return validated.filter(col("verdict") == Verdict.OK).fillna(UNKNOWN_AGE, ["idade"])


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation."""
    return validated.filter(col("verdict") != Verdict.OK)


def parse_accepted_votes(messages: DataFrame, parties: LookupTable) -> DataFrame:
    """Parse and validate messages in one pass and return the accepted votes. Redeliveries are not deduplicated."""
    return filter_accepted(check_messages(messages, parties))


def deduplicate_messages(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per message with its ID and `columns`.

    Redeliveries are exact duplicates, so only the required columns need to be shuffled.
    """
    return messages.select(*MESSAGE_ID_COLUMNS, *columns).distinct()


def validation_error_message() -> Column:
    """Build an error message column from the verdict, any unknown party code and the message ID."""
    unknown_code = when(
        col("verdict") == Verdict.UNKNOWN_CODE, format_string("'%s'", "sigla")
    )
    return concat_ws(
        " ",
        "verdict",
        unknown_code,
        lit("in message"),
        concat_ws("/", *MESSAGE_ID_COLUMNS),
    )


def raise_on_verdicts(validated: DataFrame, verdicts: Sequence[str]) -> None:
    """Raise `RejectedInput` for the first message whose verdict is in `verdicts`, if any."""
    if verdicts:
        failures = validated.filter(col("verdict").isin(*verdicts)).orderBy(
            *MESSAGE_ID_COLUMNS
        )
        if first_failure := failures.select(validation_error_message()).first():
            raise RejectedInput(first_failure[0])


def validate_messages(
    messages: DataFrame, parties: LookupTable, strict: bool = False
) -> DataFrame:
    """Return each distinct message's `verdict` and its vote fields, which are null if parsing failed.

    With `strict`, a malformed or mistyped message fails any action on the result, even a count.
    """
    validated = check_messages(messages, parties)
    if strict:
        validated = validated.filter(
            assert_condition(
                ~col("verdict").isin(*Verdict.UNREADABLE), validation_error_message()
            )
        )
    vote_fields = (
        when(col("flaw").isNull(), col(name)).alias(name) for name in VOTE_SCHEMA.names
    )
    return deduplicate_messages(validated, "verdict", *vote_fields)
