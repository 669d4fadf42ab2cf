"""Schemas, table definitions and validation verdicts for the vote pipeline."""

from __future__ import annotations

from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tallyworks.sources.tables import Table
from tallyworks.streaming.message_log import MESSAGE_SCHEMA, MESSAGE_ID_COLUMNS

_PERSON_SCHEMA = (
    StructType()
    .add("cpf", StringType())
    .add("genero", StringType())
    .add("idade", IntegerType())
)
_PARTY_NAME_FIELD = StructField("partido", StringType())

VOTE_SCHEMA = StructType([*_PERSON_SCHEMA, StructField("sigla", StringType())])
VOTER_SCHEMA = StructType([*_PERSON_SCHEMA, _PARTY_NAME_FIELD])
STREAMED_VOTE_SCHEMA = StructType(
    [
        *(MESSAGE_SCHEMA[name] for name in MESSAGE_ID_COLUMNS),
        *VOTE_SCHEMA,
        _PARTY_NAME_FIELD,
    ]
)
REJECTED_MESSAGE_SCHEMA = StructType(
    [*MESSAGE_SCHEMA, StructField("verdict", StringType())]
)

MESSAGES = Table("vote_messages", MESSAGE_SCHEMA)
FILES = Table("vote_files", "file_name string, arrived_at timestamp_ntz, body string")
PARTIES = Table("parties", "sigla string, partido string")
VOTERS = Table("voters", VOTER_SCHEMA)

# Sentinel value stored when a vote has no age.
UNKNOWN_AGE = 0


class Verdict:
    """Possible validation results for a message or file."""

    OK = "ok"
    EMPTY = "empty"
    MALFORMED = "malformed"
    MISTYPED = "mistyped"
    NO_CODE = "no_code"
    UNKNOWN_CODE = "unknown_code"
    NO_CPF = "no_cpf"

    UNREADABLE = (MALFORMED, MISTYPED)
    REJECTIONS = (EMPTY, MALFORMED, MISTYPED, NO_CODE, UNKNOWN_CODE)


class RejectedInput(Exception):
    """Raised when a file or message fails validation in strict mode."""
