"""Validate and load uploaded vote files.

Each file is a row with `file_name` and `body`. The body contains one JSON vote or an array of votes, with any
formatting. A file is accepted or rejected as a whole.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from tallyworks.functions.evaluation import evaluate_once
from tallyworks.functions.json import (
    to_string_schema,
    parse_array,
    quote_numbers,
    restore_number_literals,
)
from tallyworks.functions.text import is_blank
from tallyworks.operators.lookup import LookupTable
from tallyworks.plans.lineage import cached
from tallyworks.sinks.tables import append
from tallyworks.sources.files import small_file_packing
from tallyworks.votes.schema import (
    UNKNOWN_AGE,
    VOTE_SCHEMA,
    VOTER_SCHEMA,
    RejectedInput,
    Verdict,
)

logger = logging.getLogger(__name__)

STRING_AGE_SCHEMA = StructType().add("idade", StringType())


def validate_files(files: DataFrame, parties: LookupTable) -> DataFrame:
    """Validate each file, replacing `body` with a `verdict` and a `votes` array (null if the file is malformed)."""
    body = col("body")
    votes = col("votes")
    untyped = col("untyped")

    def has_null_field(vote: Column) -> Column:
        return (
            vote.cpf.isNull()
            | vote.genero.isNull()
            | vote.idade.isNull()
            | vote.sigla.isNull()
        )

    def count_non_null_ages(parsed_votes: Column) -> Column:
        return array_size(array_compact(parsed_votes["idade"]))

    # A null field is either missing or unparseable. Reparse only those files, with ages as strings, to tell which.
    needs_reparse = exists(votes, has_null_field)
    parsed = files.withColumn("votes", evaluate_once(parse_array(body, VOTE_SCHEMA)))
    parsed = restore_number_literals(
        parsed,
        "votes",
        ArrayType(VOTE_SCHEMA),
        parse_array(quote_numbers(body), to_string_schema(VOTE_SCHEMA)),
    )
    parsed = parsed.withColumn(
        "untyped",
        evaluate_once(when(needs_reparse, parse_array(body, STRING_AGE_SCHEMA))),
    )
    is_malformed = (
        votes.isNull() | exists(votes, isnull) | (needs_reparse & untyped.isNull())
    )
    parse_error = (
        when(is_blank(body), Verdict.EMPTY)
        .when(is_malformed, Verdict.MALFORMED)
        .when(
            count_non_null_ages(untyped) > count_non_null_ages(votes), Verdict.MISTYPED
        )
    )
    metadata_columns = [name for name in files.columns if name != "body"]
    flagged = parties.with_all_known(
        parsed.select(
            *metadata_columns, votes, evaluate_once(parse_error).alias("flaw")
        ),
        votes["sigla"],
    )
    return flagged.select(
        *metadata_columns,
        coalesce(
            "flaw", when(col("all_known"), Verdict.OK), lit(Verdict.UNKNOWN_CODE)
        ).alias("verdict"),
        when(
            ~col("flaw").eqNullSafe(Verdict.MALFORMED), coalesce(votes, array())
        ).alias("votes"),
    )


@contextmanager
def checked_once(files: DataFrame, parties: LookupTable) -> Iterator[DataFrame]:
    """Yield the cached result of `validate_files`, so multiple actions read and parse each file only once."""
    with small_file_packing(files.sparkSession), cached(
        validate_files(files, parties)
    ) as validated:
        yield validated


def get_file_verdicts(validated: DataFrame) -> DataFrame:
    """Return the `file_name`, `verdict` and vote count (`votes`) for each validated file."""
    return validated.select(
        "file_name", "verdict", array_size("votes").cast("long").alias("votes")
    )


def get_failed_files(validated: DataFrame) -> DataFrame:
    """Return the verdicts for files that failed validation. Empty files are not treated as failures."""
    return get_file_verdicts(validated).filter(
        ~col("verdict").isin(Verdict.OK, Verdict.EMPTY)
    )


def extract_file_votes(validated: DataFrame, parties: LookupTable) -> DataFrame:
    """Explode valid files into votes with file metadata, `position` and party name, filling in null ages."""
    valid_files = validated.filter(col("verdict") == Verdict.OK)
    votes = valid_files.select(
        "*", posexplode("votes").alias("position", "vote")
    ).select("*", "vote.*")
    return parties.attach_strictly(
        votes.drop("verdict", "votes", "vote"), "partido"
    ).fillna(UNKNOWN_AGE, ["idade"])


def report_problems(problems: DataFrame, report_table: str) -> None:
    """Append (`file_name`, `verdict`, `votes`) rows to `report_table` and log the file count per verdict."""
    append(problems, report_table)
    for verdict, count in problems.groupBy("verdict").count().collect():
        logger.warning(
            "%d vote file(s) reported as %s in %s", count, verdict, report_table
        )


def load_files(
    files: DataFrame,
    parties: LookupTable,
    target_table: str,
    report_table: str,
    strict: bool = False,
) -> None:
    """Append votes from valid files to `target_table` and record failed files in `report_table`.

    All files are validated first. With `strict`, any failure raises `RejectedInput` before votes are written.
    """
    with checked_once(files.select("file_name", "body"), parties) as validated:
        failed_files = get_failed_files(validated)
        report_problems(failed_files, report_table)
        if strict and (first_failure := failed_files.orderBy("file_name").first()):
            raise RejectedInput(
                f"{first_failure.verdict} file {first_failure.file_name}; all failures are in {report_table}"
            )
        append(
            extract_file_votes(validated, parties).select(*VOTER_SCHEMA.names),
            target_table,
        )
