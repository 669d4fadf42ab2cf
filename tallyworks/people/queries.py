"""People reports over the `people_lines` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyworks.people import register
from tallyworks.sources.json_lines import lines_table, records
from tallyworks.sources.schema_check import validate_schema

LINES = lines_table("people_lines")


def _read_people(
    spark: SparkSession, data_dir: str, schema: StructType = register.PERSON_SCHEMA
) -> DataFrame:
    return records(LINES.read(spark, data_dir), schema)


def in_age_range(
    spark: SparkSession, data_dir: str, older_than: int = 25, younger_than: int = 50
) -> DataFrame:
    """Return people whose age is strictly between the bounds."""
    return register.filter_by_age_range(
        _read_people(spark, data_dir), older_than, younger_than
    )


def gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by gender."""
    return register.count_by_gender(_read_people(spark, data_dir))


def oldest_women(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oldest women, including ties."""
    return register.oldest(_read_people(spark, data_dir), register.GENDER_FEMALE)


def state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize people by the state in their address."""
    return register.summarize_by_state(
        _read_people(spark, data_dir, register.RESIDENT_SCHEMA)
    )


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each field is missing, null, mistyped, converted or undeclared; loads accept these silently."""
    return validate_schema(LINES.read(spark, data_dir), register.RESIDENT_SCHEMA)
