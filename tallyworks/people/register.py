"""Schemas and queries for person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tallyworks.functions.numbers import strictly_between
from tallyworks.plans.lineage import materialize
from tallyworks.sources.json_lines import read_with_schema
from tallyworks.sources.selection import Paths

PERSON_SCHEMA = (
    StructType()
    .add("name", StringType())
    .add("gender", StringType())
    .add("age", IntegerType())
)
ADDRESS_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("city", "state", "street", "zip")]
)
RESIDENT_SCHEMA = StructType([StructField("address", ADDRESS_SCHEMA), *PERSON_SCHEMA])

GENDER_FEMALE = "F"

OLDEST_PER_TASK = """
WITH aged AS (
    SELECT name, age, spark_partition_id() AS task FROM IDENTIFIER(:view) WHERE gender = :gender AND age IS NOT NULL
)
SELECT name, age
FROM (SELECT name, age, rank() OVER (PARTITION BY task ORDER BY age DESC) AS place FROM aged)
WHERE place = 1
"""
OLDEST_OVERALL = (
    "SELECT name, age FROM {contenders} WHERE age = (SELECT max(age) FROM {contenders})"
)


def read_people(
    spark: SparkSession, paths: Paths, with_address: bool = False
) -> DataFrame:
    """Read JSON Lines files into one row per non-blank line; missing or mistyped fields are null."""
    return read_with_schema(
        spark, paths, RESIDENT_SCHEMA if with_address else PERSON_SCHEMA
    )


def filter_by_age_range(
    people: DataFrame, older_than: int, younger_than: int
) -> DataFrame:
    """Return people whose age is non-null and strictly between the bounds."""
    return people.filter(strictly_between(col("age"), older_than, younger_than))


def count_by_gender(people: DataFrame) -> DataFrame:
    """Count `people` by raw gender value; nulls form their own group."""
    return people.groupBy("gender").agg(count("*").alias("people"))


def oldest(people: DataFrame, gender: str, view: str = "people") -> DataFrame:
    """Register `people` as the temp view `view` and query it for the oldest people of a gender, including ties.

    The view is scanned once to find the oldest in each partition, and only those are compared globally.
    """
    spark = people.sparkSession
    people.createOrReplaceTempView(view)
    candidates = materialize(
        spark.sql(OLDEST_PER_TASK, args={"view": view, "gender": gender})
    )
    return spark.sql(OLDEST_OVERALL, contenders=candidates)


def summarize_by_state(residents: DataFrame) -> DataFrame:
    """Return counts of `people`, `women` and distinct `cities`, and the oldest woman's age, per state."""
    is_woman = col("gender") == GENDER_FEMALE
    return residents.groupBy(col("address.state").alias("state")).agg(
        count("*").alias("people"),
        count_if(is_woman).alias("women"),
        count_distinct("address.city").alias("cities"),
        F.max(when(is_woman, col("age"))).alias("oldest_woman_age"),
    )
