"""Read the catalogue, adjust prices and find the cheapest items.

User-defined functions receive one item as a dict; see `tallyworks.operators.records`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import DoubleType, StringType, StructType

from tallyworks.functions.numbers import NUMBER_PATTERN, to_double
from tallyworks.operators.ranking import min_per_key_with_ties
from tallyworks.operators.records import (
    Record,
    conform_to_schema,
    filter_records,
    map_records,
    with_key,
)
from tallyworks.sources.json_lines import read_with_inferred_schema
from tallyworks.sources.selection import Paths

ITEM_SCHEMA = (
    StructType()
    .add("title", StringType())
    .add("artist", StringType())
    .add("category", StringType())
    .add("price", DoubleType())
)

# Price multiplier for a 10% discount.
DISCOUNT_FACTOR = 0.9


def read_catalogue(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read items from JSON Lines files, inferring the schema and conforming it to `ITEM_SCHEMA` by field name."""
    return conform_to_schema(
        read_with_inferred_schema(spark, paths, hints=ITEM_SCHEMA), ITEM_SCHEMA
    )


def filter_items(
    items: DataFrame, predicate: Column | Callable[[Record], bool]
) -> DataFrame:
    """Filter items by a column expression or a Python predicate on the whole record."""
    return (
        items.filter(predicate)
        if isinstance(predicate, Column)
        else filter_records(items, predicate)
    )


def filter_by_category(items: DataFrame, category: str) -> DataFrame:
    """Return the items whose category matches `category` exactly."""
    return filter_items(items, col("category") == category)


def map_items(items: DataFrame, func: Callable[[Record], Record]) -> DataFrame:
    """Apply `func` to each item, for transformations that cannot be written as column expressions."""
    return map_records(items, func, ITEM_SCHEMA)


def apply_discount(items: DataFrame, factor: float = DISCOUNT_FACTOR) -> DataFrame:
    """Multiply every price by `factor`, without rounding."""
    return items.withColumn("price", col("price") * factor)


def scale_prices(
    items: DataFrame, factors: Sequence[str], strict: bool = False
) -> DataFrame:
    """Return `title`, `price`, `factor` and `scaled_price` for each combination of item and factor string.

    A non-numeric factor yields null scaled prices or, with `strict`, raises ValueError before any row is read.
    """
    if strict and (
        invalid := [
            factor for factor in factors if not re.fullmatch(NUMBER_PATTERN, factor)
        ]
    ):
        raise ValueError(f"price factors must be numbers, got {invalid}")
    factor_structs = (
        struct(lit(text).alias("factor"), to_double(lit(text)).alias("number"))
        for text in factors
    )
    exploded = items.select("title", "price", inline(array(*factor_structs)))
    return exploded.select(
        "title", "price", "factor", (col("price") * col("number")).alias("scaled_price")
    )


def get_min_prices(
    items: DataFrame, key: str | Callable[[Record], str | None] = "category"
) -> DataFrame:
    """Return the `min_price` of each group, or null if all of its prices are null.

    `key` is a column name or a function that derives a string grouping key from each item.
    """
    if callable(key):
        items = with_key(items, key, StringType())
        key = "key"
    return items.groupBy(key).agg(F.min("price").alias("min_price"))


def cheapest_items(items: DataFrame) -> DataFrame:
    """Return the distinct items with the lowest price in their category."""
    cheapest = min_per_key_with_ties(items, ["category"], "price")
    return cheapest.select("category", "title", "artist", "price").distinct()
