"""Catalogue reports over a data directory containing `music_lines`."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyworks.music import catalogue
from tallyworks.operators.records import Record
from tallyworks.sources.json_lines import lines_table, records

LINES = lines_table("music_lines")


def _read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return records(LINES.read(spark, data_dir), catalogue.ITEM_SCHEMA)


def in_category(
    spark: SparkSession, data_dir: str, category: str | Callable[[Record], bool] = "Pop"
) -> DataFrame:
    """Return the items that match an exact category name or a Python predicate."""
    items = _read_items(spark, data_dir)
    return (
        catalogue.filter_items(items, category)
        if callable(category)
        else catalogue.filter_by_category(items, category)
    )


def min_price_by_category(
    spark: SparkSession,
    data_dir: str,
    key: str | Callable[[Record], str | None] = "category",
) -> DataFrame:
    """Return the minimum price per category, or per group defined by another column or a key function."""
    return catalogue.get_min_prices(_read_items(spark, data_dir), key)


def scaled_prices(
    spark: SparkSession, data_dir: str, factors: Sequence[str] = ("0.9", "A")
) -> DataFrame:
    """Multiply prices by factors given as strings; a non-numeric factor yields nulls."""
    return catalogue.scale_prices(_read_items(spark, data_dir), factors)


def cheapest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full records of the lowest-priced items in each category."""
    return catalogue.cheapest_items(_read_items(spark, data_dir))
