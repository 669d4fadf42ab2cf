"""Helpers that control when Catalyst evaluates an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, raise_error, when


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row, however often it is referenced downstream.

    Catalyst pushes a filter through a projection by inlining the projected expression, so a parse would
    be repeated for every field in the predicate. Wrapping it in a generator blocks that pushdown.
    """
    return explode(array(value))


def assert_condition(condition: Column, message: Column) -> Column:
    """Return a filter predicate that is true if `condition` holds and otherwise fails the job with `message`.

    A check in an unused column is removed by column pruning, for example under `count()`; a filter is not.
    """
    return when(condition, True).otherwise(raise_error(message).cast("boolean"))
