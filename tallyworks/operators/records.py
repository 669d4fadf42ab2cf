"""Apply user-defined Python functions to rows as typed records.

Each function receives one record as a dict, with `None` for null. Records reach Python in Arrow batches. Catalyst
cannot inspect or reorder these functions, so prefer column expressions and apply native filters first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

Record = dict[str, Any]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Match columns to `schema` by name, not position; fail if one is missing or has an incompatible type."""
    return df.select(*schema.names).to(schema)


def map_records(
    df: DataFrame, func: Callable[[Record], Record], schema: StructType | None = None
) -> DataFrame:
    """Replace each record with `func(record)`. The output `schema` defaults to the input schema."""
    schema = schema or df.schema
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [func(record) for record in batch.to_pylist()], arrow_schema
            )

    return df.mapInArrow(map_batches, schema)


def filter_records(df: DataFrame, predicate: Callable[[Record], bool]) -> DataFrame:
    """Keep the records for which `predicate` is true."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(
                    [bool(predicate(record)) for record in batch.to_pylist()],
                    pa.bool_(),
                )
            )

    return df.mapInArrow(filter_batches, df.schema)


def with_key(
    df: DataFrame, key_func: Callable[[Record], Any], key_type: DataType
) -> DataFrame:
    """Add a grouping column `key` by applying `key_func` to each record."""
    output_schema = StructType([*df.schema, StructField("key", key_type)])
    return map_records(
        df, lambda record: {**record, "key": key_func(record)}, output_schema
    )
