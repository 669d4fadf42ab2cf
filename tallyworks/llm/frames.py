"""Adapters between Spark DataFrames and the Arrow/NumPy code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.llm.arrays import bounded_slices, lengths, release_memory

Arrays = Sequence[pa.Array | np.ndarray | list]

# Bytes of text a task processes at a time. Temporary arrays use tens of times as much memory.
SLICE_BYTES = 2**20


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def utf8_col(name: str) -> Column:
    """Cast a column to a string that Python can decode, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(quoted_col(name).cast("string"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def get_column_type(df: DataFrame, name: str) -> str:
    """Return the SQL type of a column."""
    return df.select(quoted_col(name)).schema[0].dataType.simpleString()


class OutputSchema:
    """The Spark and Arrow schemas of a task's output, parsed from a DDL string."""

    def __init__(self, ddl: str):
        self.spark = StructType.fromDDL(ddl)
        self.arrow = to_arrow_schema(self.spark)

    def batch(self, arrays: Arrays) -> pa.RecordBatch:
        """Build a record batch from one array per column, casting each to its column's type."""
        columns = [
            (
                array.cast(field.type)
                if isinstance(array, pa.Array)
                else pa.array(array, field.type)
            )
            for array, field in zip(arrays, self.arrow, strict=True)
        ]
        return pa.record_batch(columns, schema=self.arrow)

    def table(self, arrays: Arrays) -> pa.Table:
        """Like `batch`, but return an Arrow table for grouped map functions."""
        return pa.Table.from_batches([self.batch(arrays)])


def iter_slices(
    arrays: Sequence[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield aligned slices, each with at most `limit` bytes or elements of the first array, or a single row."""
    for row_slice in bounded_slices(lengths(arrays[0]), limit):
        yield [array[row_slice] for array in arrays]


def compute_columns(
    func: Callable[..., Arrays], schema: str, *inputs: Column, limit: int = SLICE_BYTES
) -> dict[str, Column]:
    """Compute the columns of `schema` by applying the row-wise `func` to slices of `inputs` in an Arrow UDF."""
    output_schema = OutputSchema(schema)

    def map_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(
                batch if isinstance(batch, tuple) else [batch], limit
            ):
                yield output_schema.batch(func(*chunk)).to_struct_array()
        release_memory()

    result = arrow_udf(map_slices, output_schema.spark)(*inputs)
    return {name: result[name] for name in output_schema.spark.names}


def flat_map_slices(
    df: DataFrame, func: Callable[..., Arrays], schema: str, limit: int = SLICE_BYTES
) -> DataFrame:
    """Apply `func` to slices of the columns of `df`, producing any number of rows with the given `schema`."""
    output_schema = OutputSchema(schema)

    def map_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch.columns, limit):
                yield output_schema.batch(func(*chunk))
        release_memory()

    return df.mapInArrow(map_slices, output_schema.spark)


def join_lookup(
    df: DataFrame,
    keys: Mapping[str, Column],
    lookup_df: DataFrame,
    output_fn: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `lookup_df` on `keys` and add the columns `output_fn` builds from the matched row (null if none).

    The join is null-safe. It uses a derived join key, so adaptive query execution can always split a skewed key.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "found")
    left_df = df.withColumn(
        key_col, struct(*(value.alias(name) for name, value in keys.items()))
    )
    value_cols = [name for name in lookup_df.columns if name not in keys]
    right_df = lookup_df.select(
        struct(*keys).alias(key_col), struct(*value_cols).alias(match_col)
    )
    return (
        left_df.join(right_df, key_col, "left")
        .withColumns(output_fn(col(match_col)))
        .drop(key_col, match_col)
    )


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite. The result is never null."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))
