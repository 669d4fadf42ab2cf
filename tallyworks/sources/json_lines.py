"""Read JSON lines with a declared or inferred schema.

Each non-blank line produces exactly one record. Lines are read as text and parsed with a column
expression because Spark's JSON file reader would explode a top-level array into one row per element.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
)

from tallyworks.functions.evaluation import evaluate_once
from tallyworks.functions.json import (
    CORRUPT_RECORD_FIELD,
    STRICT_JSON_OPTIONS,
    to_string_schema,
    is_malformed,
    parse_object,
    quote_numbers,
    with_corrupt_record_field,
    restore_number_literals,
)
from tallyworks.functions.text import is_blank
from tallyworks.session import session_settings
from tallyworks.sources.files import read_lines
from tallyworks.sources.selection import Paths
from tallyworks.sources.tables import Table, create_dataframe


def lines_table(name: str) -> Table:
    """Define a table of raw JSON lines, numbered in arrival order."""
    return Table(name, "line_id long, line string")


def with_record(df: DataFrame, schema: StructType, column: str = "line") -> DataFrame:
    """Parse a string column into the struct `record`, which is null if the string is not a JSON object.

    A type mismatch nulls only the affected field and sets the `mistyped` column. Valid records are parsed
    once. Records that fail are parsed again to distinguish type mismatches from malformed JSON.
    """
    raw_json, parsed = col(column), col("record")
    matches_schema = parsed[CORRUPT_RECORD_FIELD].isNull()
    df = df.withColumn("record", evaluate_once(parse_object(raw_json, schema)))
    reparsed = parse_object(quote_numbers(raw_json), to_string_schema(schema))
    return (
        restore_number_literals(
            df, "record", with_corrupt_record_field(schema), reparsed
        )
        .withColumn(
            "record", when(matches_schema, parsed).when(~is_malformed(raw_json), parsed)
        )
        .withColumn("mistyped", ~matches_schema)
    )


def with_fields(
    df: DataFrame, schema: StructType, field_paths: Mapping[str, str]
) -> DataFrame:
    """Add a column for each dotted path into the JSON in `line`. Other fields in `schema` are not parsed."""
    columns = (col(f"record.{path}").alias(name) for name, path in field_paths.items())
    return with_record(df, prune_schema(schema, field_paths.values())).select(
        *df.columns, *columns
    )


def prune_schema(schema: StructType, field_paths: Iterable[str]) -> StructType:
    """Prune `schema` to the given dotted field paths."""
    return _prune_data_type(schema, [path.split(".") for path in field_paths])


def _prune_data_type(data_type: DataType, field_paths: list[list[str]]) -> DataType:
    if not all(field_paths):
        return data_type
    child_paths = {
        field: [path[1:] for path in field_paths if path[0] == field.name]
        for field in data_type
    }
    return StructType(
        [
            StructField(field.name, _prune_data_type(field.dataType, paths))
            for field, paths in child_paths.items()
            if paths
        ]
    )


def records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-blank `line` into the columns of `schema`. All are null if it is not a JSON object."""
    parsed_df = with_record(lines.filter(~is_blank(col("line"))), schema)
    return parsed_df.select(*(col("record")[name].alias(name) for name in schema.names))


def read_with_schema(
    spark: SparkSession, paths: Paths, schema: StructType
) -> DataFrame:
    """Read JSON-lines files in a single pass, without schema inference."""
    return records(read_lines(spark, paths), schema)


def read_with_inferred_schema(
    spark: SparkSession, paths: Paths, hints: StructType | None = None
) -> DataFrame:
    """Read JSON-lines files, inferring a schema that covers every field in the data.

    Fields in `hints` are always present and keep the hinted type, so a single bad value cannot
    widen a numeric or struct field to string and break downstream steps.
    """
    lines = read_lines(spark, paths)
    return records(lines, infer_schema_with_hints(lines, hints))


def infer_schema_with_hints(
    lines: DataFrame, hints: StructType | None = None
) -> StructType:
    """Infer the schema, apply `hints` and drop the corrupt record field so that `records` can use it."""
    return StructType(
        [
            field
            for field in _apply_schema_hints(infer_schema(lines), hints)
            if field.name.lower() != CORRUPT_RECORD_FIELD
        ]
    )


def infer_schema(lines: DataFrame) -> StructType:
    """Infer a schema from every `line` that is a JSON object, in one distributed pass."""
    spark, line = lines.sparkSession, col("line")
    # Spark's schema inference treats empty string values as null, so replace them with a placeholder.
    objects_df = lines.filter(line.rlike(r"\A\s*\{")).select(
        regexp_replace(line, r'""(?!\s*:)', '"."')
    )
    reader = spark.read.options(mode="DROPMALFORMED", **STRICT_JSON_OPTIONS)
    # The corrupt record column is unused. Randomize its name, as Spark would reject a real field that shares it.
    reader = reader.option("columnNameOfCorruptRecord", uuid.uuid4().hex)
    # The PySpark reader only accepts JSON strings as an RDD, which would serialize every line through Python.
    java_dataset = getattr(objects_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # Prevent Spark from merging fields whose names differ only in case.
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        return DataFrame(reader._jreader.json(java_dataset), spark).schema


def _apply_schema_hints(inferred: DataType | None, hint: DataType | None) -> DataType:
    """Override `inferred` with `hint`. Field names are deduplicated ignoring case, as columns are case-insensitive."""
    if isinstance(inferred, ArrayType) and isinstance(hint, ArrayType | None):
        return ArrayType(
            _apply_schema_hints(inferred.elementType, hint and hint.elementType)
        )
    if not (isinstance(inferred, StructType) and isinstance(hint, StructType | None)):
        return inferred if hint is None else hint
    inferred_types = {field.name: field.dataType for field in inferred}
    hinted_types = {field.name: field.dataType for field in hint or ()}
    names = sorted(
        {name.lower(): name for name in (*inferred_types, *hinted_types)}.values()
    )
    return StructType(
        [
            StructField(
                name,
                _apply_schema_hints(inferred_types.get(name), hinted_types.get(name)),
            )
            for name in names
        ]
    )


def describe_schema(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return the `field_path` and `data_type` of each leaf field in a JSON schema, with `[]` for array elements."""
    leaf_fields = (
        leaf
        for field in schema
        for leaf in _iter_leaf_fields(field.name, field.dataType)
    )
    return create_dataframe(spark, leaf_fields, "field_path string, data_type string")


def _iter_leaf_fields(path: str, data_type: DataType) -> Iterator[tuple[str, str]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(f"{path}.{field.name}", field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(f"{path}[]", data_type.elementType)
    else:
        # Spark infers decimal for integers beyond 64 bits. Report double, since JSON has only one number type.
        yield path, (
            DoubleType() if isinstance(data_type, DecimalType) else data_type
        ).simpleString()
