"""JSON parsing expressions. Only the first JSON value in a string is parsed; trailing content is ignored."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tallyworks.functions.evaluation import evaluate_once

# Field of a parsed object that holds the raw JSON if any part of it does not match the schema.
CORRUPT_RECORD_FIELD = "_misfit"

# Spark's defaults accept invalid JSON (single quotes, NaN) and reject valid JSON with very long values.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}
# Parsing skips unknown fields without recursion, so it supports any nesting depth. Schema inference does not.
UNLIMITED_DEPTH_OPTIONS = STRICT_JSON_OPTIONS | {"maxNestingDepth": str(2**31 - 1)}
# Spark's parser rejects longer field names, and the limit is not configurable.
MAX_NAME_LENGTH = 50_000

STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
# Matches the parser's output for a number in a string field, except for plain integers other than -0.
REFORMATTED_NUMBER_PATTERN = r'(?:0|-?\d+\.\d+(?:E-?\d+)?|"-?Infinity")'
# Matches such a number as the whole string field, or inside a compactly serialized object or array.
CONTAINS_REFORMATTED_NUMBER_PATTERN = rf"(?s)\A(?:{REFORMATTED_NUMBER_PATTERN}\z|(?=[\[{{]).*?[\[:,]{REFORMATTED_NUMBER_PATTERN}[\]}},])"
# Distinguishes quoted numbers from strings. Randomly generated per process to avoid collisions with the input.
NUMBER_MARKER = uuid.uuid4().hex


def parse(text: Column, data_type: DataType) -> Column:
    """Apply `from_json` without the parser's limits. Oversized field names, which no schema uses, become empty."""
    long_name_pattern = rf'"(?:[^"\\]|\\.){{{MAX_NAME_LENGTH // 2},}}+"(?=\s*:)'
    sanitized = regexp_replace(
        text, f'{long_name_pattern}|"({STRING_CONTENT_PATTERN})"', '"$1"'
    )
    return from_json(
        when(octet_length(text) > MAX_NAME_LENGTH, sanitized).otherwise(text),
        data_type,
        UNLIMITED_DEPTH_OPTIONS,
    )


def quote_numbers(text: Column) -> Column:
    """Replace every JSON number with a string of `NUMBER_MARKER` followed by the original literal."""
    next_number_pattern = (
        rf'\G((?:"{STRING_CONTENT_PATTERN}"|[^"\d-]++)*+)(-?\d[\d.eE+-]*)'
    )
    return regexp_replace(text, next_number_pattern, f'$1"{NUMBER_MARKER}$2"')


def restore_number_literals(
    df: DataFrame, column_name: str, data_type: DataType, reparsed: Column
) -> DataFrame:
    """Restore the original number literals in the string fields of a parsed column.

    The parser reformats 1.50 as 1.5 and 1e3 as 1000.0. `reparsed` is the same parse applied after
    `quote_numbers`. It is evaluated only for the rare rows that may be affected.
    """
    value = col(column_name)
    reparsed_value = col("_reparsed")
    restored = when(reparsed_value.isNull(), value).otherwise(
        _restore_literals(value, reparsed_value, data_type)
    )
    reparsed_df = df.withColumn(
        "_reparsed",
        evaluate_once(when(_may_have_reformatted_number(value, data_type), reparsed)),
    )
    return reparsed_df.withColumn(column_name, evaluate_once(restored)).drop(
        "_reparsed"
    )


def _may_have_reformatted_number(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return reduce(
            or_,
            (
                _may_have_reformatted_number(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(False),
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value,
            lambda element: _may_have_reformatted_number(
                element, data_type.elementType
            ),
        )
    return (
        value.rlike(CONTAINS_REFORMATTED_NUMBER_PATTERN)
        if isinstance(data_type, StringType)
        else lit(False)
    )


def _restore_literals(
    value: Column, reparsed_value: Column, data_type: DataType
) -> Column:
    if isinstance(data_type, StructType):
        fields = {
            field.name: _restore_literals(
                value[field.name], reparsed_value[field.name], field.dataType
            )
            for field in data_type
        }
        return when(
            value.isNotNull(),
            struct(*(field.alias(name) for name, field in fields.items())),
        )
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda element, i: _restore_literals(
                element, get(reparsed_value, i), data_type.elementType
            ),
        )
    if isinstance(data_type, StringType):
        return coalesce(
            regexp_replace(
                reparsed_value, rf'\A{NUMBER_MARKER}|"{NUMBER_MARKER}([^"]*)"', "$1"
            ),
            value,
        )
    return value


def to_string_schema(data_type: DataType) -> DataType:
    """Replace every leaf type with `StringType`, for parsing the output of `quote_numbers`."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, to_string_schema(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(to_string_schema(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else StringType()
    )


def with_corrupt_record_field(schema: StructType) -> StructType:
    """Append the corrupt record field to `schema`, giving the result type of `parse_object`."""
    return StructType([*schema, StructField(CORRUPT_RECORD_FIELD, StringType())])


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into the fields of `schema` plus `CORRUPT_RECORD_FIELD`.

    Missing or mistyped fields are null. Blank input returns null.
    """
    return parse(text, with_corrupt_record_field(schema))


def is_malformed(text: Column) -> Column:
    """Return true for non-blank text that is not a JSON object. Only syntax is checked."""
    return parse_object(text, StructType())[CORRUPT_RECORD_FIELD].isNotNull()


def parse_array(text: Column, element_type: DataType) -> Column:
    """Parse a JSON array, or return null on an element type mismatch. A single object becomes a one-element array."""
    return parse(text, ArrayType(element_type))


def parse_array_permissive(text: Column, schema: StructType) -> Column:
    """Like `parse_array`, but non-object elements become null without affecting the other elements."""

    def parse_if_object(element_text: Column, element_variant: Column) -> Column:
        return when(
            to_json(element_variant).startswith("{"), parse(element_text, schema)
        )

    # Both parses are needed: strings cannot distinguish an object from a quoted one, and variants lose number formatting.
    parsed_elements = zip_with(
        parse_array(text, StringType()),
        parse_array(text, VariantType()),
        parse_if_object,
    )
    return coalesce(parse_array(text, schema), parsed_elements)
