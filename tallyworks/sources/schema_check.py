"""Validate JSON lines against a declared schema to report what a permissive read silently drops or coerces."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    col,
    concat,
    count,
    element_at,
    flatten,
    inline,
    lit,
    map_keys,
    map_values,
    nullif,
    regexp_replace,
    reverse,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tallyworks.functions.evaluation import evaluate_once
from tallyworks.functions.json import STRING_CONTENT_PATTERN, is_malformed, parse
from tallyworks.functions.text import is_blank

FIELDS_AS_TEXT = MapType(StringType(), StringType())


def validate_schema(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count `records` by `parent` (the dotted path of the enclosing object), `field_name` and `finding`.

    A declared field is 'missing', 'null', 'mistyped', 'converted' (a non-string value in a string field) or 'ok'.
    Any other field is 'undeclared'. For duplicate keys, the last value is used. A `line` that is not a JSON
    object is reported only as 'malformed', and blank lines are skipped. The input is scanned once.
    """
    line = col("line")
    # Blank out string values to identify types: strings then parse as empty, and other values as their JSON text.
    masked_json = regexp_replace(
        line,
        rf'"({STRING_CONTENT_PATTERN})"(?=\s*:)|"{STRING_CONTENT_PATTERN}"',
        '"$1"',
    )
    df = lines.filter(~is_blank(line)).select(
        evaluate_once(when(~is_malformed(line), masked_json)).alias("source")
    )

    findings = [
        when(
            col("source").isNull(),
            array(_build_finding("", lit(None), lit("malformed"))),
        )
    ]
    stack = [("", schema, col("source"))]
    while stack:
        parent_path, object_schema, source = stack.pop()
        column_name = f"object_{len(findings)}"
        df = df.withColumn(column_name, evaluate_once(parse(source, FIELDS_AS_TEXT)))
        findings.append(
            concat(*_validate_object(parent_path, object_schema, col(column_name)))
        )
        for field in object_schema:
            if isinstance(field.dataType, StructType):
                path = f"{parent_path}.{field.name}" if parent_path else field.name
                stack.append(
                    (path, field.dataType, _last_value(col(column_name), field.name))
                )

    findings_df = df.select(inline(flatten(array_compact(array(*findings)))))
    return findings_df.groupBy(*findings_df.columns).agg(count("*").alias("records"))


def _validate_object(
    parent_path: str, schema: StructType, field_map: Column
) -> Iterator[Column]:
    """Yield array columns of findings for one JSON object. The last array is null if the object is absent."""
    keys = map_keys(field_map)
    for field in schema:
        value = _last_value(field_map, field.name)
        mismatch_finding = (
            "converted" if isinstance(field.dataType, StringType) else "mistyped"
        )
        finding = when(~array_contains(keys, field.name), "missing").when(
            value.isNull(), "null"
        )
        finding = finding.when(_matches_type(value, field.dataType), "ok").otherwise(
            mismatch_finding
        )
        yield array(_build_finding(parent_path, lit(field.name), finding))
    undeclared_keys = array_except(keys, lit(schema.names).cast("array<string>"))
    yield transform(
        undeclared_keys, lambda key: _build_finding(parent_path, key, lit("undeclared"))
    )


def _build_finding(parent_path: str, name: Column, finding: Column) -> Column:
    return struct(
        lit(parent_path).alias("parent"),
        name.cast("string").alias("field_name"),
        finding.alias("finding"),
    )


def _last_value(field_map: Column, key: str) -> Column:
    position_from_end = nullif(
        array_position(reverse(map_keys(field_map)), key), lit(0)
    )
    return element_at(map_values(field_map), -position_from_end.cast("int"))


def _matches_type(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return value.try_cast(data_type).isNotNull()
    prefix_patterns = {
        StructType: r"\{",
        ArrayType: r"\[",
        BooleanType: "[tf]",
        NumericType: r"[-\d]",
    }
    prefix = next(
        (
            pattern
            for type_cls, pattern in prefix_patterns.items()
            if isinstance(data_type, type_cls)
        ),
        r"\z",
    )
    return value.rlike(rf"\A{prefix}")
