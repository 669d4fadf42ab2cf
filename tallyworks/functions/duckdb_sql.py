"""SQL fragments for the DuckDB reference queries, which define each report's expected output independently of Spark."""

from __future__ import annotations

WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"


def _json_container_pattern(depth: int) -> str:
    """Build a regex that matches one JSON object or array nested up to `depth` levels."""
    nested_pattern = f"|{_json_container_pattern(depth - 1)}" if depth > 1 else ""
    return r'[\[{](?:"(?:[^"\\]|\\.)*"|[^\[\]{}"]' + nested_pattern + r")*[\]}]"


def is_blank(text: str) -> str:
    """Build a SQL predicate that checks whether `text` is null, empty or only whitespace."""
    return f"coalesce(regexp_full_match({text}, '{WHITESPACE_PATTERN}*'), true)"


def first_json_value(text: str) -> str:
    """Build SQL that returns the first JSON value in `text`, or null if it cannot be parsed."""
    json_prefix = rf"regexp_extract({text}, '^\s*{_json_container_pattern(6)}')"
    return f"(CASE WHEN json_valid({text}) THEN {text} WHEN json_valid({json_prefix}) THEN {json_prefix} END)::JSON"


def json_object(text: str) -> str:
    """Build SQL that returns the first JSON value in `text` if it is an object, otherwise null."""
    return rf"CASE WHEN regexp_matches({text}, '^\s*\{{') THEN {first_json_value(text)} END"


def text_field(document: str, path: str) -> str:
    """Build SQL that extracts a JSON field as a string. Non-string values are returned as JSON text."""
    return f"json_extract_string({document}, '$.{path}')"


def number_field(document: str, path: str, sql_type: str) -> str:
    """Build SQL that casts a JSON integer field (any number for DOUBLE) to `sql_type`. Other values become null."""
    allowed_types = "'BIGINT', 'UBIGINT'" + (
        ", 'DOUBLE'" if sql_type == "DOUBLE" else ""
    )
    cast_expr = f"try_cast({text_field(document, path)} AS {sql_type})"
    return f"CASE WHEN json_type({document}, '$.{path}') IN ({allowed_types}) THEN {cast_expr} END"


def json_lines(table: str) -> str:
    """Build a subquery that returns the `line_id` and the parsed JSON object `doc` for each non-blank line."""
    return f"(SELECT line_id, {json_object('line')} AS doc FROM {table} WHERE NOT {is_blank('line')})"
