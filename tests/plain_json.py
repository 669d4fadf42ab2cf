"""Pure-Python reference implementation of the JSON parsing rules, plus a fuzzer for test inputs.

All inputs are synthetic, and many are deliberately corrupted.
"""

from __future__ import annotations

import json
import random
from collections import defaultdict

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

UNREADABLE = object()

SCALARS = [
    None,
    True,
    False,
    0,
    -7,
    33,
    2**31,
    -(2**31),
    2**63,
    33.5,
    1.0,
    "",
    " ",
    "33",
    "NaN",
    'é"\\\n😀',
    "{}",
]
EDGE_CASE_TEXTS = [
    "",
    " \t",
    "\v\f",
    " ",
    "null",
    "12",
    '"text"',
    '""',
    "[]",
    "{'a': 1}",
    '{"a": NaN}',
    "<html>",
]


def _reject_constant(constant: str):
    raise ValueError(constant)


def first_value(text: str):
    """Parse the first JSON value in `text`, or return `UNREADABLE` if parsing fails."""
    try:
        return json.JSONDecoder(parse_constant=_reject_constant).raw_decode(
            text.lstrip(" \t\r\n")
        )[0]
    except ValueError:
        return UNREADABLE


def is_blank(text: str) -> bool:
    return not text.strip(" \t\n\v\f\r")


def coerce_to_type(value, data_type: DataType):
    """Coerce a JSON value to `data_type`, returning None on a type mismatch."""
    if value is None:
        return None
    if isinstance(data_type, StringType):
        return (
            value
            if isinstance(value, str)
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
    if isinstance(data_type, StructType):
        fields = (
            coerce_to_type(value.get(field.name), field.dataType) for field in data_type
        )
        return tuple(fields) if isinstance(value, dict) else None
    if isinstance(data_type, DoubleType):
        return float(value) if type(value) in (int, float) else None
    limit = {IntegerType(): 2**31, LongType(): 2**63}[data_type]
    return value if type(value) is int and -limit <= value < limit else None


def get_text_field(value, path: str) -> str | None:
    """Return the field at a dot-separated path as a string."""
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return coerce_to_type(value, StringType())


def infer_schema_leaves(values: list, path: str = "") -> list[tuple[str, str]]:
    """Infer a common schema for `values` and return the path and type of each leaf field."""
    values = [value for value in values if value is not None]
    value_types = {
        (
            float
            if type(value) is int and coerce_to_type(value, LongType()) is None
            else type(value)
        )
        for value in values
    }
    if value_types == {dict} or not path:
        fields = defaultdict(list)
        for value in values:
            for name, child in value.items():
                fields[f"{path}.{name}"].append(child)
        return [
            leaf
            for field, children in fields.items()
            for leaf in infer_schema_leaves(children, field)
        ]
    if value_types == {list}:
        return infer_schema_leaves(
            [element for value in values for element in value], f"{path}[]"
        )
    type_names = [
        ({bool}, "boolean"),
        ({int}, "bigint"),
        ({float}, "double"),
        ({int, float}, "double"),
    ]
    return [
        (
            path[1:],
            next(
                (
                    name
                    for python_types, name in type_names
                    if value_types == python_types
                ),
                "string",
            ),
        )
    ]


class JsonFuzzer:
    """Generates fuzzed JSON strings by applying small random mutations to a valid value."""

    def __init__(self, seed: int, rate: float = 0.12):
        self.chance = random.Random(seed)
        self.rate = rate

    def texts(self, value, count: int) -> list[str]:
        return [
            *EDGE_CASE_TEXTS,
            *(self._text(self._value(value)) for _ in range(count)),
        ]

    def _strikes(self) -> bool:
        return self.chance.random() < self.rate

    def _value(self, value):
        if self._strikes():
            return self.chance.choice(
                [*SCALARS, [], {}, [value], [1, value, None], {"inner": value}]
            )
        if isinstance(value, list):
            return [self._value(element) for element in value if not self._strikes()]
        if not isinstance(value, dict):
            return value
        fields = [
            (name.upper() if self._strikes() else name, self._value(child))
            for name, child in value.items()
        ]
        return dict(self.chance.sample(fields, len(fields) - self._strikes()))

    def _text(self, value) -> str:
        separators = self.chance.choice([(",", ":"), (", ", ": "), (" ,\t", " : ")])
        text = json.dumps(value, separators=separators, ensure_ascii=False).replace(
            "é", "\\u00e9", 1
        )
        if not self._strikes() and not self._strikes():
            return text
        index = self.chance.randrange(len(text))
        variants = [
            text[:index],
            text[:index] + text[index + 1 :],
            f"{text[:-1]},{text[-1]}",
            f" {text} x",
            text * 2,
        ]
        return self.chance.choice(variants)
