"""Helpers for building small test inputs for the operators."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tallyworks.sources.tables import create_dataframe

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = [
    "key",
    "found",
    "row",
    "id",
    "node",
    "digest",
    "label",
    "place",
    "vector",
    "number",
    "a.`b",
]


def documents(spark, rows, num_partitions: int = 3) -> DataFrame:
    return create_dataframe(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def embeddings(spark, rows) -> DataFrame:
    return create_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CLASHING_COLUMNS}
    )


def assert_keeps_clashing_columns(rows: list) -> None:
    assert rows and all(
        row[name] == {name: 1} for row in rows for name in CLASHING_COLUMNS
    )


def random_words(rng: random.Random, count: int, vocab_size: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
