"""Corpus preprocessing pipeline: filter and deduplicate raw documents, then pack them into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve their input columns, and all of them accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, struct, when

from tallyworks.llm.language_id import fit_language_model, identify_languages
from tallyworks.llm.near_dedup import drop_near_duplicates
from tallyworks.llm.quality import fit_quality_model, score_quality
from tallyworks.llm.queries import REPEAT_WINDOW, read_table, build_sequence_layout
from tallyworks.llm.substring_dedup import remove_duplicate_substrings
from tallyworks.plans.lineage import materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous among the languages labelled in `docs`.

    Classification uses only the text, so a document's own label may be null or wrong.
    If no document has a label, all are dropped.
    """
    predictions = identify_languages(
        _wrap_with_id_and_text(docs), fit_language_model(docs)
    )
    return predictions.filter(~col("ambiguous")).select("row.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the `labels` table. Keep all if there are no labels."""
    predictions = score_quality(
        _wrap_with_id_and_text(docs),
        fit_quality_model(docs, read_table(spark, sf_dir, "labels")),
    )
    return predictions.filter(col("predicted") == 1).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping one row with the lowest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove remaining duplicate substrings, update `n_chars`, and drop documents whose words are all removed."""
    deduplicated = remove_duplicate_substrings(
        _wrap_with_id_and_text(docs), REPEAT_WINDOW
    )
    is_changed = col("n_removed") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    should_keep = ~is_changed | (col("n_removed") < col("n_words"))
    # A plain filter would make Catalyst repeat the substring removal for every text in a second Python worker.
    return deduplicated.select(
        explode(when(should_keep, array(row))).alias("kept")
    ).select("kept.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence and offset within it. Null text is treated as empty."""
    return build_sequence_layout(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_with_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all input columns in a `row` struct so operators cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
