"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from tallyworks.plans.lineage import materialize
from tallyworks.sources.tables import create_dataframe

MAX_LABELS = 1_000
# Each label is first downsampled to this multiple of its quota, so applying the exact limit sorts few rows.
OVERSAMPLING_FACTOR = 1.5
SAMPLING_HASH_RANGE = 2**48


@dataclass(frozen=True)
class SampleLimits:
    """The maximum number of distinct texts and total bytes in a training sample, split evenly across labels."""

    texts: int = 20_000
    text_bytes: int = 16 * 2**20


def text_metadata_columns(text: Column) -> list[Column]:
    """Return the metadata columns needed for sampling: `text_hash` and `bytes`."""
    return [xxhash64(text).alias("text_hash"), octet_length(text).alias("bytes")]


def draw_sample(
    candidates: DataFrame, texts: DataFrame, limits: SampleLimits
) -> pa.Table:
    """Return the `label` and full `text` of a stratified sample, in a pseudorandom order determined only by the texts.

    Args:
        candidates: `label` and the columns from `text_metadata_columns`. Null labels and texts are skipped.
        texts: a table containing every candidate's text in the `text` column. It is scanned but not shuffled.
    """
    spark = texts.sparkSession
    candidates = materialize(
        candidates.select("label", "text_hash", "bytes").dropna().distinct()
    )
    label_counts = candidates.groupBy("label").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"a model can have at most {MAX_LABELS} labels")
    text_quota, byte_quota = (
        limit // max(len(label_counts), 1)
        for limit in (limits.texts, limits.text_bytes)
    )

    rates = [
        (label, min(OVERSAMPLING_FACTOR * text_quota / count, 1.0))
        for label, count in label_counts
    ]
    rates = create_dataframe(
        spark, rates, candidates.select("label", lit(1.0).alias("rate")).schema
    )
    hash_fraction = pmod("text_hash", lit(SAMPLING_HASH_RANGE)) / SAMPLING_HASH_RANGE
    downsampled_df = candidates.join(broadcast(rates), "label").where(
        (hash_fraction < col("rate")) & (col("bytes") <= byte_quota)
    )
    sampled_pdf = (
        downsampled_df.orderBy(hash_fraction / col("rate"), *candidates.columns)
        .limit(2 * limits.texts)
        .toPandas()
    )
    by_label = sampled_pdf.astype({"bytes": "int64"}).groupby("label")
    within_quota_pdf = sampled_pdf[
        (by_label.cumcount() < text_quota) & (by_label["bytes"].cumsum() <= byte_quota)
    ]
    selected_df = create_dataframe(
        spark,
        within_quota_pdf[candidates.columns].itertuples(index=False),
        candidates.schema,
    )

    matched_df = texts.select("text", *text_metadata_columns(col("text"))).join(
        broadcast(selected_df), ["text_hash", "bytes"]
    )
    sample = matched_df.select("label", "text", "text_hash").distinct().toArrow()
    return sample.sort_by([("text_hash", "ascending"), ("label", "ascending")]).select(
        ["label", "text"]
    )
