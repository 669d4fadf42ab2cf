"""Queries that run each operator with production settings on a full table from a data directory.

Results contain digests instead of long texts, so that runs are cheap to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha1,
    sha2,
    size,
    trim,
)

from tallyworks.llm import bpe, packing, warc, web_archive
from tallyworks.llm.embedding_dedup import link_near_duplicates
from tallyworks.llm.html_extraction import extract_main_text
from tallyworks.llm.language_id import fit_language_model, identify_languages
from tallyworks.llm.near_dedup import assign_duplicate_clusters
from tallyworks.llm.quality import fit_quality_model, score_quality
from tallyworks.llm.substring_dedup import remove_duplicate_substrings
from tallyworks.llm.top_k import quantize_vector, top_inner_products
from tallyworks.plans.lineage import create_scratch_folder

REPEAT_WINDOW = 35
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NEIGHBOURS = 5
SEQUENCE_LENGTH, END_OF_DOCUMENT = 4096, 1
TOKENIZER_FILENAME = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the production tokenizer's path, in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings, returning each document's total and removed word counts and a digest of the remaining text."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), REPEAT_WINDOW
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each record's metadata."""
    pages = read_table(spark, data_dir, "pages")
    path = (create_scratch_folder(spark, "archive") / "pages").path
    web_archive.archive_pages(pages, path)
    record = col("record")
    id_type = pages.schema["page_id"].dataType
    return web_archive.read_archive(spark, path).select(
        warc.get_header_field(record, web_archive.PAGE_ID)
        .cast(id_type)
        .alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        warc.get_header_field(record, "WARC-Type").alias("record_type"),
        warc.get_header_field(record, web_archive.REFERS_TO_PAGE_ID)
        .cast(id_type)
        .alias("refers_to"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by inner product after quantisation, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", quantize_vector(col("embedding"), VECTOR_SCALE).alias("embedding")
    )
    return top_inner_products(
        quantized.filter(col("vec_id") % QUERY_STRIDE == 0), quantized, NEIGHBOURS
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count by cosine similarity, its connected component, and whether it is kept."""
    linked = link_near_duplicates(read_table(spark, data_dir, "embeddings"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = assign_duplicate_clusters(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "class_size", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a fifth of them from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(0, 5).alias("held_out")
    )
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~col("held_out")))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document, holding out a third of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return build_sequence_layout(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )


def build_sequence_layout(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenise and pack `docs`, returning each piece's sequence position and a checksum instead of its token ids."""
    pieces = packing.tokenize_and_split(
        docs, tokenizer_file or default_tokenizer(), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    pieces = pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    )
    return packing.pack_pieces(pieces, SEQUENCE_LENGTH, order=["doc_id", "piece"])


def tokenized_documents(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    tokenized = bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer()
    )
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether `doc_id` hashes to `fold`. A null id yields null, so it is in no fold and is excluded from training."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold
