"""CLI commands, one per operator. Each reads a Parquet table and shows, writes or explains the full result."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tallyworks.cli.options import (
    OUTPUT_OPTIONS,
    SOURCE_OPTION,
    TARGET_OPTION,
    output_result,
    option,
)
from tallyworks.llm import (
    bpe,
    language_id,
    near_dedup,
    packing,
    quality,
    queries,
    top_k,
    warc,
    web_archive,
)
from tallyworks.llm.embedding_dedup import link_near_duplicates
from tallyworks.llm.html_extraction import extract_main_text
from tallyworks.llm.substring_dedup import remove_duplicate_substrings
from tallyworks.sources.tables import read_table


def archive_pages(spark: SparkSession, args: Namespace) -> None:
    """Store a table of pages as WARC records in a content-addressed archive."""
    web_archive.archive_pages(read_table(spark, args.source), args.target)


def import_warc(spark: SparkSession, args: Namespace) -> None:
    """Import records from WARC files into a content-addressed archive."""
    web_archive.archive_records(warc.read_warc_files(spark, args.source), args.target)


def export_warc(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the records of an archive and write them as gzipped WARC files."""
    warc.write_warc_files(web_archive.read_archive(spark, args.source), args.target)


def extract_text(spark: SparkSession, args: Namespace) -> None:
    """Replace each page's HTML with its main article text."""
    output_result(extract_main_text(read_table(spark, args.source)).drop("html"), args)


def identify_languages(spark: SparkSession, args: Namespace) -> None:
    """Train on documents with a lang label and predict the language of every document."""
    docs = read_table(spark, args.source)
    output_result(
        language_id.identify_languages(docs, language_id.fit_language_model(docs)), args
    )


def score_quality(spark: SparkSession, args: Namespace) -> None:
    """Train a quality model on a table of labels and score every document."""
    docs = read_table(spark, args.source)
    output_result(
        quality.score_quality(
            docs, quality.fit_quality_model(docs, read_table(spark, args.labels))
        ),
        args,
    )


def drop_near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Keep one document from each group of exact and near duplicates."""
    similarity = near_dedup.SimilarityConfig(args.similarity)
    output_result(
        near_dedup.drop_near_duplicates(read_table(spark, args.source), similarity),
        args,
    )


def cut_repeats(spark: SparkSession, args: Namespace) -> None:
    """Remove every passage that occurs more than once."""
    output_result(
        remove_duplicate_substrings(read_table(spark, args.source), args.window), args
    )


def link_embeddings(spark: SparkSession, args: Namespace) -> None:
    """Group near-duplicate embeddings by cosine similarity."""
    output_result(
        link_near_duplicates(read_table(spark, args.source), args.cosine), args
    )


def search_embeddings(spark: SparkSession, args: Namespace) -> None:
    """Find the top-k embeddings by inner product for each query."""
    quantized = top_k.quantize_vector(col("embedding"), queries.VECTOR_SCALE)
    query_df, df = (
        read_table(spark, path).withColumn("embedding", quantized)
        for path in (args.queries, args.source)
    )
    output_result(top_k.top_inner_products(query_df, df, args.k), args)


def tokenize(spark: SparkSession, args: Namespace) -> None:
    """Replace each document's text with its token ids."""
    output_result(
        bpe.encode(read_table(spark, args.source), args.tokenizer).drop("text"), args
    )


def detokenize(spark: SparkSession, args: Namespace) -> None:
    """Replace each list of token ids with its decoded text."""
    output_result(
        bpe.decode(read_table(spark, args.source), args.tokenizer).drop("ids"), args
    )


def pack_sequences(spark: SparkSession, args: Namespace) -> None:
    """Tokenize documents and pack them into training sequences."""
    pieces = packing.tokenize_and_split(
        read_table(spark, args.source), args.tokenizer, args.length, args.end_id
    )
    output_result(
        packing.assemble_sequences(
            packing.pack_pieces(pieces, args.length, order=["doc_id", "piece"])
        ),
        args,
    )


LABELS_OPTION = option(
    "--labels",
    required=True,
    help="table of doc_id and quality, 1 for good and 0 for bad",
)
SIMILARITY_OPTION = option(
    "--similarity",
    type=float,
    default=0.8,
    help="least weighted Jaccard similarity of near copies",
)
WINDOW_OPTION = option(
    "--window",
    type=int,
    default=queries.REPEAT_WINDOW,
    help="the fewest words that make a passage",
)
COSINE_OPTION = option(
    "--cosine", type=float, default=0.9, help="least cosine of a link"
)
QUERIES_OPTION = option(
    "--queries", required=True, help="table of vec_id and embedding to search for"
)
TOP_K_OPTION = option(
    "-k", type=int, default=queries.NEIGHBOURS, help="results per query"
)
TOKENIZER_OPTION = option(
    "--tokenizer", required=True, help="a byte-level BPE file of the tokenizers library"
)
LENGTH_OPTION = option(
    "--length",
    type=int,
    default=queries.SEQUENCE_LENGTH,
    help="most tokens in a sequence",
)
END_ID_OPTION = option(
    "--end-id",
    type=int,
    default=queries.END_OF_DOCUMENT,
    help="the token after each document",
)

COMMANDS = {
    archive_pages: [SOURCE_OPTION, TARGET_OPTION],
    import_warc: [SOURCE_OPTION, TARGET_OPTION],
    export_warc: [SOURCE_OPTION, TARGET_OPTION],
    extract_text: [SOURCE_OPTION, *OUTPUT_OPTIONS],
    identify_languages: [SOURCE_OPTION, *OUTPUT_OPTIONS],
    score_quality: [SOURCE_OPTION, LABELS_OPTION, *OUTPUT_OPTIONS],
    drop_near_duplicates: [SOURCE_OPTION, SIMILARITY_OPTION, *OUTPUT_OPTIONS],
    cut_repeats: [SOURCE_OPTION, WINDOW_OPTION, *OUTPUT_OPTIONS],
    link_embeddings: [SOURCE_OPTION, COSINE_OPTION, *OUTPUT_OPTIONS],
    search_embeddings: [SOURCE_OPTION, QUERIES_OPTION, TOP_K_OPTION, *OUTPUT_OPTIONS],
    tokenize: [SOURCE_OPTION, TOKENIZER_OPTION, *OUTPUT_OPTIONS],
    detokenize: [SOURCE_OPTION, TOKENIZER_OPTION, *OUTPUT_OPTIONS],
    pack_sequences: [
        SOURCE_OPTION,
        TOKENIZER_OPTION,
        LENGTH_OPTION,
        END_ID_OPTION,
        *OUTPUT_OPTIONS,
    ],
}
