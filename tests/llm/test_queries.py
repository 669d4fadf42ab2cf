"""Validate the operators on the sample tables against SQL, the tokenizers library or held-out labels."""

import hashlib
import html
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr
from tokenizers import Tokenizer

from tallyworks.llm import duckdb_sql, queries
from tallyworks.plans.explain import get_physical_operators
from tests.llm.support import tokenizer_path
from tests.support import assert_matches_sql, assert_rows_equal, make_empty_data_dir

REFERENCE_SQL_BY_QUERY = {
    queries.repeated_passages: duckdb_sql.REPEATED_PASSAGES,
    queries.archived_pages: duckdb_sql.ARCHIVED_PAGES,
    queries.nearest_vectors: duckdb_sql.NEAREST_VECTORS,
    queries.embedding_duplicates: duckdb_sql.EMBEDDING_DUPLICATES,
}
ROW_WISE_QUERIES = [
    queries.page_texts,
    queries.document_languages,
    queries.document_quality,
    queries.tokenized_documents,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path())


@pytest.fixture(scope="module")
def token_ids(duck, library):
    rows = duck.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    return {
        doc_id: library.encode(text, add_special_tokens=False).ids
        for doc_id, text in rows
    }


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_sql(spark, data_dir, duck, query):
    assert_matches_sql(query(spark, data_dir), duck, REFERENCE_SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query",
    [
        *REFERENCE_SQL_BY_QUERY,
        *ROW_WISE_QUERIES,
        queries.document_duplicates,
        queries.packed_documents,
    ],
)
def test_empty_input_returns_no_rows(spark, data_dir, tmp_path, query):
    assert query(spark, make_empty_data_dir(data_dir, tmp_path)).collect() == []


@pytest.mark.parametrize("query", ROW_WISE_QUERIES)
def test_row_wise_query_uses_single_udf_pass_without_shuffle(spark, data_dir, query):
    operators = get_physical_operators(query(spark, data_dir))
    assert operators.count("ArrowEvalPython") == 1 and "Exchange" not in operators


def test_page_texts_extracts_article_blocks(spark, data_dir, duck):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:p|br|h1)>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in duck.sql("SELECT page_id, html FROM pages").fetchall()
    ]
    assert_rows_equal(
        queries.page_texts(spark, data_dir).select("page_id", "text"), expected
    )


@pytest.mark.parametrize(
    "query, table, is_right",
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.document_quality, "labels", "predicted = quality"),
    ],
)
def test_held_out_accuracy(spark, data_dir, query, table, is_right):
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.read_table(spark, data_dir, table), "doc_id")
    )
    assert held_out_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= 0.98


def test_tokenization_matches_reference_tokenizer(spark, data_dir, library, token_ids):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in token_ids.items()
    ]
    assert_rows_equal(queries.tokenized_documents(spark, data_dir), expected)


def test_packing_uses_near_minimal_sequence_count(spark, data_dir, token_ids):
    expected = []
    for doc_id, ids in token_ids.items():
        for start in range(0, len(ids) + 1, 4096):
            chunk = np.array([*ids, 1][start : start + 4096], "<u4")
            expected.append(
                (doc_id, start // 4096, start, len(chunk), zlib.crc32(chunk.tobytes()))
            )
    chunks = queries.packed_documents(spark, data_dir).collect()
    assert_rows_equal([chunk[:5] for chunk in chunks], expected)
    assert (
        len({chunk.sequence_id for chunk in chunks})
        <= math.ceil(sum(chunk.length for chunk in chunks) / 4096) + 1
    )
