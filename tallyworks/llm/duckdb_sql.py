"""Brute-force reference implementations of selected queries in DuckDB SQL."""

REPEATED_PASSAGES = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT doc, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
), windows AS (
    SELECT doc, place, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM words WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeated AS (
    SELECT doc, place, 1 AS starts_here FROM windows WHERE size = 35 QUALIFY count(*) OVER (PARTITION BY passage) > 1
), kept AS (
    SELECT doc, place, word FROM words LEFT JOIN repeated USING (doc, place)
    QUALIFY count(starts_here) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) = 0
), rest AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN rest USING (doc)
"""

ARCHIVED_PAGES = """
WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM latest AS is_revisit FROM captures
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN latest END AS refers_to
FROM judged
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), queries AS (
    SELECT DISTINCT vec_id AS query_id, vector AS query FROM vectors WHERE vec_id % 50 = 0
), scored AS (
    SELECT query_id, query, vec_id, list_inner_product(query, vector)::BIGINT AS score
    FROM queries JOIN vectors ON query_id <> vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id, query ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS node, vec_id, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT node, vector FROM numbered
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other FROM usable a JOIN usable b ON a.node <> b.node
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.9
), reached(node, reached_id) AS (
    SELECT node, vec_id FROM numbered
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (node)
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.node = numbered.node) AS n_links, component_id,
       vec_id IS NOT DISTINCT FROM component_id AS kept
FROM numbered JOIN (SELECT node, min(reached_id) AS component_id FROM reached GROUP BY node) USING (node)
"""
