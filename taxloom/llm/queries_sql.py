"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

TOP_INNER_PRODUCTS = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
SELECT q.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY q.vec_id ORDER BY list_dot_product(q.vector, c.vector) DESC, c.vec_id
    )::INTEGER AS rank,
    c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 100 = 0 QUALIFY rank <= 10
"""

EXACT_NEIGHBOURS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)
SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
WHERE q.vec_id % 100 = 0
QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY score, c.vec_id) <= 10
"""

WORDS_OUTSIDE_REPEATS = r"""
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS is_whole
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM (SELECT *, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
