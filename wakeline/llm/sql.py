"""DuckDB reference implementations of the queries that can be expressed in SQL.

They run against views named after the input tables and provide the expected results for tests.
"""

EXACT_COPY_GROUPS = r"""
SELECT doc_id, first(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(bare) AS text_sha256
FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare FROM documents)
WINDOW copies AS (
    PARTITION BY bare ORDER BY coalesce(length(text), 0) DESC, doc_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
"""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
places AS (SELECT doc_id, len(words) AS length, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
shingles AS (
    SELECT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text, lead(word, 4) OVER text
    ) AS shingle
    FROM places
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place < greatest(length - 4, 1)
),
members AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM (SELECT DISTINCT * FROM shingles)),
links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON reached = links.doc_id
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable LEFT JOIN (SELECT DISTINCT doc_id, size FROM members) USING (doc_id)
GROUP BY doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""
