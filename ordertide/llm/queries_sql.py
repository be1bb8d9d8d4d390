"""Brute-force DuckDB reference SQL for the corpus queries that have an exact expected result."""

_WORDS_CTE = r"""
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT id, other FROM links
    UNION SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id),
components AS (SELECT id, least(id, min(other)) AS component_id FROM reached GROUP BY id)"""

# Bitwise CRC-32 of the id's digits, using the reflected polynomial 0xEDB88320.
_CRC32_OF_ID = """xor(4294967295, list_reduce(
    [4294967295] || flatten([[ascii(digit) >> i & 1 FOR i IN range(8)]
        FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, next: xor(crc >> 1, 3988292384 * xor(crc & 1, next))))"""

UNIGRAM_SCORES = f"""
WITH {_WORDS_CTE},
tokens AS (
    SELECT doc_id, {_CRC32_OF_ID} % 7 = 2 AS held_out, unnest(words || [' ']) AS token
    FROM worded),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    fsum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n"""

SHINGLE_CLASSES = f"""
WITH RECURSIVE {_WORDS_CTE},
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 3], ' ')
        FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1) + 1))]) AS shingles
    FROM worded),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
{_COMPONENTS_CTE}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(component_id, doc_id) AS component_id
FROM sets LEFT JOIN components ON doc_id = id"""

_FINITE_VECTORS_CTE = """
finite AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)]))"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE {_FINITE_VECTORS_CTE},
usable AS MATERIALIZED (FROM finite WHERE len([x FOR x IN v IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id AS id, b.vec_id AS other FROM usable a JOIN usable b
    ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.95),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE links.id = vec_id) AS n_links,
    coalesce(c.component_id, vec_id) AS component_id,
    coalesce(c.component_id, vec_id) = vec_id AS kept
FROM embeddings LEFT JOIN components c ON vec_id = c.id"""

NEAREST_VECTORS = f"""
WITH {_FINITE_VECTORS_CTE},
whole AS MATERIALIZED (SELECT vec_id, [floor(256 * x) FOR x IN v] AS v FROM finite),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5"""
