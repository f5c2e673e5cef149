"""Brute-force DuckDB reference queries for :mod:`clickyard.llm.queries`.

Each query reproduces a job's full result or its deterministic columns.
"""

_WORDS_CTE = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""

# Connected components. Requires nodes(id) and links(id, other), with every edge in both directions.
_CLASSES_CTE = """
reach AS (
    SELECT id, id AS other FROM nodes
    UNION SELECT reach.id, links.other FROM reach JOIN links ON reach.other = links.id
), classes AS (
    SELECT id, min(other) AS root, (SELECT count(*) FROM links WHERE links.id = reach.id) AS n_links
    FROM reach GROUP BY id
)"""

JACCARD_CLASSES = f"""{_WORDS_CTE}, placed AS (
    SELECT doc_id, len(words) AS total, lower(unnest(words)) AS word,
           unnest(range(greatest(len(words), 1))) AS place
    FROM split WHERE text IS NOT NULL
), ngrams AS (
    SELECT DISTINCT doc_id, coalesce(array_to_string(list(word) OVER five, ' '), '') AS ngram
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(total - 5, 0)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ngrams
), links AS (
    SELECT a.doc_id AS id, b.doc_id AS other
    FROM sized AS a JOIN sized AS b ON a.ngram = b.ngram AND a.doc_id <> b.doc_id
    GROUP BY id, other, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), nodes AS (SELECT doc_id AS id FROM documents), {_CLASSES_CTE}
SELECT id AS doc_id, root AS class_id, n_links FROM classes
"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id AS id, b.vec_id AS other
    FROM usable AS a JOIN usable AS b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
               THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), nodes AS (SELECT vec_id AS id FROM embeddings), {_CLASSES_CTE}
SELECT id AS vec_id, n_links, root AS component_id, id = root AS kept FROM classes
"""

# Requires folds(doc_id, held_out) because DuckDB has no CRC-32. A space is the end-of-text token.
UNIGRAM_SCORES = f"""{_WORDS_CTE}, tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS word,
           translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS token
    FROM split JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS different FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (different + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens
"""
