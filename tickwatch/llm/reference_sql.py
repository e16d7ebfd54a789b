"""Plain DuckDB statements of what some queries return. The tests hold the queries to them."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normal
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY normal ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY normal) AS group_size,
       doc_id = keep_id AS kept,
       sha256(normal) AS text_sha256
FROM normalised
"""

_WORDS = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS ({_WORDS}),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
paired AS (
    SELECT *, lead(word) OVER (PARTITION BY doc_id ORDER BY place) AS next_word FROM placed
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM paired WHERE next_word IS NOT NULL OR place = 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT source, target
    FROM shared JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
