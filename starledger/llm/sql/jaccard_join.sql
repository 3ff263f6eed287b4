WITH RECURSIVE texts AS (
    SELECT
        doc_id,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER onward AS shingle
    FROM words
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a.doc_id, other_id
    FROM intersections JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other_id
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached_id FROM texts
    UNION
    SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached_id
), components AS (
    SELECT doc_id, min(reached_id) AS component_id FROM reachable GROUP BY doc_id
)
SELECT doc_id, n_shingles, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM sizes JOIN components USING (doc_id)
