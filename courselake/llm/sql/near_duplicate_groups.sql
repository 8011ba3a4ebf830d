WITH RECURSIVE spelled AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT doc_id, unnest(list_distinct(list_transform(
        range(1, greatest(len(words), 2)), lambda start: array_to_string(words[start:start + 1], ' ')
    ))) AS shingle
    FROM spelled
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
shared AS (
    SELECT one.doc_id, other.doc_id AS neighbour, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT shared.doc_id, neighbour
    FROM shared
    JOIN sizes AS one ON one.doc_id = shared.doc_id
    JOIN sizes AS other ON other.doc_id = neighbour
    WHERE 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, neighbour FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
