WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
word AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS spelling FROM split
),
opening AS (
    SELECT *, count(*) OVER ahead AS length, string_agg(spelling, ' ') OVER ahead AS passage
    FROM word
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
judged AS (
    SELECT doc_id, place, spelling,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, length = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM opening)
)
SELECT doc_id, count(place) AS n_words, count(place) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(spelling, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
