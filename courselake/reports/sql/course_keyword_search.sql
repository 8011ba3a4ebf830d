WITH texts AS (
    SELECT ref, words, len(words) / avg(len(words)) OVER () AS relative_length, count(*) OVER () AS total
    FROM (SELECT ref, regexp_extract_all(lower(concat_ws(' ', course_title, course_objective, course_content)),
                                         '[\pL\p{Nd}]+') AS words
          FROM typed_detail_row WHERE ref <> '')
), postings AS (
    SELECT ref, word, relative_length, total, count(*) AS f, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word FROM texts)
    GROUP BY 1, 2, 3, 4
), scores AS (
    SELECT query_text, ref,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative_length))) AS score
    FROM unnest(['data analytics', 'café hygiene', 'fire rescue permit', 'team leadership']) AS queries (query_text)
    JOIN postings ON list_contains(string_split(query_text, ' '), word)
    GROUP BY 1, 2
)
SELECT query_text, row_number() OVER (PARTITION BY query_text ORDER BY round(score, 9) DESC, ref)::INT AS search_rank,
       ref AS course_reference_number, score
FROM scores
QUALIFY search_rank <= 20
