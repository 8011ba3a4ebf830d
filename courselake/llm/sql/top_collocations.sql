WITH piece AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
           )), '[^\x20\x09]+') AS words
    FROM documents
),
counted AS (
    SELECT lang, words[place:place + length - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest([1, 2, 3]) AS length FROM (SELECT *, generate_subscripts(words, 1) AS place FROM piece))
    WHERE place + length - 1 <= len(words)
    GROUP BY 1, 2
),
total AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counted WHERE len(words) = 1 GROUP BY lang
),
candidate AS (
    SELECT lang, words, ' ' || array_to_string(words, ' ') || ' ' AS padded, f AS a
    FROM counted WHERE len(words) > 1 AND f >= 10
),
cut AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM candidate
    WHERE NOT EXISTS (SELECT 1 FROM candidate AS longer
                      WHERE longer.lang = candidate.lang AND len(longer.words) > len(candidate.words)
                        AND contains(longer.padded, candidate.padded) AND 100 * longer.a >= 50 * candidate.a)
),
scored AS (
    SELECT cut.lang, array_to_string(cut.words, ' ') AS phrase, a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cut
    JOIN counted AS head ON head.lang = cut.lang AND head.words = cut.words[:k]
    JOIN counted AS rest ON rest.lang = cut.lang AND rest.words = cut.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cut.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN total USING (lang)
QUALIFY rank <= 2000
