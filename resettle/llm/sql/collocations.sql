WITH pieces AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
    FROM documents
),
words AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
),
sizes AS (
    SELECT lang, sum(len(words)) AS n FROM words GROUP BY lang
),
occurrences AS (
    SELECT lang, unnest(list_transform(range(1, len(words) - size + 2), lambda i: words[i:i + size - 1])) AS words
    FROM words, range(1, 6) AS lengths (size)
),
frequent AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS f
    FROM occurrences
    GROUP BY lang, words
    HAVING count(*) >= 100
),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k
    FROM frequent AS own
    WHERE NOT EXISTS (
        FROM frequent AS longer
        WHERE longer.lang = own.lang
            AND len(longer.words) > len(own.words)
            AND longer.f >= own.f
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
),
scored AS (
    SELECT
        cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, tail.f AS r, n::BIGINT AS n,
        (1000 * cuts.f::HUGEINT * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN sizes ON sizes.lang = cuts.lang
    JOIN frequent AS head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN frequent AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
