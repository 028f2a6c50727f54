WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
runs AS (
    SELECT lang, unnest(list_transform(range(1, len(words) + 1), lambda place: words[place:place + 2])) AS run
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest(list_transform(range(1, len(run) + 1), lambda size: run[1:size])) AS words FROM runs)
    GROUP BY ALL
),
candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10),
absorbed AS (
    SELECT lang, part AS words, max(a) AS longer
    FROM (SELECT lang, unnest([words[1:2], words[2:3]]) AS part, a FROM candidates WHERE len(words) = 3)
    GROUP BY ALL
),
cuts AS (
    SELECT lang, words, a, unnest(range(1, len(words))) AS cut
    FROM candidates LEFT JOIN absorbed USING (lang, words)
    WHERE 2 * coalesce(longer, 0) < a
),
scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, cut) = 1
),
sizes AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang)
QUALIFY rank <= 2000
