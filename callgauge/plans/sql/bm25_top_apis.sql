-- The five best records of each question's hub by BM25.
WITH records AS (SELECT hub, api_id, string_split(record, ' ') AS tokens FROM api_docs),
hubs AS (SELECT hub, count(*) AS n, avg(len(tokens)) AS mean_length FROM records GROUP BY hub),
frequencies AS (
    SELECT hub, api_id, size, token, count(*)::DOUBLE AS tf
    FROM (SELECT hub, api_id, len(tokens) AS size, unnest(tokens) AS token FROM records) GROUP BY ALL
),
raw AS (
    SELECT hub, token, mean_length, ln((n - count(*) + 0.5)::DOUBLE / (count(*) + 0.5)) AS idf
    FROM frequencies JOIN hubs USING (hub) GROUP BY hub, token, n, mean_length
),
floored AS (SELECT * REPLACE (if(idf < 0, 0.25 * avg(idf) OVER (PARTITION BY hub), idf) AS idf) FROM raw),
scored AS (
    SELECT question_id, api_id, sum(idf * 2.5 * tf / (tf + 1.5 * (0.25 + 0.75 * (size / mean_length)))) AS score
    FROM (SELECT question_id, hub, unnest(string_split(text, ' ')) AS token FROM api_questions)
    JOIN frequencies USING (hub, token) JOIN floored USING (hub, token)
    GROUP BY question_id, api_id
)
SELECT question_id,
    row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, api_id DESC)::INT AS rank, api_id, score
FROM scored QUALIFY rank <= 5
