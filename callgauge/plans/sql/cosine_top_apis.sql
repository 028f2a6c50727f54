-- The five records of each question's hub whose embeddings are most similar to its own.
WITH embedded AS (
    SELECT 'question' AS side, question_id AS id, hub, embedding::DOUBLE[] AS vector FROM api_questions
    UNION ALL SELECT 'api', api_id, hub, embedding::DOUBLE[] FROM api_docs
),
usable AS MATERIALIZED (
    SELECT * FROM embedded
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
scored AS (
    SELECT q.id AS question_id, a.id AS api_id, list_cosine_similarity(q.vector, a.vector) AS score
    FROM usable q JOIN usable a ON q.hub = a.hub AND len(q.vector) = len(a.vector)
    WHERE q.side = 'question' AND a.side = 'api'
)
SELECT question_id,
    row_number() OVER (PARTITION BY question_id ORDER BY round(score, 9) DESC, api_id DESC)::INT AS rank, api_id, score
FROM scored QUALIFY rank <= 5
