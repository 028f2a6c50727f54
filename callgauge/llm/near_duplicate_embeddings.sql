WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda value: isfinite(value))) = len(embedding)
        AND len(list_filter(embedding, lambda value: value != 0)) > 0
),
comparable AS MATERIALIZED (
    SELECT one.vec_id, other.vec_id AS other_id, one.vector, other.vector AS other_vector
    FROM usable AS one
    JOIN usable AS other ON one.label = other.label AND len(one.vector) = len(other.vector) AND one.vec_id != other.vec_id
),
links AS (SELECT vec_id, other_id FROM comparable WHERE list_cosine_similarity(vector, other_vector) >= 0.98),
reached AS (
    SELECT vec_id, vec_id AS source FROM embeddings
    UNION
    SELECT other_id, source FROM reached JOIN links USING (vec_id) WHERE source < other_id
),
degrees AS (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id)
SELECT vec_id, coalesce(max(n_links), 0) AS n_links, min(source) AS component_id, min(source) = vec_id AS kept
FROM reached LEFT JOIN degrees USING (vec_id)
GROUP BY vec_id
