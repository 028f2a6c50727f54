-- Published prompts that mention "budget" or involve the busiest agent, ranked by likes and by dislikes.
WITH once AS (
    SELECT DISTINCT battle_id, agent_a.name AS a, agent_b.name AS b, saved, prompt,
        coalesce(likes, 0) AS likes, coalesce(dislikes, 0) AS dislikes
    FROM battles
),
busiest AS (
    SELECT name FROM (SELECT unnest([a, b]) AS name FROM once)
    WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name LIMIT 1
),
hits AS (
    SELECT 'text' AS search_by, * FROM once WHERE saved AND contains(lower(prompt), 'budget')
    UNION ALL SELECT 'agent', * FROM once WHERE saved AND (SELECT name FROM busiest) IN (a, b)
)
SELECT search_by, battle_id, prompt, likes, dislikes,
    row_number() OVER (PARTITION BY search_by ORDER BY likes DESC, battle_id) AS likes_rank,
    row_number() OVER (PARTITION BY search_by ORDER BY dislikes DESC, battle_id) AS dislikes_rank
FROM hits
