-- Head-to-head wins, ties and weights of agents per category.
WITH usable AS (
    SELECT DISTINCT battle_id, agent_a, agent_b,
        CASE rating WHEN 'A is better' THEN 2 WHEN 'B is better' THEN 0 ELSE 1 END AS points
    FROM battles
    WHERE agent_a.name <> agent_b.name AND rating IN ('A is better', 'B is better', 'Tie', 'Both are bad')
),
games AS (
    SELECT DISTINCT battle_id, category, agent_a.name AS a, agent_b.name AS b, points
    FROM (SELECT *, unnest(agent_a.categories) AS category FROM usable)
    WHERE list_contains(agent_b.categories, category)
),
sides AS (
    SELECT category, a AS agent, b AS opponent, points FROM games
    UNION ALL SELECT category, b, a, 2 - points FROM games
)
SELECT category, agent, opponent,
    count(*) FILTER (points = 2) AS wins, count(*) FILTER (points = 1) AS ties, sum(points)::BIGINT AS weight
FROM sides GROUP BY category, agent, opponent
