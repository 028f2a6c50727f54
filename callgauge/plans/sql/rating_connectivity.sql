-- The groups of agents that reach each other through wins and ties.
WITH RECURSIVE usable AS (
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
),
edges AS (SELECT DISTINCT category, agent, opponent FROM sides WHERE points > 0),
reach(category, agent, reached) AS (
    SELECT DISTINCT category, agent, agent FROM sides
    UNION
    SELECT r.category, r.agent, e.opponent FROM reach r JOIN edges e ON e.category = r.category AND e.agent = r.reached
),
members AS (
    SELECT x.category, x.agent, min(x.reached) AS group_id, count(*)::INT AS group_size
    FROM reach x JOIN reach y ON x.category = y.category AND x.reached = y.agent AND y.reached = x.agent
    GROUP BY x.category, x.agent
),
reached_by AS (SELECT category, reached AS agent, count(*) AS sources FROM reach GROUP BY category, reached)
SELECT category, agent, group_id, group_size, sources = group_size AS undefeated,
    group_size = count(*) OVER (PARTITION BY category) AS connected
FROM members JOIN reached_by USING (category, agent)
