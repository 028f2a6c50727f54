-- Battles per vote, and per agent on either side.
WITH once AS (SELECT DISTINCT battle_id, rating, agent_a.name AS a, agent_b.name AS b FROM battles),
named AS (
    SELECT 'outcome' AS kind, rating AS name FROM once
    UNION ALL SELECT 'agent', a FROM once
    UNION ALL SELECT 'agent', b FROM once
)
SELECT kind, name, count(*) AS battles FROM named WHERE name IS NOT NULL GROUP BY kind, name
