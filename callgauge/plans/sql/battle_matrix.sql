-- How often the 30 busiest agents met each other: in all battles, in ties, and otherwise.
WITH once AS (
    SELECT DISTINCT battle_id, rating, agent_a.name AS a, agent_b.name AS b
    FROM battles WHERE agent_a.name IS NOT NULL AND agent_b.name IS NOT NULL
),
subsets AS (
    SELECT 'all' AS subset, a, b FROM once
    UNION ALL SELECT if(contains(rating, 'Tie'), 'ties', 'no_ties'), a, b FROM once WHERE rating IS NOT NULL
),
sides AS (SELECT subset, a AS agent, b AS opponent FROM subsets UNION ALL SELECT subset, b, a FROM subsets),
kept AS (
    SELECT subset, agent, row_number() OVER (PARTITION BY subset ORDER BY count(*) DESC, agent)::INT AS agent_rank
    FROM sides GROUP BY subset, agent QUALIFY agent_rank <= 30
)
SELECT x.subset, x.agent, y.agent AS opponent, count(s.agent) AS battles, x.agent_rank
FROM kept x
JOIN kept y ON x.subset = y.subset
LEFT JOIN sides s ON s.subset = x.subset AND s.agent = x.agent AND s.opponent = y.agent
GROUP BY x.subset, x.agent, y.agent, x.agent_rank
