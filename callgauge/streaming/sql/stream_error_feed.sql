-- The 50 failed runs that arrived last.
SELECT run_id, row_number() OVER (ORDER BY run_id DESC)::INT AS feed_no, ts,
    coalesce(agent, 'Unknown Agent') AS agent, output
FROM (SELECT DISTINCT run_id, ts, agent, output FROM agent_runs WHERE is_success IS NOT TRUE)
QUALIFY feed_no <= 50
